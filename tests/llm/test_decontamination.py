"""Test block-max WAND against exhaustive scoring, and detection of injected benchmark items."""

import random
from functools import partial

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables
from wardflow.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from wardflow.llm.overlap import ContaminationCriteria, substring_edit_distance
from wardflow.llm.retrieval import BlockMaxIndex, PrunedIndex

ITEMS_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark items generated from random words.
ITEMS = [
    *((n, generate_prose(n, 30), generate_prose(100 + n, 6)) for n in range(30)),
    (30, generate_prose(30, 500), "Forty-two"),
    (31, generate_prose(31, 20), None),
    (32, None, " ?"),
]


@pytest.mark.parametrize("is_pruned", [False, True])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8])
def test_index_search_matches_exhaustive_scoring(threshold, is_pruned):
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1, 301) ** 0.7
    weights = rng.random((300, 203)) * (rng.random((300, 203)) < term_probs[:, None])
    weights /= weights.sum(axis=0)
    queries = rng.random((900, 300)) < 3 * term_probs
    queries[:203] |= weights.T > 0.03

    terms, entries = weights.nonzero()
    index = BlockMaxIndex.build(terms, entries, weights[terms, entries])
    search = partial(index.search, threshold=threshold)
    if is_pruned:
        index = PrunedIndex(terms, entries, weights[terms, entries], threshold)
        search = index.search
    query_ids, query_terms = np.tile(queries.nonzero(), 2)
    query_terms = index.term_numbers(query_terms)
    actual = np.zeros((900, 203))
    for query, entry, score in search(
        query_ids[query_terms >= 0], query_terms[query_terms >= 0]
    ):
        actual[query, entry] += score
    scores = queries @ weights
    assert actual.any() and np.allclose(actual, scores * (scores >= threshold))


@pytest.mark.parametrize("shard_words", [10**6, 600])
def test_detects_injected_items_without_false_positives(strained, shard_words):
    def pad_with_prose(passage, prefix_words=100):
        return f"{generate_prose(500 + prefix_words, prefix_words)} {passage} {generate_prose(900, 70)}"

    def get_item_text(item_id):
        return f"{ITEMS[item_id][1]} {ITEMS[item_id][2] or ''}"

    shuffled = get_item_text(5).split()
    random.Random(0).shuffle(shuffled)
    rows = [
        *(
            (n, pad_with_prose(get_item_text(n % 30), prefix_words=40 + n))
            for n in range(70)
        ),
        (
            70,
            pad_with_prose(
                get_item_text(1).upper().replace(" ", " *\n"), prefix_words=50_000
            ),
        ),
        (71, pad_with_prose(ITEMS[2][1])),
        (72, pad_with_prose(get_item_text(30))),
        *[(73, get_item_text(31))] * 2,
        (None, get_item_text(4)),
        (80, pad_with_prose(" ".join(shuffled))),
        (81, pad_with_prose(ITEMS[6][2])),
        *(
            (100 + n, text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(77, 20_000)])
        ),
    ]
    docs = with_conflicting_columns(
        create_df(strained, DOCS_SCHEMA, rows), "item_id", "score"
    )
    items = create_df(strained, ITEMS_SCHEMA, ITEMS + ITEMS[:2])
    assert row_multiset(
        find_leaks(docs, items, shard_words=shard_words).drop("score")
    ) == row_multiset(
        [
            *((n, n % 30, 1, 1) for n in range(70)),
            *(
                (70, 1, 1, 1),
                (71, 2, 1, 0),
                (72, 30, 1, 1),
                (73, 31, 1, None),
                (None, 4, 1, 1),
            ),
        ]
    )


def spelled(numbers):
    """Build a synthetic text with one word per number."""
    return " ".join(f"w{number}" for number in numbers)


def test_detects_short_answer_without_its_long_question(spark):
    items = create_df(
        spark, ITEMS_SCHEMA, [*ITEMS, (40, spelled(range(46)), spelled(range(46, 59)))]
    )
    texts = [
        f"{generate_prose(500, 100)} {spelled(range(n, 59))} {generate_prose(900, 70)}"
        for n in (46, 47)
    ]
    docs = create_docs_df(spark, texts)
    assert row_multiset(find_leaks(docs, items).drop("score")) == row_multiset(
        [(0, 40, 0, 1)]
    )
    assert row_multiset(drop_contaminated(docs, items)) == row_multiset([(1, texts[1])])


def min_edit_distance(pattern, text):
    row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    text = np.array(text)
    for word in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def is_leak(question, answer, text, evidence, with_alignment):
    """Apply a naive reference implementation of `ContaminationCriteria` to the full text."""

    def contains(words):
        return f" {spelled(words)} " in padded_text

    item = question + answer
    ngram_size = evidence.run_words
    padded_text = f" {spelled(text)} "
    if len(item) < ngram_size:
        return contains(item) and 2 * len(item) >= len(text)
    starts = [
        i
        for i in range(len(item) - ngram_size + 1)
        if contains(item[i : i + ngram_size])
    ]
    covered = {i + offset for i in starts for offset in range(ngram_size)}
    counts = [
        sum(i < len(question) for i in covered),
        sum(i >= len(question) for i in covered),
    ]
    for part_index, part in enumerate((question, answer)):
        min_matches = max(0.6 * len(part), ngram_size)
        if with_alignment and sum(map(set(text).__contains__, part)) >= min_matches:
            n_aligned = len(part) - min_edit_distance(part, text)
            counts[part_index] = max(
                counts[part_index], n_aligned * (n_aligned >= min_matches)
            )
    overlaps = [
        (
            (
                len(part)
                if any(counts) and 0 < len(part) < ngram_size and contains(part)
                else count
            ),
            len(part),
        )
        for part, count in zip((question, answer), counts)
    ]
    has_leaked_part = any(
        count >= max(evidence.telling_words, 0.7 * size) for count, size in overlaps
    )
    return has_leaked_part or 2 * sum(count for count, _ in overlaps) >= len(item)


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(3)
    for _ in range(500):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 15))
            for min_length in (1, 0)
        )
        assert substring_edit_distance(pattern, text) == min_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize(
    "evidence",
    [ContaminationCriteria(), ContaminationCriteria(run_words=3, telling_words=7)],
)
def test_finds_all_verbatim_leaks_without_false_positives(spark, evidence):
    rng = random.Random(2)

    def sample_words(count, vocab_size=10**6):
        return rng.choices(range(vocab_size), k=count)

    sizes = [
        (46, 13),
        (13, 200),
        (150, 20),
        (30, 0),
        (14, 4),
        (6, 4),
        (3, 3),
        (2, 1),
        (0, 1),
    ]
    items = [
        (sample_words(q, n), sample_words(a, n))
        for q, a in sizes
        for n in (1, 4, 10**6)
    ]
    texts = [question + answer for question, answer in items]
    for question, answer in items:
        # Space out chunks of the question, answer or full item so that no passage contains two.
        for quoted in (question, answer, question + answer):
            for chunk_size, fraction in [
                (5, 0.5),
                (5, 0.75),
                (7, 1),
                (1000, 0.5),
                (1000, 0.7),
            ]:
                prefix = quoted[: round(fraction * len(quoted))]
                chunks = [
                    *(
                        prefix[i : i + chunk_size]
                        for i in range(0, len(prefix), chunk_size)
                    ),
                    answer[:4],
                ]
                texts.append(
                    [word for chunk in chunks for word in chunk + sample_words(130)]
                )

    rows = [(item_id, *map(spelled, parts)) for item_id, parts in enumerate(items)]
    docs = create_docs_df(spark, map(spelled, texts))
    leaks = find_leaks(docs, create_df(spark, ITEMS_SCHEMA, rows), evidence).collect()
    detected_pairs = {row[:2] for row in leaks}
    assert all(
        row.score is None or evidence.min_score <= row.score <= 1 for row in leaks
    )
    for doc_id, text in enumerate(texts):
        words = set(text)
        for item_id, (question, answer) in enumerate(items):
            is_detected = (doc_id, item_id) in detected_pairs
            has_shared_words = not words.isdisjoint(question + answer)
            assert (
                has_shared_words
                and is_leak(question, answer, text, evidence, is_detected)
            ) == is_detected


def test_detects_items_with_every_fifth_word_edited_at_any_offset(spark):
    def perturb(item):
        words = f"{item[1]} {item[2] or ''}".split()
        replacements = (
            ["new", "", f"{word} more"][item[0] % 3] for word in words[4::5]
        )
        words[4::5] = replacements
        return " ".join(words)

    texts = [
        f"{generate_prose(500, 40 + 9 * item[0])} {perturb(item)} {generate_prose(900, 70)}"
        for item in ITEMS[:32]
    ]
    leaks = find_leaks(
        create_docs_df(spark, texts), create_df(spark, ITEMS_SCHEMA, ITEMS)
    ).collect()
    assert sorted(row[:2] for row in leaks) == [(n, n) for n in range(32)]
    assert all(row.score >= 0.6 and row.question_overlap >= 0.75 for row in leaks)


def test_shared_prefix_yields_no_candidates_and_incidental_word_is_not_a_leak(spark):
    class AssertingCriteria(ContaminationCriteria):
        def overlaps(self, question, answer, document, starts):
            assert len(question) == 1 or len(document.words) == len(question)
            return super().overlaps(question, answer, document, starts)

    shared_prefix = "Which of the following statements is true about"
    items = [
        (n, f"{shared_prefix} {spelled(range(12 * n, 12 * n + 12))}", None)
        for n in range(2000)
    ]
    texts = [
        items[7][1],
        "Paris.",
        *(f"{shared_prefix} Paris? {generate_prose(n, 30)}" for n in range(200)),
    ]
    items = create_df(spark, ITEMS_SCHEMA, [*items, (-1, "Paris", None)])
    leaks = find_leaks(create_docs_df(spark, texts), items, AssertingCriteria())
    assert row_multiset(leaks.select("doc_id", "item_id")) == row_multiset(
        [(0, 7), (1, -1)]
    )


def test_drop_contaminated_preserves_clean_rows_and_extra_columns(spark):
    rows = [(1, ITEMS[0][1]), (None, ITEMS[1][1]), (2, None), (2, None)]
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows), "leaky_id")
    items = create_df(spark, ITEMS_SCHEMA, ITEMS)
    assert row_multiset(drop_contaminated(docs, items)) == row_multiset(
        [(2, None, "mine", "mine")] * 2
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(create_docs_df(spark, []), items).isEmpty()


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["One. What is 1.5 + 1?\nIt is 2.5. ", "No answer.", None]
    items = split_question_answer(create_docs_df(spark, texts).toDF("item_id", "text"))
    assert row_multiset(items) == row_multiset(
        [
            (0, "One. What is 1.5 + 1?\n", "It is 2.5. "),
            (1, "No answer.", ""),
            (2, "", ""),
        ]
    )


def test_job_flags_exactly_the_documents_containing_an_item(spark, medium_tables):
    def read_texts(table_name):
        rows = tables.read(spark, medium_tables, table_name).collect()
        return {row[0]: " ".join(row.text.split()) for row in rows}

    items = read_texts("benchmark").values()
    expected = [
        (n, any(item in text for item in items))
        for n, text in read_texts("documents").items()
    ]
    flagged = jobs.flag_contamination(spark, medium_tables).select(
        "doc_id", "contaminated"
    )
    assert row_multiset(flagged) == row_multiset(expected)
