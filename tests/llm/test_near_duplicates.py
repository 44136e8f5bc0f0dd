"""Tests that near-duplicate clusters match a brute-force, all-pairs alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables
from wardflow.llm.near_duplicates import (
    _filter_by_bigram_overlap,
    _assign_anchor_tiles,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wardflow.llm.similarity import SimilarityConfig, banded_edit_distance


def edit_distance(source, target):
    row = np.arange(len(target) + 1)
    offsets = np.arange(len(target) + 1)
    for word in source:
        substitution_costs = np.array(
            [word != target_word for target_word in target], int
        )
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + substitution_costs)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_near_duplicates(rows):
    """Cluster documents by word-level edit distance alone.

    The word-overlap check is a safe prefilter: the number of words in one text that the other
    lacks is a lower bound on their edit distance.
    """
    texts = {
        doc_id: tuple((text or "").lower().encode().split()) for doc_id, text in rows
    }
    word_counts = {doc_id: Counter(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(sorted(texts, key=lambda doc_id: len(texts[doc_id])), 2):
        max_length = len(texts[b])
        if (
            clusters[a] != clusters[b]
            and 5 * (word_counts[a] & word_counts[b]).total() >= 4 * max_length
        ):
            if 5 * edit_distance(texts[a], texts[b]) <= max_length:
                low, high = sorted((clusters[a], clusters[b]))
                clusters = {
                    n: low if cluster_id == high else cluster_id
                    for n, cluster_id in clusters.items()
                }
    return list(clusters.items())


def apply_random_edits(rng, text, n_edits):
    text = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return text


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    one=st.lists(st.integers(0, 2), max_size=14),
    other=st.lists(st.integers(0, 2), max_size=14),
    band=st.integers(0, 16),
)
def test_banded_edit_distance_matches_reference(one, other, band):
    distance = edit_distance(one, other)
    actual = banded_edit_distance(np.array(one), np.array(other), band)
    assert actual == (distance if distance <= band else None)


def test_signatures_detect_reordering_and_repetition_and_ignore_partial_overlap():
    similarity = SimilarityConfig(n_hashes=800)
    text, unrelated_text = np.random.default_rng(0).integers(
        2**63, size=(2, 2000), dtype=np.uint64
    )

    def signature_overlap(word_hashes):
        return np.isin(similarity.sketch(text), similarity.sketch(word_hashes)).mean()

    reordered = np.concatenate(np.split(text, 4)[::-1])
    assert signature_overlap(np.delete(text, [500, 1000, 1500])) > 0.85
    assert (
        signature_overlap(reordered) < 0.1 and signature_overlap(np.tile(text, 3)) < 0.1
    )
    assert signature_overlap(np.concatenate([text[:990], unrelated_text[990:]])) == 0
    assert not similarity.aligned(text, reordered)


def test_dense_clusters_edit_chains_and_templates_match_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 150)
    template = words(rng, 120)
    chain = [words(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 12))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(2, 14)) for _ in range(70)),
        *(template + words(rng, rng.choice([14, 20, 28, 40, 90])) for _ in range(90)),
        *chain,
        *[chain[0]] * 60,
        base[75:] + base[:75],
        *(["la"] * count for count in (30, 35, 41, 100)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS, "X"]))
    clusters_df = cluster_near_duplicates(
        create_df(spark, DOCS_SCHEMA, rows), strip_words=4000
    )
    assert row_multiset(clusters_df) == row_multiset(brute_force_near_duplicates(rows))


def test_clusters_copies_with_scattered_edits_regardless_of_length(spark):
    rng = random.Random(6)

    def generate_edited_pair(length, words_per_edit):
        text = words(rng, length)
        edit_positions = set(rng.sample(range(length), length // words_per_edit))
        return [
            text,
            ["new" if pos in edit_positions else word for pos, word in enumerate(text)],
        ]

    texts = [
        text for _ in range(100) for text in generate_edited_pair(400, 33)
    ] + generate_edited_pair(40_000, 16)
    dissimilar_pair = generate_edited_pair(400, 4)
    clusters_df = cluster_near_duplicates(
        create_docs_df(spark, map(" ".join, texts + dissimilar_pair))
    )
    assert row_multiset(clusters_df) == row_multiset(
        [(n, n - n % 2) for n in range(202)] + [(202, 202), (203, 203)]
    )


def test_keeps_one_row_per_cluster(strained):
    text = generate_prose(1, 300)
    rows = [
        (5, text),
        (-(2**63), text.upper() + " more"),
        (6, None),
        (7, ""),
        *[(8, "twice")] * 2,
    ]
    rows += [(None, text), (9, "one text"), (9, "or another")]
    docs = with_conflicting_columns(
        create_df(strained, DOCS_SCHEMA, rows), "variant", "class_id", "place", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and row_multiset(
        deduplicated_df
    ) <= row_multiset(docs)
    assert row_multiset(deduplicated_df[["doc_id"]]) == row_multiset(
        [(-(2**63),), (6,), (8,), (9,), (None,)]
    )


@pytest.mark.parametrize("texts", [[], ["all", "different"]])
def test_tables_without_duplicates(spark, texts):
    clusters_df = cluster_near_duplicates(create_docs_df(spark, texts))
    assert row_multiset(clusters_df) == row_multiset(
        [(n, n) for n in range(len(texts))]
    )


def test_job_matches_brute_force(spark, small_tables):
    rows = (
        tables.read(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in brute_force_near_duplicates(rows)
    ]
    assert row_multiset(
        jobs.group_near_duplicates(spark, small_tables)
    ) == row_multiset(expected)


def test_skewed_bucket_is_split_into_tiles_with_replicated_anchor(strained):
    members_df = strained.range(10_000).selectExpr(
        *("id AS doc_id", "id AS label", "0.01 AS weight"),
        "named_struct('rank', -1, 'anchor', 0L, 'label', 0L) AS lead",
    )
    tiled_rows = _assign_anchor_tiles(members_df, seed=0).collect()
    tile_sizes = Counter(tuple(row.tile) for row in tiled_rows)
    assert len(tile_sizes) == 100 and max(tile_sizes.values()) < 150
    assert Counter(row.doc_id for row in tiled_rows) == Counter(
        [*range(1, 10_000), *[0] * 100]
    )


def test_bigram_filter_drops_texts_sharing_only_boilerplate(spark):
    rng = random.Random(7)
    header, footer = words(rng, 20), words(rng, 20)
    texts = [header + words(rng, 100) + footer for _ in range(300)]
    docs = create_docs_df(
        spark, map(" ".join, [*texts, apply_random_edits(rng, texts[0], 25)])
    )
    members_df = docs.selectExpr("0L AS hub", "doc_id", "doc_id AS label")
    assert row_multiset(
        _filter_by_bigram_overlap(members_df, docs, SimilarityConfig())[["doc_id"]]
    ) == row_multiset([(0,), (300,)])
