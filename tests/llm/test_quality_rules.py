"""Tests that the compiled rules match a Python reference and each rejects the defect it targets."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    runs_without_python,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import row_multiset, get_physical_plan
from wardflow.llm import jobs, tables
from wardflow.llm.quality_rules import ThresholdRule, evaluate_rules, filter_by_rules


def reference_metrics(text):
    text = text or ""
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    counts = len(tokens), sum(map(len, tokens)), sum(map(text.count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return *counts, len(lines) - len(set(lines)), n_repeated, failed


def generate_sentences(count, seed=0):
    rng = random.Random(seed)
    return [
        "The {} {} of {} {} {} is {} {}.".format(*words(rng, 7)) for _ in range(count)
    ]


def test_metrics_match_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a b ", "ab ", "A ", *"\n\n\r\t\x0b#<🧊\x85 "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(500)),
    ]
    # Enough distinct trigrams to cause 32-bit hash collisions.
    texts.append(" ".join(map(str, range(300_000))))
    texts += [
        " ".join([*"abc" * 9, *map(str, range(count))]) for count in (22, 23, 26, 27)
    ]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)]
    rows += rows[:3]
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    results = jobs.apply_quality_rules(spark, data_dir).collect()
    assert row_multiset([row[:7] for row in results]) == row_multiset(
        [(n, *reference_metrics(t)) for n, t, *_ in rows]
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_each_rule_rejects_its_target_defect(spark):
    clean_text = "\n".join(generate_sentences(20))
    expected = {
        clean_text: [],
        "\n".join(generate_sentences(3000)): [],
        "\n".join(generate_sentences(4)): ["length"],
        " ".join(generate_sentences(10) * 2): ["repeated_words"],
        clean_text.replace(" of ", f" of {'o' * 60}"): ["word_length"],
        clean_text.replace(" of ", " of <").replace(" is ", "> is "): ["symbols"],
        clean_text.replace(" of ", f" of {'7' * 30}"): ["non_letters"],
        clean_text.upper(): ["capitals"],
        clean_text.replace("The ", "")
        .replace(" of ", " ")
        .replace(" is ", " "): ["stop_words"],
        clean_text
        + "".join(f"\n{word}." for word in random.Random(1).choices("abcde", k=30)): [
            "repeated_lines"
        ],
        clean_text.replace(".", ""): ["finished_lines"],
        "\n".join(f"  • {line}" for line in generate_sentences(20)): ["bullet_lines"],
        clean_text.replace(".", "... "): ["ellipsis_lines"],
    }
    evaluated_df = evaluate_rules(create_docs_df(spark, expected)).select(
        "text", "verdict.failed_rules"
    )
    assert dict(evaluated_df.collect()) == expected


def test_custom_rules_with_conflicting_columns(spark):
    texts = ["x y y y y y y y y y", "x y y y y y y y y y y", "x x", None, "x x"]
    docs = with_conflicting_columns(
        create_docs_df(spark, texts), "verdict", "words", "n_words"
    )
    rules = [ThresholdRule("share", "n_stop_words", per="n_words", low=0.1, high=0.9)]
    filtered_df = filter_by_rules(docs, rules, stop_words={"x"})
    assert row_multiset(filtered_df) == row_multiset(docs.filter("doc_id IN (0, 3)"))
    assert [row.verdict.kept for row in evaluate_rules(docs, []).collect()] == [
        True
    ] * 5
    assert evaluate_rules(create_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="these counts"):
        ThresholdRule("unknown", "n_words", per="n_pages")


def test_job_avoids_python_udfs_and_shuffles_and_agrees_with_labels(
    spark, medium_tables
):
    evaluated_df = jobs.apply_quality_rules(spark, medium_tables)
    assert runs_without_python(evaluated_df) and "Exchange" not in get_physical_plan(
        evaluated_df
    )
    docs, labels = (
        tables.read(spark, medium_tables, name) for name in ("documents", "labels")
    )
    rows = evaluated_df.join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    assert all(row[1:7] == reference_metrics(row.text) for row in rows)
    for quality in (0, 1):
        kept_flags = [
            row.kept for row in rows if row.quality == quality and row.n_words >= 50
        ]
        assert kept_flags.count(bool(quality)) >= 0.95 * len(kept_flags) > 0
