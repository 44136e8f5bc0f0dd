"""Tests that substring deduplication matches a brute-force comparison of all windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, substrings, tables
from wardflow.llm.recompression import Stretches
from wardflow.llm.substrings import FIRST_LEVELS, remove_repeats
from wardflow.llm.words import combine_hashes, run_starts


def brute_force_deduplicate(rows, window):
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in texts:
        keep_mask = np.ones(len(text), bool)
        for start in range(len(text) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + window]] < doc_id:
                keep_mask[start : start + window] = False
        deduplicated_text = b" ".join(
            word for word, keep in zip(text, keep_mask) if keep
        )
        yield doc_id, len(text), int((~keep_mask).sum()), deduplicated_text


def hash_numbers(numbers):
    return combine_hashes(np.array(numbers, np.uint64), np.uint64(7))


def window_anchors(word_hashes, window, first_levels=FIRST_LEVELS):
    """Return the final anchor of each window in a text, with no pruning between rounds."""
    stretches = Stretches.of_texts(
        word_hashes, np.array([0, len(word_hashes)]), window, first_levels
    )
    level = first_levels
    while stretches.n_symbols.any():
        stretches = stretches.with_level_named(level, window)
        level = level + 1
    assert list(stretches.start) == list(
        np.cumsum(stretches.n_windows) - stretches.n_windows
    )
    return np.repeat(stretches.anchor, stretches.n_windows)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    passage=st.lists(st.integers(0, 3) | st.integers(0, 999), min_size=1, max_size=80),
    before=st.lists(st.integers(0, 3), max_size=40),
    after=st.lists(st.integers(0, 3), max_size=40),
)
@pytest.mark.parametrize("first_levels", [1, FIRST_LEVELS])
def test_anchor_depends_only_on_window_contents(first_levels, passage, before, after):
    [standalone_anchor] = window_anchors(
        hash_numbers(passage), len(passage), first_levels
    )
    anchors_in_context = window_anchors(
        hash_numbers(before + passage + after), len(passage), first_levels
    )
    assert anchors_in_context[len(before)] == standalone_anchor


@pytest.mark.parametrize("window", [20, 50, 200])
@pytest.mark.parametrize("level", range(1, 6))
def test_incremental_level_matches_direct_computation(level, window):
    word_hashes = hash_numbers(np.random.default_rng(level).zipf(1.5, 20_000))
    bounds = np.array([0, 10, 10, 7000, len(word_hashes)])
    current_level, next_level = (
        Stretches.of_texts(word_hashes, bounds, window, n) for n in (level, level + 1)
    )
    before, expected, after = (
        np.repeat(stretches.anchor, stretches.n_windows)
        for stretches in (
            current_level,
            next_level,
            current_level.with_level_named(level, window),
        )
    )
    was_selective = before < 2**61
    assert list(after) == list(np.where(was_selective, before, expected))


def test_anchors_are_sparse_and_rarely_collide():
    anchors = window_anchors(
        hash_numbers(np.random.default_rng(0).zipf(1.2, 200_000)), 50
    )
    run_anchors = anchors[run_starts(anchors)]
    assert len(run_anchors) < len(anchors) / 10
    assert len(np.unique(run_anchors)) > 0.97 * len(run_anchors)


@pytest.mark.parametrize(
    "window, first_levels", [(50, FIRST_LEVELS), (3, FIRST_LEVELS), (50, 1)]
)
def test_injected_repeats_and_edge_cases_match_brute_force(
    strained, window, first_levels
):
    rng = random.Random(window)
    source = words(rng, 400)
    periodic = ["la", "di", "la"] * 60

    def generate_words_with_repeats():
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(100)
            length = rng.choice([10, 49, 50, 51, 130])
            yield from rng.choice([source, source, periodic, ["la"] * 230])[
                start : start + length
            ]
            yield from words(rng, rng.choice([0, 1, 30]))

    rows = [
        (n, rng.choice([" ", "\n", "\t "]).join(generate_words_with_repeats()))
        for n in range(-5, 45)
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        rows[9],
        (9, rows[20][1]),
        (None, rows[3][1]),
        (2**63 - 1, rows[1][1]),
    ]
    docs = with_conflicting_columns(
        create_df(strained, DOCS_SCHEMA, rows), "variant", "cuts", "n_words"
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(row.text.encode().split()))
        for row in remove_repeats(docs, window, first_levels=first_levels).collect()
    ]
    assert row_multiset(actual) == row_multiset(
        list(brute_force_deduplicate(rows, window))
    )


def test_rounds_prune_false_positive_matches_on_short_symbols(spark, monkeypatch):
    original_materialize = substrings.materialize_measured
    window_counts = []

    def materialize_and_count(rows, **measures):
        materialized_df, metrics = original_materialize(rows, **measures)
        window_counts.append(materialized_df.groupBy().sum("n_windows").first()[0] or 0)
        return materialized_df, metrics

    monkeypatch.setattr(substrings, "materialize_measured", materialize_and_count)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrst", k=1000)) for _ in range(60)]
    deduplicated_df = remove_repeats(create_docs_df(spark, texts), first_levels=2)
    assert row_multiset(deduplicated_df.select("text")) == row_multiset(
        [(text,) for text in texts]
    )
    assert window_counts == sorted(window_counts, reverse=True)
    assert window_counts[-1] < window_counts[0] / 5


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_repeats(
        create_docs_df(spark, [" a b\nc ", "x\n\ny a  b c z\n"]), window=3
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        [(0, " a b\nc ", 3, 0), (1, "x\n\ny z\n", 6, 3)]
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(create_docs_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, medium_tables):
    rows = (
        tables.read(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row, hashlib.sha256(deduplicated_text).hexdigest())
        for *row, deduplicated_text in brute_force_deduplicate(rows, 50)
    ]
    assert row_multiset(
        jobs.remove_repeated_passages(spark, medium_tables)
    ) == row_multiset(expected)
