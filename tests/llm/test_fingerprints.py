"""Test that bottom-k sketches merge losslessly and approximate exact shingle set statistics."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    runs_without_python,
    with_conflicting_columns,
    words,
)
from tests.support import create_df
from wardflow.llm.fingerprints import BottomKSketcher, fingerprint, from_hex, to_hex

SKETCHES = BottomKSketcher()


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def collect_estimates(spark, pairs):
    left, right = F.col("one"), F.col("other")
    pairs_df = create_df(spark, "one string, other string", pairs)
    sketches_df = pairs_df.select(
        *(SKETCHES.of_text(name).alias(name) for name in pairs_df.columns)
    )
    similarity_cols = SKETCHES.resemblance(left, right), SKETCHES.containment(
        left, right
    )
    return sketches_df.select(
        *similarity_cols, SKETCHES.distinct_shingles(left)
    ).collect()


@pytest.mark.parametrize(("length", "tolerance"), [(60, 1e-12), (6000, 0.16)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark, length, tolerance
):
    rng, pairs = random.Random(length), []
    for prefix_length in range(0, length + 1, length // 6):
        tokens = words(rng, length)
        pairs.append(
            (
                " ".join(tokens[:prefix_length] + words(rng, length // 3)),
                "\n".join(tokens).upper(),
            )
        )
    for pair, (resemblance, containment, count) in zip(
        pairs, collect_estimates(spark, pairs)
    ):
        left, right = map(shingles, pair)
        assert resemblance == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )
        assert containment == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )
        assert count == pytest.approx(len(left), rel=2 * tolerance)


def test_estimates_for_null_and_blank_texts(spark):
    actual = collect_estimates(spark, [(None, " "), ("", "word"), ("word", None)])
    assert [tuple(row) for row in actual] == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_chunk_sketches_match_full_text_sketch(strained):
    tokens = words(random.Random(1), 3000)
    chunks = [(None, " ".join(tokens[i : i + 104])) for i in range(0, 3000, 100)]
    sketches_df = fingerprint(
        create_df(strained, "source string, text string", [*chunks * 2, ("e", None)])
    )
    full_text_df = create_docs_df(strained, [" ".join(tokens)])
    [expected, chunked_sketch] = full_text_df.select(
        SKETCHES.of_text("text"), BottomKSketcher(part_shingles=7).of_text("text")
    ).first()
    assert len(expected) == SKETCHES.k and chunked_sketch == expected
    assert dict(SKETCHES.merge_by(sketches_df, "source").collect()) == {
        None: expected,
        "e": [],
    }


def test_edge_case_and_duplicate_rows_round_trip_through_hex(spark):
    sketches_df = fingerprint(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_TEXTS * 2), "sketch")
    )
    restored_df = sketches_df.withColumn("restored", from_hex(to_hex("sketch")))
    rows = restored_df.collect()
    assert all(len(row.sketch) == len(shingles(row.text)) for row in rows)
    assert [row.restored for row in rows] == [
        row.sketch for row in rows[: len(EDGE_CASE_TEXTS)]
    ] * 2
    assert runs_without_python(restored_df)
    assert SKETCHES.merge_by(fingerprint(create_docs_df(spark, [])), "doc_id").isEmpty()
