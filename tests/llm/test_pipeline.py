"""Tests for the corpus pipeline, using synthetic documents with one injected case per stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset
from wardflow.llm import bpe, tables

BENCHMARK_ITEM = generate_prose(7000, 40)
INTERNAL_COLUMN_NAMES = (
    "score predicted variant class_id count row leaky_id spans words kind ids".split()
)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_prose(n, 100 + n) for n in range(60)}
    low_quality_texts = {
        100 + n: "!! ".join(generate_prose(100 + n, 100 + n).upper().split())
        for n in range(30)
    }
    injected_texts = {
        200: clean_texts[3],
        201: f"{clean_texts[4]} The end.",
        202: f"{generate_prose(202, 80)} {BENCHMARK_ITEM} {generate_prose(203, 30)}",
        203: f"{generate_prose(204, 70)} Write to made.up@example.org today. {generate_prose(205, 70)}",
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, None, None, None)
            for n, text in (clean_texts | low_quality_texts | injected_texts).items()
        ]
        * 2,
        labels=[
            (n, int(n in clean_texts), None) for n in clean_texts | low_quality_texts
        ],
        benchmark=[(1, BENCHMARK_ITEM), (None, None)],
    )
    expected_texts = clean_texts | {
        203: injected_texts[203].replace("made.up@example.org", "[EMAIL]")
    }
    tokenizer = bpe.Vocabulary.load().tokenizer()
    expected = [(n, *tokenizer.encode(text).ids) for n, text in expected_texts.items()]
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert row_multiset([(row.doc_id, *row.ids) for row in rows]) == row_multiset(
        expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows.append(rows[3])
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    docs = with_conflicting_columns(
        tables.read(spark, data_dir, "documents"), *INTERNAL_COLUMN_NAMES
    )
    output_df = stage(spark, docs, data_dir)
    result = output_df.collect()
    # Documents 1 and 2 are both blank, and document 3 is duplicated.
    dropped_ids = row_multiset([(2,), (3,)] if name == "near_duplicates" else [])
    assert (
        row_multiset([row[:1] for row in result])
        == row_multiset([row[:1] for row in rows]) - dropped_ids
    )
    if name == "tokens":
        assert all(
            (row.n_tokens == 0) == (row.doc_id in (None, 1, 2)) for row in result
        )
    else:
        assert output_df.dtypes == docs.dtypes
        assert all(row[:2] == rows[row.doc_id or 0][:2] for row in result)
        assert {value for row in result for value in row[5:]} == {"mine"}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
