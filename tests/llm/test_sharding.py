"""Tests that sharding matches a recursive bucket-splitting reference and preserves every row."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    runs_without_python,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables
from wardflow.llm.sharding import ROW_OVERHEAD_BYTES, Directory, write_shards


def reference_assign_shards(rows, max_bytes, prefix=""):
    """Yield (doc_id, shard) for each (doc_id, text, 64-bit hash) row."""
    total_bytes = sum(
        len((text or "").encode()) + ROW_OVERHEAD_BYTES for _, text, _ in rows
    )
    if total_bytes <= max_bytes or len({id_hash for *_, id_hash in rows}) == 1:
        yield from ((doc_id, f"s{prefix}") for doc_id, *_ in rows)
        return
    for bit in (0, 1):
        child_rows = [row for row in rows if row[2] >> (63 - len(prefix)) & 1 == bit]
        yield from reference_assign_shards(child_rows, max_bytes, f"{prefix}{bit}")


@pytest.mark.parametrize("max_bytes", [150, 40_000, 10**9])
def test_splits_only_oversized_buckets(strained, max_bytes):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *("é" * (n % 70) for n in range(3000))]),
        *[(None, "x")] * 9,
    ]
    docs = create_df(strained, DOCS_SCHEMA, rows + [(7, "again")] * 900)
    sharded_df = Directory.plan(docs, max_bytes).assign(docs)
    hashed_rows = docs.withColumn("hash", F.xxhash64("doc_id")).collect()
    assert row_multiset(sharded_df.select("doc_id", "shard")) == row_multiset(
        [*reference_assign_shards(hashed_rows, max_bytes)]
    )
    assert runs_without_python(sharded_df)


def test_adding_data_moves_rows_only_to_child_shards(spark):
    expanded_df = create_docs_df(spark, ["x" * 68] * 1300)
    original_df = expanded_df.filter("doc_id < 1200")
    before, after = (
        dict(
            Directory.plan(docs, 4000)
            .assign(original_df)
            .select("doc_id", "shard")
            .collect()
        )
        for docs in (original_df, expanded_df)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0 < sum(before[doc_id] != after[doc_id] for doc_id in before) < len(before) / 2
    )


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    conflicting_columns = (
        "hash",
        "bytes",
        "_directory_depth",
        "_directory_prefix",
        "_directory_row",
    )
    docs = with_conflicting_columns(
        create_docs_df(spark, [None, *["some text"] * 200]), *conflicting_columns
    )
    written_df = write_shards(
        docs.withColumn("shard", F.lit(1)), str(tmp_path / "shards"), 2000
    )
    assert row_multiset(written_df.drop("shard")) == row_multiset(docs)
    partition_dirs = [file.parent.name for file in Path(tmp_path).rglob("*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard={row.shard}" for row in written_df.collect()}
    )
    assert write_shards(create_docs_df(spark, []), str(tmp_path / "none")).isEmpty()


def test_job_shards_every_document_within_size_limit(spark, small_tables):
    sharded_df = jobs.shard_documents(spark, small_tables, max_bytes=60_000)
    assert row_multiset(sharded_df[["doc_id"]]) == row_multiset(
        tables.read(spark, small_tables, "documents")[["doc_id"]]
    )
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("bytes").collect()
    ]
    assert len(shard_sizes) > 4 and max(shard_sizes) <= 60_000
