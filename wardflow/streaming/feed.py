"""File stream sources, and helpers for processing their rows in order."""

import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.schemas import LONG_RANGE, Table
from wardflow.sources.files import OF_ANY_AGE
from wardflow.workspace import materialize

# By default, a chunk is a third of the backlog, clamped to these byte sizes. This limits the work
# lost when a job is interrupted.
_SMALLEST_DELIVERY = 16 * 2**10
_LARGEST_DELIVERY = 64 * 2**30
_DEFAULT_DELIVERIES = 3
# Sort the input first if overlapping file ranges would push read amplification above this factor.
_MAX_READS = 4
_MAX_FILES_PER_BATCH = 10_000


class _FileRange(NamedTuple):
    table: str
    path: str
    size: int
    n_rows: int
    lowest: int
    highest: int

    def overlaps(self, key_range: range) -> bool:
        return self.lowest < key_range.stop and self.highest >= key_range.start


def read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, whole: bool = False
) -> DataFrame:
    """Stream an input table's files in place, without copying them.

    File order is arbitrary, so jobs that depend on row order should set `whole`, which puts all
    unprocessed files in a single micro-batch.
    """
    reader = spark.readStream.schema(table.schema).options(**OF_ANY_AGE)
    if not whole:
        reader = reader.option("maxFilesPerTrigger", _MAX_FILES_PER_BATCH)
    # The braces make the path a glob, which can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{table.name}}}.parquet")


def read_order_key_stream(
    spark: SparkSession, data_dir: str, tables: Sequence[Table], order_key: str
) -> DataFrame:
    """Union the streams of `tables`, keeping each row's file metadata and `order_key` as `place`."""
    columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        F.col(order_key).alias("place"),
    )
    streams = {
        table.name: read_table_stream(spark, data_dir, table, whole=True)
        for table in tables
    }
    return union_by_name(
        with_constant_columns(stream.select(*columns), table=name)
        for name, stream in streams.items()
    )


def run_available_now(sink: DataStreamWriter) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = sink.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_in_deliveries(
    batch_df: DataFrame,
    spark: SparkSession,
    tables: Sequence[Table],
    order_key: str,
    process_chunk: Callable[..., None],
    delivery_bytes: int | None = None,
) -> None:
    """Process a `read_order_key_stream` batch in ascending chunks of about `delivery_bytes`.

    `process_chunk` receives one DataFrame per table. Rows with the same `order_key` stay in the
    same chunk. Each chunk (delivery) reads only the files that overlap its key range. No data is
    copied unless the files overlap so much that they must be sorted first. The driver holds one
    row per file, as the file stream itself does.
    """
    aggregates = F.count("*"), F.min("place"), F.max("place")
    file_stats_df = (
        batch_df.groupBy("table", "file_path", "file_size").agg(*aggregates).dropna()
    )
    files = [_FileRange(*row) for row in file_stats_df.collect()]
    if not files:
        return

    def read_files(table: Table, key_range: range = LONG_RANGE) -> DataFrame:
        paths = (
            f.path for f in files if f.table == table.name and f.overlaps(key_range)
        )
        return spark.read.schema(table.schema).parquet(
            *map(_uri_to_escaped_path, paths)
        )

    total_bytes = sum(f.size for f in files)
    default_bytes = min(
        max(total_bytes // _DEFAULT_DELIVERIES + 1, _SMALLEST_DELIVERY),
        _LARGEST_DELIVERY,
    )
    n_chunks = math.ceil(total_bytes / (delivery_bytes or default_bytes))
    n_chunks = min(n_chunks, sum(f.n_rows for f in files))
    key_ranges = _split_into_ranges(
        union_by_name(read_files(table).select(order_key) for table in tables), n_chunks
    )

    sorted_dfs = []
    if (
        sum(f.size for key_range in key_ranges for f in files if f.overlaps(key_range))
        > _MAX_READS * total_bytes
    ):
        sorted_dfs = [
            materialize(read_files(table).orderBy(order_key)) for table in tables
        ]
    for key_range in key_ranges:
        source_dfs = sorted_dfs or [read_files(table, key_range) for table in tables]
        process_chunk(
            *(
                df.filter(F.col(order_key).between(key_range.start, key_range.stop - 1))
                for df in source_dfs
            )
        )


def _split_into_ranges(keys_df: DataFrame, count: int) -> list[range]:
    """Split `LONG_RANGE` into at most `count` ranges with roughly equal row counts in `keys_df`."""
    boundaries = {LONG_RANGE.start, LONG_RANGE.stop}
    if quantiles := [i / count for i in range(1, count)]:
        [upper_bounds] = keys_df.agg(
            F.percentile_approx(keys_df.columns[0], quantiles, 100 * count)
        ).first()
        boundaries |= {upper_bound + 1 for upper_bound in upper_bounds}
    return [range(*bounds) for bounds in pairwise(sorted(boundaries))]


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it is read literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
