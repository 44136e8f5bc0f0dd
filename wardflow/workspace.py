"""Shared storage for truncating lineage and for outputs that have no explicit location.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. They survive executor
loss and give the optimizer accurate size statistics, so it broadcasts only small tables.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from wardflow.session import (
    SKEW_JOIN_SETTINGS,
    get_shuffle_partitions,
    temporary_defaults,
)
from wardflow.sources import files
from wardflow.sources.catalog import Buckets, Namespace
from wardflow.sources.editions import write_edition
from wardflow.sources.parquet import write_folder

# Dictionary encoding slows writes and can make a table look far smaller than it is in memory.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}
# Parquet v2 delta-encodes integers, which works well for IDs and timestamps.
_COMPACT_ENCODING_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Shuffle files are never reread once a result is materialized, so executors can delete them.
_MATERIALIZE_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_releasable_folders: ContextVar[list[str] | None] = ContextVar(
    "releasable", default=None
)
_folders_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/wardflow/{prefix}-{uuid.uuid4().hex}"


def save_snapshot(rows: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Save `rows` as the latest version of `name` under `location` (default: a new folder)."""
    return write_edition(
        rows, f"{location or new_folder_path(rows.sparkSession, 'snapshots')}/{name}"
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to Parquet with the writer `options` and read them back, truncating lineage.

    The files are deleted when the result is released, or at the latest when the session ends.
    """
    folder = new_folder_path(rows.sparkSession, "intermediate")
    with temporary_defaults(rows.sparkSession, _MATERIALIZE_SETTINGS):
        return _track_folder(
            write_folder(rows, folder, **_PLAIN_ENCODING_OPTIONS, **options), folder
        )


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame with compact encoding.

    Avoid using the result as the lookup side of a join: Spark underestimates its size and may
    broadcast it.
    """
    return materialize(rows, **_COMPACT_ENCODING_OPTIONS)


def materialize_measured(
    rows: DataFrame, *, compact: bool = False, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the metrics observed during the write."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    materialize_fn = materialize_compact if compact else materialize
    return materialize_fn(rows.observe(observation, *metric_exprs)), observation.get


def materialize_bucketed(
    rows: DataFrame, *key_columns: str, count: int | None = None
) -> DataFrame:
    """Materialize `rows` bucketed by `key_columns`, so joins and aggregations on them skip a shuffle.

    Each task writes one file per bucket it encounters, so each input partition should contain only
    a few keys.
    """
    spark = rows.sparkSession
    table_name = _unique_table_name()
    count = count or get_shuffle_partitions(spark)
    # Sort explicitly: Spark plans no sort while a ledger write has concurrent writers enabled, but
    # needs one if that write finishes first.
    sorted_df = rows.sortWithinPartitions(F.pmod(F.hash(*key_columns), F.lit(count)))
    writer = sorted_df.write.bucketBy(count, *key_columns)
    return _read_and_drop(spark, table_name, _save_table(spark, writer, table_name))


def materialize_by_kind(
    rows: DataFrame, key: str, kinds: Sequence[str]
) -> list[DataFrame]:
    """Materialize `rows` bucketed by `key` in one pass, returning one DataFrame per `kind` value.

    Each result can be released independently.
    """
    spark = rows.sparkSession
    table_name = _unique_table_name()
    buckets = Buckets(key, get_shuffle_partitions(spark))
    namespace = Namespace(spark, "default")
    folder = _save_table(
        spark, rows.write.partitionBy("kind").bucketBy(buckets.count, key), table_name
    )
    _read_and_drop(spark, table_name, folder)
    results = []
    for partition_path in (f"{folder}/kind={kind}" for kind in kinds):
        files.make_folder(spark, partition_path)
        namespace.declare(table_name, rows.drop("kind").schema, partition_path, buckets)
        results.append(_read_and_drop(spark, table_name, partition_path))
    return results


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed, ignoring any others."""
    for df in dfs:
        if folder := _folders_by_dataframe.pop(df, None):
            _remove_folder(df.sparkSession, folder)


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` created inside the block.

    A stream can run for months, so per-batch cleanup cannot wait until the session ends.
    """
    scoped_folders: list[str] = []
    token = _releasable_folders.set(scoped_folders)
    try:
        yield
    finally:
        _releasable_folders.reset(token)
        for folder in scoped_folders:
            _remove_folder(spark, folder)


def _unique_table_name() -> str:
    return f"wardflow_intermediate_{uuid.uuid4().hex}"


def _save_table(spark: SparkSession, writer: DataFrameWriter, table_name: str) -> str:
    folder = files.qualify_path(spark, new_folder_path(spark, "intermediate"))
    writer = writer.options(compression="zstd", **_PLAIN_ENCODING_OPTIONS)
    with temporary_defaults(spark, _MATERIALIZE_SETTINGS):
        writer.saveAsTable(
            f"spark_catalog.default.{table_name}", "parquet", path=folder
        )
    return folder


def _read_and_drop(spark: SparkSession, table_name: str, folder: str) -> DataFrame:
    """Load a table as a DataFrame, then drop its catalog entry.

    Bucketing metadata requires a catalog entry, but only until the DataFrame is resolved.
    """
    try:
        return _track_folder(spark.table(f"spark_catalog.default.{table_name}"), folder)
    finally:
        spark.sql(f"DROP TABLE spark_catalog.default.{table_name}")


def _track_folder(df: DataFrame, folder: str) -> DataFrame:
    _folders_by_dataframe[df] = folder
    scoped_folders = _releasable_folders.get()
    if scoped_folders is None:
        file_system, path = files.resolve_hadoop_path(df.sparkSession, folder)
        file_system.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    return df


def _remove_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)
