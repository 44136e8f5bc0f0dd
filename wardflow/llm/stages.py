"""Run pipeline stages in sequence, each on the materialized output of the previous stage."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import tables
from wardflow.operators.sets import union_by_name
from wardflow.session import SKEW_JOIN_SETTINGS, temporary_defaults
from wardflow.sources import files
from wardflow.workspace import materialize, release

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Apply `stages` to the documents, releasing each result once the next is materialized."""
    docs = tables.read(spark, data_dir, "documents")
    for _, stage in stages:
        previous = docs
        docs = materialize(stage(spark, docs, data_dir))
        release(previous)
    return docs


def run_stages_with_checkpoints(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Like `run_stages`, but checkpoint each result in `work_dir` and skip completed stages.

    Checkpoints are published atomically and keyed by the input files and the stage names so far,
    so changed inputs trigger a full rerun. Code changes are not detected and need a new `work_dir`.
    """
    docs = tables.read(spark, data_dir, "documents")
    lineage = [_fingerprint_inputs(spark, data_dir)]
    for stage_number, (name, stage) in enumerate(stages, 1):
        lineage.append(name)
        digest = hashlib.sha256(repr(lineage).encode()).hexdigest()
        checkpoint_dir = f"{work_dir}/{stage_number}-{name}-{digest[:16]}"
        if not files.exists(spark, checkpoint_dir):
            staging_dir = files.staging_path_for(checkpoint_dir)
            with temporary_defaults(spark, SKEW_JOIN_SETTINGS):
                stage(spark, docs, data_dir).write.parquet(staging_dir)
            files.publish_atomically(spark, staging_dir, checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir)
    return docs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Checksum the input file paths, sizes and modification times without reading data columns."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hash = F.xxhash64(*metadata_cols).alias("state")
    file_hashes = union_by_name(
        tables.read(spark, data_dir, table).select(file_hash) for table in _INPUT_TABLES
    )
    return str(file_hashes.distinct().agg(F.bit_xor("state")).first()[0])
