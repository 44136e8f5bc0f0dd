"""Versioned snapshots stored in numbered folders. The latest committed version is the current one.

A version is committed once Spark has written its `_SUCCESS` marker, so an interrupted write leaves
the previous version current.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from wardflow.session import SKEW_JOIN_SETTINGS, temporary_defaults
from wardflow.sources import files
from wardflow.sources.parquet import write_folder

# Enable the `_SUCCESS` marker explicitly, since the cluster configuration may disable it.
WITH_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_NUMBER = re.compile(r"edition-(\d+)")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/_SUCCESS")


def write_edition(rows: DataFrame, home: str) -> DataFrame:
    """Write `rows` as a new version under `home`, and return the stored data."""
    spark = rows.sparkSession
    folder = next_version_path(spark, home)
    with temporary_defaults(spark, SKEW_JOIN_SETTINGS):
        written_df = write_folder(rows, folder, **WITH_MARKER)
    files.note_as_own(folder)
    expire_versions(spark, home)
    return written_df


def read_latest_version(spark: SparkSession, home: str) -> DataFrame:
    """Read the latest committed version under `home`."""
    if (folder := latest_version_path(spark, home)) is None:
        raise FileNotFoundError(f"{home} holds no finished edition.")
    return spark.read.parquet(folder)


def latest_version_path(spark: SparkSession, home: str) -> str | None:
    return next(
        (
            path
            for path in _list_versions_desc(spark, home)
            if is_committed(spark, path)
        ),
        None,
    )


def next_version_path(spark: SparkSession, home: str) -> str:
    """Return the next unused version path, skipping any left by interrupted writes."""
    matches = (_NUMBER.match(name) for name in files.list_names(spark, home))
    return f"{home}/edition-{max((int(match[1]) for match in matches if match), default=0) + 1:08d}"


def expire_versions(spark: SparkSession, home: str) -> None:
    """Delete versions written by this process, except the latest two, which may still be in use."""
    committed_paths = [
        path for path in _list_versions_desc(spark, home) if is_committed(spark, path)
    ]
    for folder in committed_paths[2:]:
        files.remove_if_owned(spark, folder)


def _list_versions_desc(spark: SparkSession, home: str) -> list[str]:
    names = filter(_NUMBER.match, files.list_names(spark, home))
    return [f"{home}/{name}" for name in sorted(names, reverse=True)]
