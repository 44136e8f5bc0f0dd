"""Dump a table as delimited text and verify that it can be restored."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import Table
from wardflow.sources import files
from wardflow.sources.delimited import read_delimited, text_columns, write_delimited


def next_dump_path(spark: SparkSession, location: str) -> str:
    """Return the next dump directory under `location`: `dump-000001`, `dump-000002` and so on."""
    matches = (
        re.fullmatch(r"dump-(\d+)", name) for name in files.list_names(spark, location)
    )
    last_number = max((int(match[1]) for match in matches if match), default=0)
    return f"{location}/dump-{last_number + 1:06d}"


def dump_and_verify(rows: DataFrame, table: Table, location: str) -> DataFrame:
    """Dump `rows` to `<location>/<table>` and check the result with `verify_dump`.

    The directory is published atomically. Raises `FileExistsError` if it already exists.
    """
    dump_path = f"{location}/{table.name}"
    if files.exists(rows.sparkSession, dump_path):
        raise FileExistsError(dump_path)
    staging_path = files.staging_path_for(dump_path)
    write_delimited(rows, staging_path)
    files.publish_atomically(rows.sparkSession, staging_path, dump_path)
    return verify_dump(rows, table, location)


def verify_dump(rows: DataFrame, table: Table, location: str) -> DataFrame:
    """Restore the dump in `<location>/<table>` and return a one-row comparison against `rows`.

    `differing_rows` counts the keys whose row is missing, added or changed in the restored data.
    Rows are compared by checksum to avoid shuffling their text columns.
    """
    spark = rows.sparkSession
    dump_path = f"{location}/{table.name}"
    key = table.rules.primary_key
    metrics = _row_measures(table)
    original = rows.select(key, _checksum(table).alias("original"))
    restored = (
        read_delimited(spark, dump_path, table.schema)
        .groupBy(key)
        .agg(
            F.max(_checksum(table)).alias("restored"),
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    is_mismatch = ~F.col("original").eqNullSafe(F.col("restored")) | (
        F.col("n_rows") > 1
    )
    return original.join(restored, key, "full").select(
        F.lit(table.name).alias("table_name"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics),
        F.count_if(is_mismatch).alias("differing_rows"),
    )


def _checksum(table: Table) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return F.xxhash64(*table.columns, *map(F.isnull, table.columns))


def _row_measures(table: Table) -> dict[str, Column]:
    text_cols = [F.col(name) for name in text_columns(table.schema)]
    return {
        "n_rows": F.lit(1),
        "null_cells": sum(F.isnull(name).cast("int") for name in table.columns),
        "empty_cells": sum(
            (col.eqNullSafe("").cast("int") for col in text_cols), F.lit(0)
        ),
        "text_chars": sum(
            (F.coalesce(F.length(col), F.lit(0)) for col in text_cols), F.lit(0)
        ),
    }
