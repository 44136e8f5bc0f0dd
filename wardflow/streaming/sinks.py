"""Streaming sinks: a `foreachBatch` sink for writing runs to a ledger, and a Parquet file sink.

Order-dependent jobs, such as withdrawals, audits and validated loads, keep their state in the
target ledger rather than Spark's state store, which would send all rows of a hot key to one task.
Each micro-batch runs the same skew-resistant logic as a bulk run. That logic skips rows already in
the ledger, so replaying a batch after a failure is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardflow.session import SKEW_JOIN_SETTINGS, temporary_defaults
from wardflow.streaming.feed import run_available_now
from wardflow.workspace import short_lived_intermediates


def stream_folder(home: str, name: str) -> str:
    """Return the folder that holds a stream's `checkpoint` and, if it writes any, its `rows`."""
    return f"{home}/streams/{name}"


def foreach_batch_sink(
    stream: DataFrame,
    home: str,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a `foreachBatch` sink checkpointed under `home`. `process_batch` must be idempotent."""

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_intermediates(stream.sparkSession):
            process_batch(batch_df)

    sink = stream.writeStream.foreachBatch(run_batch)
    return sink.option("checkpointLocation", f"{stream_folder(home, name)}/checkpoint")


def append_new_rows(
    stream: DataFrame, home: str, name: str, *partition_columns: str
) -> DataFrame:
    """Append unprocessed rows from `stream` to a table under `home`, and return the full table.

    Spark's file sink logs the files of each committed batch, so readers see each row exactly once.
    """
    spark = stream.sparkSession
    folder = stream_folder(home, name)
    sink = stream.writeStream.format("parquet").partitionBy(*partition_columns)
    with temporary_defaults(spark, SKEW_JOIN_SETTINGS):
        run_available_now(
            sink.options(
                path=f"{folder}/rows", checkpointLocation=f"{folder}/checkpoint"
            )
        )
    return (
        spark.read.schema(stream.schema)
        .parquet(f"{folder}/rows")
        .select(stream.columns)
    )
