"""Running totals, persisted to a table and updated on every micro-batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.changes import find_new_rows
from wardflow.plans import stock
from wardflow.sources.catalog import Namespace
from wardflow.sources.editions import (
    latest_version_path,
    read_latest_version,
    write_edition,
)
from wardflow.sources.ledger import Ledger, Section
from wardflow.streaming.feed import run_available_now
from wardflow.streaming.sinks import foreach_batch_sink
from wardflow.workspace import materialize

VISIT_COUNTS = "visit_counts"
DAILY_DEMAND = "daily_demand"
THRESHOLDS = (30, 45, 60, 75, 90, 120)

_COUNTED_REQUESTS = "counted_requests"
_SUM_OF_RUNS_QUERY = """
SELECT medication_id, request_date, sum(n_requests) AS n_requests, sum(units) AS units,
       max(largest_amount) AS largest_amount
FROM {rows} GROUP BY medication_id, request_date"""


def count_visits(
    visits: DataFrame, home: str, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Process new visits and return the stored `visit_count` at or above each duration `threshold`.

    The streaming state is a single row. Each batch writes a new version of the counts under `home`.
    """

    def count_by_threshold(df: DataFrame) -> DataFrame:
        threshold_counts = [
            F.struct(
                F.lit(minutes).alias("threshold"),
                F.count_if(F.col("visit_duration") >= minutes).alias("visit_count"),
            )
            for minutes in thresholds
        ]
        return df.agg(F.array(*threshold_counts).alias("counts")).select(
            F.inline("counts")
        )

    spark = visits.sparkSession
    table_path = f"{home}/{VISIT_COUNTS}"
    if latest_version_path(spark, table_path) is None:
        write_edition(
            count_by_threshold(spark.range(0).toDF("visit_duration")), table_path
        )
    write_counts = partial(write_edition, home=table_path)
    run_available_now(
        foreach_batch_sink(
            count_by_threshold(visits), home, VISIT_COUNTS, write_counts
        ).outputMode("complete")
    )
    return read_latest_version(spark, table_path)


def daily_demand(requests: DataFrame, home: Namespace) -> DataFrame:
    """Process new requests and return the count, units and largest amount per medication and day.

    Duplicate and late requests can arrive at any time, so no watermark could safely evict Spark's
    state. Instead, each batch appends its processed request IDs and partial aggregates to a ledger.
    The `daily_demand` view combines them, so a late request updates its own day without a rewrite.
    """
    withdrawals_df = stock.filter_withdrawals(requests).dropna(subset="requested_at")
    withdrawals_df = withdrawals_df.select(
        "request_id", "medication_id", stock.request_date(), "amount"
    )
    ids_section = Section(_COUNTED_REQUESTS, withdrawals_df.select("request_id").schema)
    totals_section = Section(
        DAILY_DEMAND,
        _aggregate_daily_demand(withdrawals_df).schema,
        query=_SUM_OF_RUNS_QUERY,
    )
    ledger = Ledger(home, "demand_ledger", [ids_section, totals_section])

    def process_batch(batch_df: DataFrame) -> None:
        processed_df = ledger.read(_COUNTED_REQUESTS) if ledger.runs() else None
        if (new_df := find_new_rows(processed_df, batch_df, "request_id")) is not None:
            new_df = materialize(new_df.distinct())
            ledger.post(
                {
                    _COUNTED_REQUESTS: new_df,
                    DAILY_DEMAND: _aggregate_daily_demand(new_df),
                }
            )

    run_available_now(
        foreach_batch_sink(withdrawals_df, home.location, DAILY_DEMAND, process_batch)
    )
    return ledger.select(DAILY_DEMAND, _SUM_OF_RUNS_QUERY)


def _aggregate_daily_demand(requests: DataFrame) -> DataFrame:
    return requests.groupBy("medication_id", "request_date").agg(
        F.count("*").alias("n_requests"),
        F.sum("amount").alias("units"),
        F.max("amount").alias("largest_amount"),
    )
