"""The withdrawal ledger and the reports derived from it.

A medication's `dosage` is its stock in units. The ledger has one row per request, with its
`status` and the stock before and after it. See `operators.balances` for the settlement rule.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import date_literal
from wardflow.operators.balances import INSUFFICIENT, NOT_FOUND, OK, settle_requests
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranks import exact_medians
from wardflow.operators.segments import Segments, spread

REORDER_THRESHOLD = 5
BALANCE_TO_DOSAGE_COLUMNS = {
    "balance_before": "dosage_before",
    "balance_after": "dosage_after",
}


def request_segments(requests: DataFrame) -> Segments:
    """Plan segments that split the requests of hot medications across multiple tasks."""
    return Segments.plan(requests, "medication_id", "request_id")


def ledger(
    requests: DataFrame,
    medications: DataFrame,
    segments: Segments | None = None,
    closing_only: bool = False,
) -> DataFrame:
    """Deduplicate the requests and settle them in ascending `request_id` order.

    With `closing_only`, most entries that `closing_stock` does not need are omitted.
    """
    settled = settle_requests(
        requests,
        medications,
        segments or request_segments(requests),
        amount="amount",
        balance="dosage",
        closing_only=closing_only,
    )
    return settled.withColumnsRenamed(BALANCE_TO_DOSAGE_COLUMNS)


def closing_stock(
    medications: DataFrame, entries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return `medications` after the ledger `entries`, with any `extra_aggs` over those entries."""
    per_medication = entries.groupBy("medication_id").agg(
        F.max_by("dosage_after", "request_id").alias("closing"),
        F.lit(True).alias("moved"),
        *extra_aggs
    )
    # Null is a valid closing stock, so it cannot be coalesced with the opening stock.
    dosage = F.when(F.col("moved"), F.col("closing")).otherwise(F.col("dosage"))
    joined = medications.join(per_medication, "medication_id", "left")
    return joined.withColumn("dosage", dosage).drop("closing", "moved")


def low_stock_alerts(entries: DataFrame, level: int = REORDER_THRESHOLD) -> DataFrame:
    """Return the entries that reduced a stock from at least `level` to below it."""
    alerts = entries.filter(
        (F.col("dosage_before") >= level) & (F.col("dosage_after") < level)
    )
    return alerts.select(
        "request_id", "medication_id", "requested_at", "dosage_before", "dosage_after"
    )


def movement_summary(entries: DataFrame, period: Column) -> DataFrame:
    """Return opening and closing stock and status counts per `period` and known medication."""
    return (
        _filter_known_medications(entries)
        .groupBy(period, "medication_id")
        .agg(
            F.min_by("dosage_before", "request_id").alias("opening_dosage"),
            F.max_by("dosage_after", "request_id").alias("closing_dosage"),
            F.count_if(F.col("status") == OK).alias("n_ok"),
            F.count_if(F.col("status") == INSUFFICIENT).alias("n_insufficient"),
        )
    )


def daily_movement(entries: DataFrame) -> DataFrame:
    """Return daily requests, rejections, units out and in, and min stock per known medication."""
    accepted_amount = F.when(F.col("status") == OK, F.col("amount").cast("long"))
    return (
        _filter_known_medications(entries)
        .dropna(subset="requested_at")
        .groupBy("medication_id", request_date())
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("status") == INSUFFICIENT).alias("n_refused"),
            _sum_of_positives(accepted_amount).alias("units_out"),
            _sum_of_positives(-accepted_amount).alias("units_in"),
            F.min("dosage_after").alias("lowest_dosage"),
        )
    )


def shortage_periods(entries: DataFrame, segments: Segments) -> DataFrame:
    """Return each medication's runs of consecutive rejections and the request that ended each.

    This is a gaps-and-islands query: a run and the accepted request that ends it have the same
    number of preceding accepted requests, which serves as the group key.
    """
    is_accepted = F.col("status") == OK
    known = _filter_known_medications(entries).select(
        "medication_id", "request_id", "amount", "status"
    )
    with_run_id = segments.with_total_before(
        segments.reusable(known), "spell", is_accepted.cast("int")
    )
    rejected_id = F.when(~is_accepted, F.col("request_id"))
    return (
        with_run_id.groupBy("medication_id", "spell")
        .agg(
            F.min(rejected_id).alias("first_request_id"),
            F.max(rejected_id).alias("last_request_id"),
            F.count(rejected_id).alias("n_refused"),
            _sum_of_positives(F.when(~is_accepted, F.col("amount"))).alias(
                "units_refused"
            ),
            F.max(F.when(is_accepted, F.col("request_id"))).alias("ended_by"),
        )
        .filter(F.col("n_refused") > 0)
        .drop("spell")
    )


def reorder_list(
    entries: DataFrame, medications: DataFrame, end_date: date, days: int = 28
) -> DataFrame:
    """Return medications whose closing stock is below demand in the `days` ending on `end_date`."""
    start_date = end_date - timedelta(days=days - 1)
    is_recent = request_date().between(date_literal(start_date), date_literal(end_date))
    demand = _sum_of_positives(F.when(is_recent, F.col("amount"))).alias(
        "recent_demand"
    )
    return (
        closing_stock(medications, entries, demand)
        .withColumn(
            "order_units", F.col("recent_demand") - F.coalesce("dosage", F.lit(0))
        )
        .filter((F.col("recent_demand") > 0) & (F.col("order_units") > 0))
        .withColumnRenamed("dosage", "closing_dosage")
    )


def reconciliation(entries: DataFrame, medications: DataFrame) -> DataFrame:
    """Check per medication that the opening stock plus audited changes equals the closing stock.

    This holds unless a request with a null amount set the stock to null, which is not audited.
    """
    delta = F.col("dosage_after") - F.col("dosage_before")
    nulls_stock = F.col("dosage_before").isNotNull() & F.col("dosage_after").isNull()
    closing = closing_stock(
        medications.select(
            "medication_id", F.col("dosage").alias("opening_dosage"), "dosage"
        ),
        entries,
        F.count_if(delta != 0).alias("audit_rows"),
        F.sum(delta).alias("audited_change"),
        F.min(F.when(nulls_stock, F.col("request_id"))).alias("erased_by"),
    ).fillna(0, ["audit_rows", "audited_change"])
    is_balanced = (F.col("opening_dosage") + F.col("audited_change")).eqNullSafe(
        F.col("dosage")
    )
    return closing.withColumn("adds_up", is_balanced).withColumnRenamed(
        "dosage", "closing_dosage"
    )


def low_stock(medications: DataFrame, amount: int) -> DataFrame:
    """Return medications that cannot cover a withdrawal of `amount`, with their shortfall."""
    dosage = F.col("dosage")
    state = F.when(dosage.isNull(), "unknown").when(dosage <= 0, "out").otherwise("low")
    return medications.filter(dosage.isNull() | (dosage < amount)).withColumns(
        {"stock_state": state, "shortfall": amount - dosage.cast("long")}
    )


def filter_withdrawals(requests: DataFrame) -> DataFrame:
    """Keep requests with a medication id and a positive amount, excluding refills and nulls."""
    return requests.filter(F.col("medication_id").isNotNull() & (F.col("amount") > 0))


def request_date() -> Column:
    return F.col("requested_at").cast("date").alias("request_date")


def find_outlier_withdrawals(requests: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return withdrawals of more than `factor` times their medication's exact median amount."""
    withdrawals = filter_withdrawals(requests).select(
        "request_id", "medication_id", "amount"
    )
    segments = Segments.plan(requests, "medication_id", "amount")
    # Repartition first, or partial aggregation would hash each file split to drop few duplicates.
    medians = exact_medians(
        spread(withdrawals, segments.width, "request_id").distinct(), segments
    )
    return (
        lookup_join(withdrawals, medians, "medication_id")
        .filter(F.col("amount") > factor * F.col("median"))
        .select(*withdrawals.columns, "median", "n_rows")
        .distinct()
        .withColumnsRenamed({"median": "median_amount", "n_rows": "n_requests"})
    )


def _filter_known_medications(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("status") != NOT_FOUND)


def _sum_of_positives(value: Column) -> Column:
    return F.sum(F.greatest(value, F.lit(0)))
