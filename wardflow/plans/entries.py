"""Stock ledger entries for calls (requests) and edits (updates), and the resulting balances.

Entries follow `schemas.ENTRY_SCHEMA`. A settled entry also has a `status`, the medication's prior
`name` and `dosage_before`, and the resulting `dosage_after`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import timestamp_or_now
from wardflow.operators.balances import MAY_BE_LAST, NOT_FOUND, OK, settle_requests
from wardflow.operators.joins import lookup_join, semi_join_by_key
from wardflow.operators.segments import SEGMENT_COLUMN, Segments
from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import audit
from wardflow.plans.stock import BALANCE_TO_DOSAGE_COLUMNS

# Entry kinds. Calls and edits read from their source tables have an `entry_id`.
CALL = "call"
EDIT = "edit"
SINGLE_CALL = "single_call"
BULK_UPDATE = "bulk_update"
# A compensating refill that reverses a call. It reuses the `entry_id` of that call.
REVERSAL = "reversal"
# Status of an edit that is skipped because its medication already has a higher update ID.
STALE = "stale"

_SOURCE_COLUMN_NAMES = {
    CALL: {"entry_id": "request_id", "change_time": "requested_at"},
    EDIT: {"entry_id": "update_id", "change_time": "changed_at"},
    REVERSAL: {"entry_id": "request_id", "change_time": "reversed_at"},
}


def is_kind(kind: str) -> Column:
    return F.col("entry_kind") == kind


def to_entries(df: DataFrame, kind: str) -> DataFrame:
    """Rename request or update columns to the common entry names and add `entry_kind`."""
    column_mapping = {
        source_col: entry_col
        for entry_col, source_col in _SOURCE_COLUMN_NAMES[kind].items()
    }
    return with_constant_columns(df.withColumnsRenamed(column_mapping), entry_kind=kind)


def select_entries_of_kind(entries: DataFrame, kind: str) -> DataFrame:
    """Filter `entries` to one `kind` and restore the column names of its source table."""
    return (
        entries.filter(is_kind(kind))
        .drop("entry_kind")
        .withColumnsRenamed(_SOURCE_COLUMN_NAMES[kind])
    )


def settle_calls(calls: DataFrame, balances: DataFrame) -> DataFrame:
    """Deduplicate the calls and apply them in ascending `entry_id` order."""
    segments = Segments.plan(calls, "medication_id", "entry_id")
    return _settle_withdrawals(calls, balances, segments, mark_closing=True)


def build_refunds(
    settled_calls: DataFrame,
    request_ids: DataFrame,
    reversed_at: datetime | None = None,
) -> DataFrame:
    """Build a refill, stamped `reversed_at`, for each successful withdrawal in `request_ids`."""
    withdrawals = settled_calls.filter((F.col("status") == OK) & (F.col("amount") > 0))
    return semi_join_by_key(withdrawals, request_ids, "request_id").select(
        "request_id",
        "medication_id",
        (-F.col("amount")).alias("amount"),
        timestamp_or_now(reversed_at).alias("reversed_at"),
    )


def settle_reversals(reversals: DataFrame, balances: DataFrame) -> DataFrame:
    """Apply reversals from `build_refunds` in ascending `entry_id` order, like any other refill."""
    return settle_calls(reversals, balances).withColumn("entry_kind", F.lit(REVERSAL))


def settle_arrivals(calls: DataFrame, balances: DataFrame) -> DataFrame:
    """Apply distinct calls in ascending `arrival_id` order and flag late arrivals in `is_late`.

    A call is late if a higher ID was already processed for its medication, either earlier in this
    batch or as recorded in `last_request_id`.
    """
    segments = Segments.plan(calls, "medication_id", "arrival_id")
    settled = segments.reusable(
        _settle_withdrawals(calls, balances, segments, "last_request_id")
    )
    with_max_id = segments.with_highest_so_far(settled, "highest", F.col("entry_id"))
    is_out_of_order = F.greatest("highest", "last_request_id") > F.col("entry_id")
    flagged = with_max_id.withColumn(
        "is_late", (F.col("status") != NOT_FOUND) & is_out_of_order
    )
    return flagged.drop("highest", "last_request_id", SEGMENT_COLUMN)


def settle_edits(
    edits: DataFrame, balances: DataFrame, *, may_be_stale: bool = True
) -> DataFrame:
    """Deduplicate the edits and apply them in ascending `entry_id` order.

    Edits with an ID below their medication's `last_update_id` are marked stale. Pass
    `may_be_stale=False` to skip this check if the stock has never been edited.
    """
    updates = select_entries_of_kind(edits, EDIT)
    stale_dfs = []
    if may_be_stale:
        current_state = balances.select(
            "medication_id", "medication_name", "dosage", "last_update_id"
        )
        current_state = current_state.toDF(
            "medication_id", "name", "dosage_before", "last_update_id"
        )
        joined = lookup_join(updates, current_state, "medication_id", "left")
        is_stale = (F.col("update_id") < F.col("last_update_id")).eqNullSafe(True)
        stale_columns = {"status": F.lit(STALE), "dosage_after": F.col("dosage_before")}
        stale_updates = joined.filter(is_stale).drop("last_update_id").distinct()
        stale_dfs.append(stale_updates.withColumns(stale_columns))
        updates = joined.filter(~is_stale).select(updates.columns)
    applied_updates = audit.get_update_transitions(balances, updates).select(
        *updates.columns,
        F.lit(OK).alias("status"),
        F.col("old.medication_name").alias("name"),
        F.col("old.dosage").alias("dosage_before"),
        F.col("dosage").alias("dosage_after"),
    )
    return to_entries(union_by_name([applied_updates, *stale_dfs]), EDIT)


def get_closing_balances(settled: DataFrame, order_col: str) -> DataFrame:
    """Return each existing medication's state after its last `settled` entry by `order_col`.

    Aggregating the name (a string) makes Spark sort all rows, so entries known not to be last are
    filtered out first. Without the `MAY_BE_LAST` flag, entries are instead pre-aggregated by name,
    which needs no sort.
    """
    if MAY_BE_LAST in settled.columns:
        settled = settled.filter(MAY_BE_LAST)
    name = F.col("name")
    if "medication_name" in settled.columns:
        is_applied_edit = is_kind(EDIT) & (F.col("status") == OK)
        name = F.when(is_applied_edit, F.col("medication_name")).otherwise(name)
    states = settled.filter(F.col("status") != NOT_FOUND).select(
        "medication_id",
        order_col,
        name.alias("medication_name"),
        F.col("dosage_after").alias("dosage"),
        F.when(is_kind(EDIT), F.col("entry_id")).alias("last_update_id"),
        F.when(is_kind(CALL), F.col("entry_id")).alias("last_request_id"),
    )
    latest_aggs = [
        F.max_by("dosage", order_col).alias("dosage"),
        F.max("last_update_id").alias("last_update_id"),
        F.max("last_request_id").alias("last_request_id"),
    ]
    if MAY_BE_LAST not in settled.columns:
        grouped_by_name = states.groupBy("medication_id", "medication_name")
        states = grouped_by_name.agg(F.max(order_col).alias(order_col), *latest_aggs)
    latest_name = F.max_by("medication_name", order_col).alias("medication_name")
    return states.groupBy("medication_id").agg(latest_name, *latest_aggs)


def _settle_withdrawals(
    calls: DataFrame,
    balances: DataFrame,
    segments: Segments,
    *details: str,
    mark_closing: bool = False,
) -> DataFrame:
    settled = settle_requests(
        calls.drop("entry_kind"),
        balances.withColumnRenamed("medication_name", "name"),
        segments,
        amount="amount",
        balance="dosage",
        details=["name", *details],
        mark_closing=mark_closing,
    )
    return with_constant_columns(
        settled.withColumnsRenamed(BALANCE_TO_DOSAGE_COLUMNS), entry_kind=CALL
    )
