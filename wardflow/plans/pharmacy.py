"""Apply edits and withdrawal calls to the same stock, interleaved by event time.

An edit overwrites the stock regardless of its previous value. Each state of a medication, stored
or edited, is therefore an independent account that covers the calls up to the next edit, and all
accounts can be settled in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.balances import OK, settle_within_partitions, settle_requests
from wardflow.operators.joins import lookup_join
from wardflow.operators.segments import SEGMENT_COLUMN, Segments
from wardflow.operators.sets import union_by_name
from wardflow.plans.entries import CALL, EDIT, STALE, is_kind
from wardflow.plans.stock import BALANCE_TO_DOSAGE_COLUMNS
from wardflow.schemas import MEDICATIONS
from wardflow.workspace import materialize, materialize_compact, release

STEP = "step"


def settle_interleaved(
    balances: DataFrame, edits: DataFrame, calls: DataFrame
) -> DataFrame:
    """Deduplicate and settle edits and calls, each kind in ascending id order.

    The two kinds are interleaved by `clock`, with nulls first and edits before calls on ties.
    """
    entries = union_by_name(with_event_clock(df, "entry_id") for df in (edits, calls))
    return settle_in_order(
        balances, materialize(entries), "clock", is_kind(CALL), "entry_id"
    )


def with_event_clock(
    entries: DataFrame, order_by: str, prior: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `entries` of one kind and add a `clock` column in epoch microseconds.

    The clock is the running maximum of `change_time` per medication, ordered by `order_by`. It
    starts from the medication's clock in `prior`, if there is one.
    """
    since_epoch = F.expr("change_time - TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    df = entries.withColumn(
        "time", (since_epoch.cast("decimal(20, 6)") * 10**6).cast("long")
    )
    if prior is not None:
        df = union_by_name(
            [df, prior.select("medication_id", F.col("clock").alias("time"))]
        )
    segments = Segments.plan(entries, "medication_id", order_by)
    deduplicated = segments.distribute(df).distinct()
    with_clock = segments.with_highest_so_far(deduplicated, "clock", F.col("time"))
    return with_clock.dropna(subset=order_by).drop(SEGMENT_COLUMN, "time")


def with_release_id(
    ready: DataFrame, batch: DataFrame, prior_clocks: Mapping[str, int | None]
) -> DataFrame:
    """Add `release_id`, the arrival id at which the clocks of both kinds reach the entry's `due`.

    It is never lower than the entry's own `arrival_id`. `batch` holds the entries of the current
    delivery, and `prior_clocks` holds each kind's maximum clock before it. A kind reaches a
    timestamp at the earliest arrival whose clock is at or after it, which is a running minimum
    over descending timestamps.
    """
    # Bitwise NOT reverses the ordering, turning a minimum into a maximum, and cannot overflow.
    window_keys = {"all": F.lit(0), "due": F.bitwise_not("due")}
    ids_by_kind = (
        F.when(is_kind(kind), F.bitwise_not("arrival_id")).alias(kind)
        for kind in prior_clocks
    )
    arrivals = batch.select(F.col("clock").alias("due"), *ids_by_kind)
    arrivals, pending = (
        df.dropna(subset="due").withColumns(window_keys) for df in (arrivals, ready)
    )
    segments = Segments.plan(union_by_name([arrivals, pending]), "all", "due")

    required_ids = []
    for kind, clock in prior_clocks.items():
        is_after_clock = F.lit(True) if clock is None else F.bitwise_not("due") > clock
        required_ids.append(F.when(is_after_clock, F.bitwise_not(f"by_{kind}")))

    def add_release_id(df: DataFrame) -> DataFrame:
        with_max = segments.with_highest_of_each(
            df, {f"by_{k}": F.col(k) for k in prior_clocks}
        )
        return with_max.withColumn("release_id", F.greatest(*required_ids))

    events = union_by_name([pending, arrivals])
    if segments.heavy_copies:
        # Segment boundaries cannot split rows that share a timestamp, but a join can spread them.
        events = events.groupBy(*window_keys).agg(
            *(F.max(kind).alias(kind) for kind in prior_clocks)
        )
        release_ids = add_release_id(materialize(events)).select("due", "release_id")
        resolved = lookup_join(pending, release_ids, "due", "left")
    else:
        resolved = add_release_id(events).dropna(subset="entry_kind")
    resolved = resolved.withColumn("due", F.bitwise_not("due")).select(
        *ready.columns, "release_id"
    )
    released = union_by_name([resolved, ready.filter(F.isnull("due"))])
    return released.withColumn("release_id", F.greatest("release_id", "arrival_id"))


def settle_in_order(
    balances: DataFrame, entries: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Settle deduplicated, materialized edits and calls in the strict order given by `order_by`.

    The resulting `step` column encodes that order within each medication. Each entry applies to
    the preceding state with the highest edit id. An edit is settled as a zero-amount request,
    which yields the dosage that it overwrites.
    """
    stored = balances.select(
        *MEDICATIONS.columns, F.col("last_update_id").alias("entry_id")
    )
    df = union_by_name([entries, stored])
    order_by = (_is_entry(), *order_by)
    segments = Segments.plan(entries, "medication_id", "entry_id")
    results = []
    if segments.hot_keys:
        results.append(
            _settle_in_segments(df.filter(segments.is_hot), order_by, segments.width)
        )
        df = df.filter(~segments.is_hot.eqNullSafe(True))
    results.append(_settle_within_partitions(segments.distribute(df), order_by))

    settled = union_by_name(results).withColumnsRenamed(BALANCE_TO_DOSAGE_COLUMNS)
    is_applied = is_kind(EDIT) & ~F.col("is_overtaken")
    result_columns = {
        "status": F.when(is_applied, OK)
        .when(is_kind(EDIT), STALE)
        .otherwise(F.col("status")),
        "dosage_after": F.when(is_applied, F.col("dosage")).otherwise(
            F.col("dosage_after")
        ),
    }
    return settled.withColumns(result_columns).drop("account", "asked", "is_overtaken")


def _settle_within_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign steps and settle medications that each occupy one partition, without reshuffling."""
    sort_keys = {
        f"_order_{i}": F.col(c) if isinstance(c, str) else c
        for i, c in enumerate(order_by)
    }
    window = Window.partitionBy("medication_id", SEGMENT_COLUMN).orderBy(*sort_keys)
    state = F.when(_is_state(), F.struct("entry_id", STEP, "medication_name", "dosage"))
    requests = (
        df.withColumns(sort_keys)
        .withColumn(STEP, F.row_number().over(window).cast("long"))
        .withColumn(
            "met", F.max(state).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .filter(_is_entry())
        .sortWithinPartitions("medication_id", SEGMENT_COLUMN, *sort_keys)
        .withColumns(
            {"name": F.col("met.medication_name"), "opening": F.col("met.dosage")}
        )
        .select(
            *df.drop(SEGMENT_COLUMN).columns,
            STEP,
            *_requested_change_columns(),
            "name",
            "opening",
        )
    )
    account_args = {"account": F.col("account"), "balance": F.col("opening")}
    settled = settle_within_partitions(
        requests, key="medication_id", order=STEP, amount="asked", **account_args
    )
    return settled.drop("opening")


def _settle_in_segments(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    """Assign steps and settle hot medications, splitting each one across multiple tasks."""
    sort_keys = "medication_id", *order_by
    partitioned = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    steps = materialize_compact(
        ordered.withColumn(STEP, F.monotonically_increasing_id())
    )

    state = F.when(_is_state(), F.struct("entry_id", STEP))
    with_state = Segments.plan(steps, "medication_id", STEP).with_highest_before(
        steps, "met", state
    )
    requests = materialize_compact(
        with_state.filter(_is_entry()).select(
            *steps.columns, *_requested_change_columns()
        )
    )
    accounts = steps.filter(_is_state()).select(STEP, "medication_name", "dosage")
    accounts = materialize(accounts.toDF("account", "name", "opening"))
    release(steps)

    segments = Segments.plan(requests, "account", STEP)
    return settle_requests(
        requests,
        accounts,
        segments,
        amount="asked",
        balance="opening",
        details=["name"],
    )


def _requested_change_columns() -> list[Column]:
    """Return an entry's account, requested amount and stale flag, given its prior state `met`."""
    return [
        F.col("met")[STEP].alias("account"),
        F.when(is_kind(EDIT), 0).otherwise(F.col("amount")).alias("asked"),
        (F.col("met.entry_id") > F.col("entry_id"))
        .eqNullSafe(True)
        .alias("is_overtaken"),
    ]


def _is_entry() -> Column:
    return F.col("entry_kind").isNotNull()


def _is_state() -> Column:
    return ~F.col("entry_kind").eqNullSafe(CALL)
