"""Applying two streams, medication updates and dosage requests, to the stock in event-time order.

An entry is buffered until both streams' watermarks have passed its event time (`clock`) by a fixed
delay, so that out-of-order entries can still be applied before it. Unlike with Spark's watermarks,
late data is never dropped.

The buffer and the watermarks are sections of the stock ledger, and are committed in the same run as
the entries that a batch releases. Watermarks only advance, so a buffered entry is pending exactly
when its `due` is later than the minimum watermark, and no batch rewrites the pending entries.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.changes import deduplicate_wide_rows
from wardflow.operators.sets import union_by_name
from wardflow.plans import pharmacy
from wardflow.plans.entries import CALL, EDIT, is_kind
from wardflow.procedures.stockroom import StockRepository
from wardflow.sources.database import Database
from wardflow.sources.layout import CLOCKS, ENTRIES, HELD
from wardflow.workspace import materialize, materialize_compact, materialize_measured

Watermarks = Mapping[str, int | None]


class ReorderBuffer(StockRepository):
    """Buffers both streams and applies their entries in event-time order.

    Batches must arrive in ascending `arrival_id` order, with equal ids in the same batch.
    """

    def __init__(
        self, database: Database, wait: timedelta = timedelta(hours=1)
    ) -> None:
        if wait < timedelta(0):
            raise ValueError("The wait cannot be negative.")
        super().__init__(database)
        self._wait = wait // timedelta(microseconds=1)

    def deliver(
        self, update_arrivals_df: DataFrame, request_arrivals_df: DataFrame
    ) -> None:
        """Ingest a batch, ignoring redelivered entries, and apply all entries that it releases.

        Entries are ordered by `release_id`, then event time (nulls first), then updates before
        requests, then `arrival_id`.
        """
        with self._changing():
            arrivals_by_kind = {EDIT: update_arrivals_df, CALL: request_arrivals_df}
            new_dfs = [
                self._with_clock(df, kind) for kind, df in arrivals_by_kind.items()
            ]
            if not (new_dfs := [df for df in new_dfs if df is not None]):
                return
            buffered_df = self.ledger.read(HELD).drop("run")
            old_watermarks = self.clocks()
            combined_df = union_by_name([buffered_df.limit(0), *new_dfs])
            batch_df, max_clocks = materialize_measured(
                combined_df, compact=True, **_max_clock_aggregates()
            )
            batch_df = batch_df.withColumn("due", F.col("clock") + self._wait)
            new_watermarks = {
                kind: _max_clock(old_watermarks[kind], max_clocks[kind])
                for kind in old_watermarks
            }

            is_due = _is_releasable(new_watermarks)
            was_due = _is_releasable(old_watermarks)
            released_df = union_by_name(
                [batch_df.filter(is_due), buffered_df.filter(is_due & ~was_due)]
            )
            max_clock = F.max("clock").alias("clock")
            clocks_df = batch_df.groupBy("entry_kind", "medication_id").agg(max_clock)
            self._run(
                pharmacy.with_release_id(released_df, batch_df, old_watermarks),
                add={HELD: batch_df.filter(~is_due), CLOCKS: clocks_df},
            )

    def end_input(self) -> None:
        """Flush the buffer at end of input, applying pending entries with a null `release_id`."""
        with self._changing():
            pending_df = self.waiting()
            if not pending_df.isEmpty():
                flushed_df = pending_df.withColumn(
                    "release_id", F.lit(None).cast("long")
                )
                self._run(flushed_df, replace={HELD: pending_df.limit(0)})

    def waiting(self) -> DataFrame:
        """Return the buffered entries that have not been applied yet."""
        return self.ledger.read(HELD).drop("run").filter(~_is_releasable(self.clocks()))

    def clocks(self) -> Watermarks:
        """Return each stream's maximum event time in microseconds, or None if it has none yet."""
        if not self.ledger.runs(CLOCKS):
            return {EDIT: None, CALL: None}
        aggregates = (
            max_clock.alias(kind) for kind, max_clock in _max_clock_aggregates().items()
        )
        return self.ledger.read(CLOCKS).agg(*aggregates).first().asDict()

    def outcomes(self) -> DataFrame:
        """Return the outcome of every applied entry that has an `arrival_id`."""
        return (
            self.ledger.read(ENTRIES)
            .dropna(subset="arrival_id")
            .select(
                *(
                    "entry_kind",
                    "entry_id",
                    "arrival_id",
                    "medication_id",
                    "release_id",
                ),
                *("status", "dosage_before", "dosage_after"),
            )
        )

    def _with_clock(self, arrivals_df: DataFrame, kind: str) -> DataFrame | None:
        if (new_df := self._unseen(arrivals_df, kind)) is None:
            return None
        deduplicated_df = materialize_compact(
            deduplicate_wide_rows(new_df, "entry_id", "arrival_id")
        )
        stream_clocks_df = self.ledger.read(CLOCKS).filter(is_kind(kind))
        previous_clocks_df = stream_clocks_df.groupBy("medication_id").agg(
            F.max("clock").alias("clock")
        )
        return pharmacy.with_event_clock(
            deduplicated_df, "arrival_id", previous_clocks_df
        )

    def _run(self, released_df: DataFrame, **sections: Mapping[str, DataFrame]) -> None:
        released_df = materialize_compact(released_df.drop("due"))
        balances_df = materialize(self._balances_of(released_df))
        sort_keys = "release_id", "clock", is_kind(CALL), "arrival_id"
        settled_df = pharmacy.settle_in_order(balances_df, released_df, *sort_keys)
        # Entries and balances reuse the same shuffle, so the settled rows are written only once.
        self._post(settled_df, pharmacy.STEP, **sections)


def _max_clock_aggregates() -> dict[str, Column]:
    return {kind: F.max(F.when(is_kind(kind), F.col("clock"))) for kind in (EDIT, CALL)}


def _max_clock(*clocks: int | None) -> int | None:
    return max((clock for clock in clocks if clock is not None), default=None)


def _is_releasable(watermarks: Watermarks) -> Column:
    """Return a predicate for the entries that can be released at the given `watermarks`."""
    has_no_due_time = F.col("due").isNull()
    if None in watermarks.values():
        return has_no_due_time
    return has_no_due_time | (F.col("due") <= min(watermarks.values()))
