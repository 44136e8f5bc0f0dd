"""Apply direct updates to the medication table: stock corrections, renames and inserts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import timestamp_or_now
from wardflow.operators.balances import OK
from wardflow.operators.changes import update_rows
from wardflow.operators.integrity import require_valid_keys
from wardflow.operators.sets import with_constant_columns
from wardflow.plans import audit, entries
from wardflow.plans.entries import BULK_UPDATE, EDIT, STALE
from wardflow.procedures.stockroom import StockRepository
from wardflow.schemas import MEDICATION_UPDATES, MEDICATIONS
from wardflow.sources.layout import BALANCES, ENTRIES, NET_CHANGES
from wardflow.workspace import materialize, materialize_bucketed

_PRIMARY_KEY = MEDICATIONS.rules.primary_key


class MedicationEditor(StockRepository):
    """Updates the stock. Every dosage change is automatically recorded in the audit log."""

    def merge(self, updates: DataFrame) -> None:
        """Apply new updates in ascending id order, tolerating duplicate and out-of-order input.

        An update is stale if its medication has already received a higher id. Stale updates are
        skipped and reported by `overtaken_updates`.
        """
        with self._changing():
            if (settled := self._settle(updates)) is not None:
                self._post(settled, "entry_id")

    def merge_and_compare(
        self, updates: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Apply updates like `merge` and append net dosage changes to `net_changes` in the same run.

        The change rows use `timestamp`, which defaults to now. The new snapshot is bucketed like
        the stock, so comparing the two needs no shuffle.
        """
        with self._changing():
            if (settled := self._settle(updates)) is None:
                return
            n_buckets = self.ledger.buckets.count
            new_balances = entries.get_closing_balances(
                settled, "entry_id"
            ).repartition(n_buckets, _PRIMARY_KEY)
            new_balances = materialize_bucketed(
                new_balances, _PRIMARY_KEY, count=n_buckets
            )
            changes = audit.net_changes(self.stock(), new_balances, timestamp)
            self.ledger.post(
                {ENTRIES: settled, BALANCES: new_balances, NET_CHANGES: changes}
            )

    def update_where(
        self,
        condition: Column | str,
        assignments: Mapping[str, Column | str],
        timestamp: datetime | None = None,
    ) -> None:
        """Update the medications matching `condition`. Audit rows use `timestamp` (default: now).

        Since this scans the whole stock anyway, it also compacts earlier balances to one row per
        medication. Raises `IntegrityError` if an assignment would produce a duplicate or null id.
        """
        with self._changing():
            row_struct = F.struct(*MEDICATIONS.columns)
            updated = update_rows(
                self.balances().withColumn("old", row_struct), condition, assignments
            )
            if _PRIMARY_KEY in map(str.lower, assignments):
                require_valid_keys(updated, MEDICATIONS)
            # Materialize so that stock and audit rows agree even with nondeterministic expressions.
            updated = materialize(updated)
            changed = updated.filter(~F.col("old").eqNullSafe(row_struct)).select(
                F.col("old.medication_id"),
                "medication_name",
                F.col("old.medication_name").alias("name"),
                F.col("old.dosage").alias("dosage_before"),
                F.col("dosage").alias("dosage_after"),
            )
            new_entries = with_constant_columns(
                changed,
                entry_kind=BULK_UPDATE,
                status=OK,
                change_time=timestamp_or_now(timestamp),
            )
            self.ledger.post({ENTRIES: new_entries}, replace={BALANCES: updated})

    def carry_forward(self) -> None:
        """Compact the balances of all runs to one row per medication, without changing dosages.

        Stock reads get slower with every run, so call this regularly on a busy database.
        """
        self.ledger.recover()
        self.ledger.post(replace={BALANCES: self.balances()})

    def update_log(self) -> DataFrame:
        """Return the audit rows of all merged updates, each with its `update_id`."""
        return _as_update_log(self.ledger.read(ENTRIES))

    def update_log_stream(self) -> DataFrame:
        """Return `update_log` as a stream. The query's checkpoint tracks rows already emitted."""
        return _as_update_log(self.ledger.read_stream(ENTRIES))

    def net_changes(self) -> DataFrame:
        """Return the net dosage changes logged by `merge_and_compare`."""
        return self.ledger.read(NET_CHANGES).drop("run")

    def overtaken_updates(self) -> DataFrame:
        """Return the stale updates, which arrived too late to be applied."""
        update_entries = entries.select_entries_of_kind(self.ledger.read(ENTRIES), EDIT)
        return update_entries.filter(F.col("status") == STALE).select(
            MEDICATION_UPDATES.columns
        )

    def _settle(self, updates: DataFrame) -> DataFrame | None:
        if (new_updates := self._unseen(updates, EDIT)) is None:
            return None
        balances = self._balances_of(new_updates)
        has_entries = bool(self.ledger.runs(ENTRIES))
        return materialize(
            entries.settle_edits(new_updates, balances, may_be_stale=has_entries)
        )


def _as_update_log(ledger_entries: DataFrame) -> DataFrame:
    dosage_changes = ledger_entries.filter(entries.is_kind(EDIT)).filter(
        "dosage_before <> dosage_after"
    )
    return dosage_changes.select(
        F.col("entry_id").alias("update_id"), *audit.CHANGE_COLUMNS
    )
