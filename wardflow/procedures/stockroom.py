"""Access the stock table and audit log shared by all withdrawals and updates.

Both are views of the stock ledger. Its entries also make processing idempotent: a request or update
whose id is already recorded is a duplicate, regardless of which job or stream submits it.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.changes import find_new_rows
from wardflow.operators.integrity import any_of
from wardflow.operators.joins import semi_join_by_key
from wardflow.operators.sets import union_by_name
from wardflow.plans import entries
from wardflow.schemas import INT_RANGE, MEDICATION_CHANGES, MEDICATIONS
from wardflow.sources.database import Database
from wardflow.sources.layout import BALANCES, ENTRIES, HELD, LATEST_BALANCES_QUERY
from wardflow.workspace import short_lived_intermediates


class StockRepository:
    """Manages a database's `medications` and `medication_changes`, which are updated atomically."""

    def __init__(self, database: Database) -> None:
        self.database = database
        self.ledger = database.stock_ledger()
        self.ledger.show(BALANCES, ENTRIES)

    def stock(self) -> DataFrame:
        """Return the medications and their stock levels, which are 64-bit as refills accumulate."""
        return self.database.read(MEDICATIONS.name)

    def audit_log(self, *kinds: str) -> DataFrame:
        """Return the audit rows for the given entry kinds, or all rows if none are given."""
        log = self.database.read(MEDICATION_CHANGES.name)
        return log.filter(F.col("entry_kind").isin(*kinds)) if kinds else log

    def balances(self) -> DataFrame:
        """Return `stock` with each medication's `last_update_id` and `last_request_id`."""
        return self.ledger.select(BALANCES, LATEST_BALANCES_QUERY)

    @contextmanager
    def _changing(self) -> Iterator[None]:
        """Recover the ledger to its latest run on entry, and clean up intermediate files on exit."""
        self.ledger.recover()
        with short_lived_intermediates(self.database.spark):
            yield

    def _unseen(self, df: DataFrame, kind: str) -> DataFrame | None:
        """Return requests or updates not yet in the ledger as entries, or None if there are none."""
        logs = [
            self.ledger.read(name) for name in (ENTRIES, HELD) if self.ledger.runs(name)
        ]
        seen_ids = [
            log.filter(entries.is_kind(kind)).select("entry_id") for log in logs
        ]
        return find_new_rows(
            union_by_name(seen_ids) if seen_ids else None,
            entries.to_entries(df, kind),
            "entry_id",
        )

    def _balances_of(self, pending_entries: DataFrame) -> DataFrame:
        """Return the current balances of the medications referenced by `pending_entries`.

        The rebalance hint drops the bucketing. Otherwise Spark would shuffle the far more numerous
        entries into only as many partitions as there are buckets.
        """
        return semi_join_by_key(self.balances(), pending_entries, "medication_id").hint(
            "rebalance"
        )

    def _post(
        self,
        settled: DataFrame,
        order: str,
        add: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Commit `settled` entries and their closing balances, ordered by `order`, as one run."""
        balances = entries.get_closing_balances(settled, order)
        self.ledger.post({ENTRIES: settled, BALANCES: balances, **(add or {})}, replace)


def downcast_dosages(df: DataFrame, *dosage_columns: str) -> DataFrame:
    """Cast `dosage_columns` to the input's 32-bit type, or return `df` as is if any would overflow."""
    overflow_conditions = [
        ~F.col(name).between(INT_RANGE.start, INT_RANGE.stop - 1)
        for name in dosage_columns
    ]
    if df.filter(any_of(overflow_conditions)).count():
        return df
    return df.withColumns({name: F.col(name).cast("int") for name in dosage_columns})
