"""Process stock withdrawals, individually or in batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import (
    InsufficientStockError,
    StockOverflowError,
    UnknownMedicationError,
)
from wardflow.functions.dates import timestamp_or_now
from wardflow.operators.balances import OK
from wardflow.operators.changes import earliest_per_key
from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import entries, pharmacy
from wardflow.plans.entries import CALL, EDIT, REVERSAL, SINGLE_CALL
from wardflow.procedures.stockroom import StockRepository
from wardflow.schemas import INT_RANGE
from wardflow.sources.layout import BALANCES, ENTRIES
from wardflow.workspace import materialize


class WithdrawalProcessor(StockRepository):
    """Processes withdrawals. Each write appends one run to the stock ledger and rewrites nothing."""

    def take(
        self,
        medication_id: int | None,
        amount: int | None,
        timestamp: datetime | None = None,
    ):
        """Withdraw `amount` and log the change, or raise a `WithdrawalError` and change nothing.

        A negative amount adds stock, up to the 32-bit dosage limit, and None sets the stock to
        null. The audit row uses `timestamp`, which defaults to now. This reads one bucket of the
        stock and writes one entry and one balance.
        """
        self.ledger.recover()
        medication = next(iter(self.look_up(medication_id).collect()), None)
        if medication is None:
            raise UnknownMedicationError()
        if medication.dosage is None or (
            amount is not None and medication.dosage < amount
        ):
            raise InsufficientStockError()
        remaining = None if amount is None else medication.dosage - amount
        if remaining is not None and amount < 0 and remaining not in INT_RANGE:
            raise StockOverflowError()

        single_row_df = self.database.spark.range(1, numPartitions=1).select()
        balance = with_constant_columns(
            single_row_df,
            medication_id=medication_id,
            medication_name=medication.medication_name,
            dosage=remaining,
        )
        entry = with_constant_columns(
            single_row_df,
            entry_kind=SINGLE_CALL,
            medication_id=medication_id,
            amount=amount,
            change_time=timestamp_or_now(timestamp),
            status=OK,
            name=medication.medication_name,
            dosage_before=medication.dosage,
            dosage_after=remaining,
        )
        self.ledger.post({ENTRIES: entry, BALANCES: balance})

    def look_up(self, medication_id: int | None) -> DataFrame:
        """Return the stock row for `medication_id`, if it exists."""
        return self.stock().filter(F.col("medication_id") == F.lit(medication_id))

    def serve(self, requests: DataFrame) -> None:
        """Process new requests in id order. Rejected requests are only recorded in the ledger.

        A request that arrives after higher ids were processed is applied to the current stock.
        """
        with self._changing():
            if (new_requests := self._unseen(requests, CALL)) is not None:
                settled = entries.settle_calls(
                    new_requests, self._balances_of(new_requests)
                )
                self._post(materialize(settled), "entry_id")

    def serve_on_arrival(self, arrivals: DataFrame) -> None:
        """Process the first delivery of each request in `arrival_id` order, ignoring duplicates."""
        with self._changing():
            if (new_requests := self._unseen(arrivals, CALL)) is not None:
                first_arrivals = materialize(
                    earliest_per_key(new_requests, "entry_id", "arrival_id")
                )
                settled = entries.settle_arrivals(
                    first_arrivals, self._balances_of(first_arrivals)
                )
                self._post(materialize(settled), "arrival_id")

    def serve_between_edits(self, requests: DataFrame, updates: DataFrame) -> None:
        """Process new requests and updates, interleaved by event time.

        A late request is applied to the current stock. An update is stale if its medication has
        already received a higher `update_id`, and is then only recorded in the ledger.
        """
        with self._changing():
            new_requests, new_updates = self._unseen(requests, CALL), self._unseen(
                updates, EDIT
            )
            if new_requests is None and new_updates is None:
                return
            new_requests = (
                entries.to_entries(requests, CALL).limit(0)
                if new_requests is None
                else new_requests
            )
            new_updates = (
                entries.to_entries(updates, EDIT).limit(0)
                if new_updates is None
                else new_updates
            )
            settled = pharmacy.settle_interleaved(
                self._balances_of(union_by_name([new_updates, new_requests])),
                new_updates,
                new_requests,
            )
            self._post(materialize(settled), pharmacy.STEP)

    def reverse(
        self, request_ids: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Reverse the withdrawals in `request_ids`, logging them at `timestamp` (default: now).

        The original entries and audit rows are unchanged: each request gets a compensating entry
        that refills the current stock. A request is reversed at most once, even if its id is
        repeated or the refill is rejected because the stock has become null. Null or unprocessed
        ids are ignored, as are requests that withdrew nothing.
        """
        with self._changing():
            ids_to_reverse = materialize(request_ids.select("request_id"))
            refunds = materialize(
                entries.build_refunds(self.served_calls(), ids_to_reverse, timestamp)
            )
            if (reversals := self._unseen(refunds, REVERSAL)) is not None:
                settled = entries.settle_reversals(
                    reversals, self._balances_of(reversals)
                )
                self._post(materialize(settled), "entry_id")

    def reversals(self) -> DataFrame:
        """Return all reversals, each with the `units` originally withdrawn and its own outcome."""
        reversal_entries = entries.select_entries_of_kind(
            self.ledger.read(ENTRIES), REVERSAL
        )
        return reversal_entries.withColumn("units", -F.col("amount")).select(
            *("request_id", "medication_id", "units", "reversed_at"),
            *("status", "dosage_before", "dosage_after"),
        )

    def served_calls(self) -> DataFrame:
        """Return all batch-processed requests and their outcomes, using the request column names."""
        return entries.select_entries_of_kind(self.ledger.read(ENTRIES), CALL)

    def served_calls_stream(self) -> DataFrame:
        """Return `served_calls` as a stream. The query's checkpoint tracks rows already emitted."""
        return entries.select_entries_of_kind(self.ledger.read_stream(ENTRIES), CALL)
