"""Running balances where each withdrawal is either granted in full or rejected.

This is not a running sum: a rejected request leaves the balance unchanged, so every outcome depends
on all earlier ones and no window function can express it. Spark shuffles and sorts the requests,
and a short loop processes each partition one Arrow batch at a time.

A hot account is split into segments (see `operators.segments`), whose opening balances are computed
without scanning the whole account sequentially:

1. Run a trial of every segment in parallel, each from an estimated opening balance.
2. Each trial also records how far its opening balance could shift without changing any outcome.
   Within that margin, the closing balance shifts by the same amount.
3. Chaining these one-row summaries gives exact opening balances as long as the margins hold, and
   better estimates after that. The unresolved segments are then retried.

Two iterations are typical: ample stock has wide margins, and once stock runs out the closing
balance usually no longer depends on the opening balance. Where it still does, as with a fixed pack
size, later trials cover all opening balances near the estimate. Every iteration resolves at least
one more segment, so the result is exact for any input. When estimates keep failing, the lookahead
is limited by the previous iteration's progress, so total work stays linear in the request count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wardflow.operators.segments import SEGMENT_COLUMN, Segments
from wardflow.session import get_shuffle_partitions
from wardflow.workspace import materialize_bucketed, materialize_measured, release

OK = "ok"
INSUFFICIENT = "insufficient"
NOT_FOUND = "not_found"

MAY_BE_LAST = "may_be_last"
_OUTCOME = ("status", "balance_before", "balance_after")

# Task-local sentinels outside any real balance: null, "no new opening balance" and "no limit".
_NULL = -(2**63)
_CARRY_ON = _NULL + 1
_NO_LIMIT = 2**63 - 1

# Search radius around the estimated opening balance, per iteration. The last value repeats.
_REACHES = (0, 0, 64, 4096)
# Cap on opening balances tried per account and iteration, since one task chains their results.
_MAX_OPENINGS = 2**24
# After this many requests, a trial deduplicates candidates that have converged to the same balance.
_REQUESTS_PER_STEP = 8192

_TRIAL_COLUMNS = """
    account long, segment long, tried long, closing long, nearby_closings array<long>,
    least_surplus long, least_shortfall long, unmet_demand long"""
# `ahead` is 0 for resolved segments and numbers the rest from 1. Number 1 has an exact opening.
_CHAIN_COLUMNS = f"{_TRIAL_COLUMNS}, _opening long, ahead long"


def settle_requests(
    requests: DataFrame,
    accounts: DataFrame,
    segments: Segments,
    *,
    amount: str,
    balance: str,
    details: Sequence[str] = (),
    closing_only: bool = False,
    mark_closing: bool = False,
) -> DataFrame:
    """Return one row per distinct request, adding `status`, `balance_before` and `balance_after`.

    `accounts` has one row per key, with its opening `balance`. Requests are applied in
    `segments.order`; rows with the same key and order value are duplicates and count once. A
    request is `not_found` if it has no account, `insufficient` if the balance is null or below its
    amount, and otherwise `ok`. An `ok` amount is subtracted even if it is negative or null.

    Each row also gets its account's `details` columns, which avoids a second join on a hot key.
    With `closing_only`, tasks emit only the last row of each segment and Arrow batch, which
    includes each account's last row. With `mark_closing`, those rows are flagged in `MAY_BE_LAST`.
    """
    key, order = segments.key, segments.order
    openings = accounts.select(
        key, F.col(balance).cast("long").alias("_opening"), *details
    )
    segment_openings = openings.withColumn(SEGMENT_COLUMN, F.lit(0))
    if segments.hot_keys:
        hot_accounts = openings.filter(segments.is_hot)
        hot_openings = _compute_hot_key_openings(
            requests, hot_accounts.select(key, "_opening"), segments, amount
        )
        hot_openings = (
            hot_openings.join(hot_accounts.drop("_opening"), key)
            if details
            else hot_openings
        )
        segment_openings = segment_openings.filter(~segments.is_hot).unionByName(
            hot_openings
        )
    if segments.width:
        # The requests are shuffled anyway, so a sort-merge join lets each task hold only its own accounts.
        segment_openings = segment_openings.hint("merge")
    joined_df = segments.distribute(requests).join(
        segment_openings.withColumn("_found", F.lit(True)),
        [key, SEGMENT_COLUMN],
        "left",
    )
    sorted_df = joined_df.sortWithinPartitions(key, SEGMENT_COLUMN, order)
    return _settle_sorted_requests(sorted_df, key, order, amount, closing_only).select(
        *requests.columns, *details, *_OUTCOME, *([MAY_BE_LAST] if mark_closing else [])
    )


def settle_within_partitions(
    requests: DataFrame,
    *,
    key: str,
    account: Column,
    order: str,
    amount: str,
    balance: Column,
) -> DataFrame:
    """Like `settle_requests` but without a shuffle, for requests that include their opening `balance`.

    The rows of a `key` must be contiguous within one partition and sorted by ascending `order`. A
    key may have several consecutive accounts. `account` numbers them, and is null if there is none.
    """
    has_account = F.when(account.isNotNull(), True)
    prepared_df = requests.withColumns(
        {SEGMENT_COLUMN: account, "_opening": balance, "_found": has_account}
    )
    return _settle_sorted_requests(prepared_df, key, order, amount).select(
        *requests.columns, *_OUTCOME
    )


def _settle_sorted_requests(
    sorted_df: DataFrame, key: str, order: str, amount: str, closing_only: bool = False
) -> DataFrame:
    """Add the `_OUTCOME` columns to sorted requests that have their segment's `_opening` and `_found`."""

    def add_balances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_balance = _NULL
        for batch, new_openings in _deduplicate_sorted_batches(batches, key, order):
            balances, running_balance = _compute_running_balances(
                _to_int64_array(batch[amount]), new_openings, running_balance
            )
            balance_before = pa.array(balances, mask=balances == _NULL)
            batch = batch.append_column("balance_before", balance_before)
            is_last = np.append(new_openings != _CARRY_ON, True)[1:]
            batch = batch.append_column(MAY_BE_LAST, pa.array(is_last))
            yield batch.filter(is_last) if closing_only else batch

    added_fields = StructField("balance_before", LongType()), StructField(
        MAY_BE_LAST, BooleanType()
    )
    schema = StructType([*sorted_df.drop("_opening").schema, *added_fields])
    balances_df = sorted_df.mapInArrow(add_balances, schema)

    balance_before = F.col("balance_before")
    requested = F.col(amount)
    is_granted = balance_before.isNotNull() & (
        requested.isNull() | (balance_before >= requested)
    )
    status = (
        F.when(F.isnull("_found"), NOT_FOUND)
        .when(is_granted, OK)
        .otherwise(INSUFFICIENT)
    )
    balance_after = F.when(is_granted, balance_before - requested).otherwise(
        balance_before
    )
    return balances_df.withColumns({"status": status, "balance_after": balance_after})


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str, order: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each sorted batch deduplicated, with the `_opening` of each row that starts a segment."""
    previous_keys = np.full((4, 1), -1)
    for batch in filter(len, batches):
        has_key = batch[key].is_valid().to_numpy(zero_copy_only=False)
        sort_keys = np.stack(
            [
                has_key,
                *(
                    _to_int64_array(batch[name])
                    for name in (key, SEGMENT_COLUMN, order)
                ),
            ]
        )
        changed = sort_keys != np.hstack([previous_keys, sort_keys[:, :-1]])
        previous_keys = sort_keys[:, -1:]
        starts_segment = changed[:3].any(axis=0)
        is_first_occurrence = changed.any(axis=0)
        openings = np.where(
            starts_segment, _to_int64_array(batch["_opening"]), _CARRY_ON
        )
        yield batch.drop_columns("_opening").filter(is_first_occurrence), openings[
            is_first_occurrence
        ]


def _to_int64_array(values: pa.Array) -> np.ndarray:
    return values.cast(pa.int64()).fill_null(_NULL).to_numpy()


def _compute_running_balances(
    amounts: np.ndarray, openings: np.ndarray, balance: int
) -> tuple[np.ndarray, int]:
    """Return the balance before each request and the closing balance."""
    balances_before = []
    for amount, opening in zip(amounts.tolist(), openings.tolist()):
        if opening != _CARRY_ON:
            balance = opening
        balances_before.append(balance)
        if balance >= amount:
            balance = _NULL if amount == _NULL else balance - amount
    return np.array(balances_before, dtype=np.int64), balance


def _compute_hot_key_openings(
    requests: DataFrame, openings: DataFrame, segments: Segments, amount: str
) -> DataFrame:
    """Compute the exact `_opening` balance of every segment of the hot accounts.

    `openings` has one row per hot key, bounded by `MAX_SEGMENTS`, so it is safe to broadcast.
    """
    segment_keys = [segments.key, SEGMENT_COLUMN]
    hot_df = requests.filter(segments.is_hot).select(
        segments.key, segments.order, amount
    )
    hot_df = segments.assign(hot_df.distinct() if segments.heavy_copies else hot_df)
    hot_df = hot_df.repartition(
        get_shuffle_partitions(hot_df.sparkSession), *segment_keys
    )
    hot_df = materialize_bucketed(hot_df, *segment_keys)
    key_columns = F.col("account").alias(segments.key), F.col("segment").cast(
        "int"
    ).alias(SEGMENT_COLUMN)
    max_reach = _MAX_OPENINGS // (2 * (len(segments.cuts) + 1))

    pending_df = hot_df.join(F.broadcast(openings), segments.key)
    chained_df = None
    should_retry = None
    n_unresolved = 0
    for iteration in count(1):
        reach = min(_REACHES[min(iteration, len(_REACHES)) - 1], max_reach)
        trials_df = _try_segments(pending_df, segments, amount, reach)
        previous_df = chained_df
        if previous_df is not None:
            trials_df = trials_df.unionByName(
                previous_df.filter(~should_retry).select(trials_df.columns)
            )
        chained_df, metrics = materialize_measured(
            trials_df.groupBy("account").applyInArrow(
                _propagate_segment_balances, _CHAIN_COLUMNS
            ),
            farthest=F.max("ahead"),
            first=F.min(F.when(F.col("ahead") > 0, F.col("segment"))),
        )
        if previous_df is not None:
            release(previous_df)
        if (metrics["farthest"] or 0) <= 1:
            break
        n_newly_resolved = n_unresolved - metrics["farthest"]
        n_unresolved = metrics["farthest"]
        should_retry = F.col("ahead").between(
            1, n_unresolved if iteration < len(_REACHES) else 2 * n_newly_resolved
        )
        estimates_df = chained_df.filter(should_retry).select(*key_columns, "_opening")
        pending_df = hot_df.filter(F.col(SEGMENT_COLUMN) >= metrics["first"]).join(
            estimates_df, segment_keys
        )
    release(hot_df)
    return chained_df.select(*key_columns, "_opening")


@dataclass
class _SegmentTrial:
    """Result of simulating one segment from the opening balance `tried` and from nearby values."""

    account: int
    segment: int
    tried: int
    closing: int
    nearby_closings: np.ndarray
    least_surplus: int = _NO_LIMIT
    least_shortfall: int = _NO_LIMIT
    unmet_demand: int = 0

    def run(self, amounts: np.ndarray) -> None:
        """Apply the segment's next batch of requests."""
        balances_before, self.closing = _compute_running_balances(
            amounts, np.full_like(amounts, _CARRY_ON), self.closing
        )
        if self.closing == _NULL:
            return
        surplus = balances_before - amounts
        self.least_surplus = int(
            surplus.min(where=surplus >= 0, initial=self.least_surplus)
        )
        self.least_shortfall = int(
            (-surplus).min(where=surplus < 0, initial=self.least_shortfall)
        )
        # Value each rejection at the smallest rejected amount, so an outlier cannot skew the next estimate.
        rejected = amounts[surplus < 0]
        self.unmet_demand += len(rejected) * int(rejected.min(initial=_NO_LIMIT))
        balances, inverse_indices = np.unique(self.nearby_closings, return_inverse=True)
        if len(balances) == 1:
            balances[0] = self.closing
        else:
            for amount in amounts.tolist():
                balances -= amount * (balances >= amount)
        self.nearby_closings = balances[inverse_indices]

    def closing_from(self, opening: int) -> tuple[int, bool]:
        """Return the closing balance for `opening`, and whether it is exact rather than estimated."""
        if _NULL in (opening, self.closing):
            return _NULL, True
        shift = opening - self.tried
        reach = len(self.nearby_closings) // 2
        if abs(shift) <= reach:
            return self.nearby_closings[reach + shift], True
        if shift < -self.least_surplus:
            return self.closing - self.least_surplus, False
        if shift >= self.least_shortfall:
            return self.closing + max(0, shift - self.unmet_demand), False
        return self.closing + shift, True


def _try_segments(
    rows: DataFrame, segments: Segments, amount: str, reach: int
) -> DataFrame:
    """Run one `_SegmentTrial` per segment of `rows`, starting from its `_opening` balance."""
    key, order = segments.key, segments.order

    def run_trial(segment: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(
            _to_int64_array(segment[order]), return_index=True
        )
        account = segment[key][0].as_py()
        segment_id = segment[SEGMENT_COLUMN][0].as_py()
        opening = int(_to_int64_array(segment["_opening"])[0])
        nearby_openings = np.arange(-reach, reach + 1) + (
            0 if opening == _NULL else opening
        )
        trial = _SegmentTrial(account, segment_id, opening, opening, nearby_openings)
        amounts = _to_int64_array(segment[amount])[unique_indices]
        for start in range(0, len(amounts), _REQUESTS_PER_STEP):
            trial.run(amounts[start : start + _REQUESTS_PER_STEP])
        return pa.Table.from_pylist([vars(trial)])

    return rows.groupBy(key, SEGMENT_COLUMN).applyInArrow(run_trial, _TRIAL_COLUMNS)


def _propagate_segment_balances(table: pa.Table) -> pa.Table:
    """Propagate one account's balance through its segments (at most `MAX_SEGMENTS`)."""
    table = table.sort_by("segment")
    trials = [
        _SegmentTrial(*values)
        for values in zip(*(column.to_numpy() for column in table.columns))
    ]
    balances, is_exact = [trials[0].tried], [True]
    for trial in trials:
        closing, is_closing_exact = trial.closing_from(balances[-1])
        balances.append(closing)
        is_exact.append(is_exact[-1] and is_closing_exact)
    openings = np.array(balances[:-1], dtype=np.int64)
    with_openings = table.append_column(
        "_opening", pa.array(openings, mask=openings == _NULL)
    )
    return with_openings.append_column(
        "ahead", pa.array(np.cumsum(np.logical_not(is_exact[1:])))
    )
