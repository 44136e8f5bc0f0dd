"""Withdrawal results match a sequential reference implementation for any request segmentation."""

import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import INT_MAX, INT_MIN, LONG_MIN
from tests.support import (
    row_multiset,
    create_df,
    get_physical_plan,
    create_session_with_conf,
)
from wardflow.operators import balances
from wardflow.operators.segments import SEGMENT_COLUMN, Segments
from wardflow.session import TASK_ROWS_SETTING

REQUESTS_SCHEMA = "turn long, account long, amount int"


def reference_ledger(requests, accounts):
    stock, ledger = dict(accounts), []
    for turn, account, amount in sorted(set(requests)):
        balance_before = stock.get(account)
        if account not in stock:
            status = "not_found"
        elif balance_before is None or (amount is not None and balance_before < amount):
            status = "insufficient"
        else:
            status = "ok"
            stock[account] = None if amount is None else balance_before - amount
        ledger.append(
            (turn, account, amount, status, balance_before, stock.get(account))
        )
    return ledger


def run_settlement(session, requests, accounts, segments=None):
    requests_df = create_df(session, REQUESTS_SCHEMA, requests)
    opening_balances_df = create_df(
        session, "account long, stock int", list(accounts.items())
    )
    segments = segments or Segments.plan(requests_df, "account", "turn")
    return balances.settle_requests(
        requests_df, opening_balances_df, segments, amount="amount", balance="stock"
    )


@pytest.mark.parametrize(
    ("stock", "amounts", "outcomes"),
    [
        (
            5,
            [3, 4, 2, 1],
            [("ok", 2), ("insufficient", 2), ("ok", 0), ("insufficient", 0)],
        ),
        (
            5,
            [0, -2, None, 1],
            [("ok", 5), ("ok", 7), ("ok", None), ("insufficient", None)],
        ),
        (None, [-1, None], [("insufficient", None), ("insufficient", None)]),
        (-5, [0, -4, -5], [("insufficient", -5), ("insufficient", -5), ("ok", 0)]),
        (INT_MAX, [INT_MIN, INT_MAX], [("ok", 2**32 - 1), ("ok", 2**31)]),
    ],
)
def test_settlement_status_and_balance(spark, stock, amounts, outcomes):
    requests = [(turn, 1, amount) for turn, amount in enumerate(amounts)]
    ledger = sorted(run_settlement(spark, requests, {1: stock}).collect())
    assert [(row.status, row.balance_after) for row in ledger] == outcomes


def test_null_account_is_distinct_from_long_min_account(spark):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "1"})
    requests = [(1, None, 1), (2, LONG_MIN, 1), (3, 9, 1)]
    assert row_multiset(
        run_settlement(session, requests, {LONG_MIN: 4})
    ) == row_multiset(reference_ledger(requests, {LONG_MIN: 4}))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    withdrawals=st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.integers(-9, 12)),
        min_size=20,
    ),
    null_amount_index=st.none() | st.integers(0, 30),
    stock=st.none() | st.integers(-6, 40),
    scale=st.sampled_from([1, 10**6]),
    boundaries=st.sets(st.integers(0, 30), min_size=1, max_size=5),
)
def test_matches_reference_for_any_segment_boundaries(
    strained, withdrawals, null_amount_index, stock, scale, boundaries
):
    requests = [
        (n, key, None if n == null_amount_index else amount * scale)
        for n, (key, amount) in enumerate(withdrawals)
    ]
    requests += requests[::3]
    accounts = {1: stock, 2: 7}
    segments = Segments(
        "account", "turn", (1, 3, None), tuple(map(float, sorted(boundaries)))
    )
    ledger = run_settlement(strained, requests, accounts, segments)
    assert row_multiset(ledger) == row_multiset(reference_ledger(requests, accounts))


def test_matches_reference_when_balances_always_depend_on_opening_stock(strained):
    rng = random.Random(3)
    requests = [(turn, 1, rng.randint(-(10**8), 2 * 10**8)) for turn in range(120)]
    assert row_multiset(run_settlement(strained, requests, {1: 5})) == row_multiset(
        reference_ledger(requests, {1: 5})
    )


@pytest.mark.parametrize(
    ("stock", "amounts"),
    [
        pytest.param(10**6, [1, 5, 9, -3, 10**9], id="ample"),
        pytest.param(24, [*range(1, 16), -60], id="scarce"),
        pytest.param(20_003, [10, 20, 30, -10], id="packs running out"),
        pytest.param(500, [5, 9, 15], id="never refilled"),
        pytest.param(24, [*[7] * 10, -50], id="packs that refills do not fit"),
        pytest.param(
            24, [*[1000] * 10, -7777], id="large packs that refills do not fit"
        ),
    ],
)
def test_hot_account_settles_in_few_passes(spark, stock, amounts):
    session = create_session_with_conf(spark, {TASK_ROWS_SETTING: "500"})
    rng = random.Random(5)
    requests = [(turn, 1, rng.choice(amounts)) for turn in range(20_000)]
    with patch.object(
        balances, "_try_segments", wraps=balances._try_segments
    ) as try_segments_spy:
        ledger = run_settlement(session, requests, {1: stock})
    assert row_multiset(ledger) == row_multiset(reference_ledger(requests, {1: stock}))
    assert 1 <= try_segments_spy.call_count <= 4


def test_work_scales_linearly_when_speculation_always_fails(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    try_segments = balances._try_segments
    rows_processed = {}

    def try_segments_spy(df, segments, *args):
        trials_df = try_segments(df, segments, *args)
        rows_processed[len(segments.cuts) + 1] += df.count()
        plan_above_scan = get_physical_plan(trials_df).split("FileScan")[0]
        assert "Exchange" not in plan_above_scan
        return trials_df

    for n_segments in (20, 40):
        rng, rows_processed[n_segments] = random.Random(3), 0
        requests = [
            (n, 1, rng.randint(-(10**8), 2 * 10**8)) for n in range(200 * n_segments)
        ]
        boundaries = tuple(map(float, range(200, len(requests), 200)))
        with patch.object(balances, "_try_segments", try_segments_spy):
            ledger = run_settlement(
                session, requests, {1: 5}, Segments("account", "turn", (1,), boundaries)
            )
        assert row_multiset(ledger) == row_multiset(reference_ledger(requests, {1: 5}))
        assert rows_processed[n_segments] <= 6 * len(requests)
    assert rows_processed[40] <= 2.6 * rows_processed[20]


@pytest.mark.parametrize("hot_account", [7, None])
def test_segment_size_is_bounded_near_target_task_size(spark, hot_account):
    session = create_session_with_conf(spark, {TASK_ROWS_SETTING: "2000"})
    clustered_turn = F.when(F.col("id") == 0, -(2**62)).otherwise(
        F.col("id") * F.col("id")
    )
    account = F.when(F.col("id") % 3 == 0, F.lit(hot_account)).otherwise(
        F.col("id") % 1000 + 10
    )
    requests_df = session.range(60_000).select(
        clustered_turn.alias("turn"), account.alias("account")
    )
    segments = Segments.plan(requests_df, "account", "turn")
    segment_sizes_df = (
        segments.assign(requests_df).groupBy("account", SEGMENT_COLUMN).count()
    )
    assert segments.hot_keys == (hot_account,)
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 3500


def test_requests_are_deduplicated_before_shuffle(strained):
    requests_df = create_df(
        strained,
        REQUESTS_SCHEMA,
        [(turn, 1, 1) for turn in range(40)] + [(5, 1, 1)] * 500,
    )
    assert (
        Segments.plan(requests_df, "account", "turn").distribute(requests_df).count()
        == 40
    )
