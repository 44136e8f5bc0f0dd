"""Tests that task sizes, broadcasts and shuffles stay bounded as tables grow. All data is synthetic."""

from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    create_df,
    get_physical_plan,
    create_session_with_conf,
    write_inputs,
)
from wardflow.jobs import upkeep
from wardflow.models import prescriptions
from wardflow.operators.changes import earliest_per_key, deduplicate_wide_rows
from wardflow.operators.joins import tiled_join
from wardflow.operators.segments import Segments
from wardflow.plans import entries, pharmacy, staff, stock
from wardflow.schemas import DEPARTMENTS, DOSAGE_REQUESTS, MEDICATIONS, NURSES
from wardflow.session import TASK_ROWS_SETTING
from wardflow.workspace import materialize_bucketed


@contextmanager
def written_plans():
    """Capture the physical plan of each DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def test_record_due_bookings_does_not_broadcast_on_size_estimates(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        patients=[(1, None, None, None, None, 1)],
        visits=[(4, None, 10)],
        new_visits=[(1, date(2024, 1, 2), 30), (2, date(2024, 1, 2), 30)],
    )
    with written_plans() as plans:
        recorded_df = upkeep.record_due_bookings(
            spark, data_dir, today=date(2024, 2, 1)
        )
    assert "is_known" in plans[0] and "Broadcast" not in plans[0]
    assert "Broadcast" not in get_physical_plan(recorded_df)
    assert row_multiset(recorded_df) == row_multiset([(5, 1, "2024-01-02", 30)])


@pytest.fixture
def many_nurses(spark):
    """A reporting chain of 7 nurses in two departments, too large for the per-task row limit."""
    session = create_session_with_conf(spark, {TASK_ROWS_SETTING: "10"})
    return create_df(
        session, NURSES, [(n, None, None, n % 2, n - 1 or None) for n in range(1, 8)]
    )


def test_lowest_common_supervisors_avoids_chained_broadcasts_on_large_hierarchy(
    many_nurses,
):
    departments = create_df(
        many_nurses.sparkSession, DEPARTMENTS, [(0, None), (1, None)]
    )
    supervisors_df = staff.lowest_common_supervisors(many_nurses, departments)
    assert "BroadcastHashJoin [one" not in get_physical_plan(supervisors_df)
    assert "BroadcastHashJoin [other" not in get_physical_plan(supervisors_df)
    assert row_multiset(supervisors_df) == row_multiset([(0, 3, 2, 2), (1, 4, 1, 1)])


def test_span_of_control_avoids_chained_broadcasts_on_large_hierarchy(many_nurses):
    with written_plans() as plans:
        spans_df = staff.span_of_control(many_nurses)
    assert not any("BroadcastHashJoin [node" in plan for plan in plans)
    assert "Broadcast" not in get_physical_plan(spans_df)
    assert row_multiset(spans_df) == row_multiset(
        [*((n, 1, 7 - n, 7 - n, 2) for n in range(1, 7)), (7, 0, 0, 0, 1)]
    )


def test_settle_in_order_uses_one_shuffle_without_materializing(spark):
    base_schema = "medication_id long, medication_name string, dosage long"
    balances_df = create_df(
        spark, f"{base_schema}, last_update_id long", [(1, "Testol", 5, 3)]
    )
    pending_df = create_df(
        spark,
        f"{base_schema}, entry_kind string, entry_id long, amount int",
        [
            (1, None, None, "call", 1, 2),
            (1, "Stale", 50, "edit", 2, None),
            (1, "Renamed", 9, "edit", 4, None),
            (1, None, None, "call", 5, 10),
            (2, None, None, "call", 6, 1),
        ],
    )
    with written_plans() as plans:
        settled_df = pharmacy.settle_in_order(balances_df, pending_df, "entry_id")
    assert plans == [] and get_physical_plan(settled_df).count("Exchange") == 1
    assert row_multiset(
        settled_df.select("entry_id", "status", "name", "dosage_after")
    ) == row_multiset(
        [
            (1, "ok", "Testol", 3),
            (2, "stale", "Testol", 3),
            (4, "ok", "Testol", 9),
            (5, "insufficient", "Renamed", 9),
            (6, "not_found", None, None),
        ]
    )


@pytest.mark.parametrize("n_clocks", [3, 1000])
def test_release_ids_are_correct_with_and_without_clock_ties(either_session, n_clocks):
    kinds = "edit", "call"
    rows = [(kinds[n % 2], n, n * 37 % n_clocks) for n in range(120)]

    def find_first_arrival_id(kind, min_clock):
        return min(
            (n for k, n, clock in rows if k == kind and clock >= min_clock),
            default=None,
        )

    candidate_ids = {
        n: [n, *(find_first_arrival_id(kind, clock + 1) for kind in kinds)]
        for _, n, clock in rows
    }
    expected = {n: max(ids) for n, ids in candidate_ids.items() if None not in ids} | {
        120: 120
    }
    schema = "entry_kind string, arrival_id long, clock long"
    arrivals_df = create_df(either_session, schema, [*rows, ("call", 120, None)])
    ready_df = arrivals_df.filter(F.col("arrival_id").isin(*expected)).withColumn(
        "due", F.col("clock") + 1
    )
    released_df = pharmacy.with_release_id(ready_df, arrivals_df, dict.fromkeys(kinds))
    assert row_multiset(released_df.select("arrival_id", "release_id")) == row_multiset(
        list(expected.items())
    )


def test_deduplicate_wide_rows_keeps_earliest_row_per_key(either_session):
    rows = [(1, 2), (1, 1), (2, 3), (3, 4), (3, 4), (None, 6), (None, 5)]
    df = create_df(either_session, "key long, turn long", rows)
    deduplicated_df = deduplicate_wide_rows(df, "key", "turn")
    assert row_multiset(deduplicated_df) == row_multiset(
        earliest_per_key(df, "key", "turn")
    )


@pytest.fixture
def many_requests(spark):
    """Requests totaling eight times the per-task row limit, in a session with two shuffle partitions."""
    conf = {TASK_ROWS_SETTING: "10000", "spark.sql.shuffle.partitions": "2"}
    amount = F.when(F.col("id") == 0, 60).otherwise(1)
    columns = (
        "id",
        F.col("id") % 800,
        amount,
        F.lit(datetime(2024, 5, 1)).cast("timestamp_ntz"),
    )
    requests = create_session_with_conf(spark, conf).range(80_000).select(*columns)
    return requests.toDF(*DOSAGE_REQUESTS.columns)


@pytest.fixture
def ample_stock(many_requests):
    return create_df(
        many_requests.sparkSession,
        MEDICATIONS,
        [(n, "Testol", 500) for n in range(800)],
    )


def max_rows_per_task(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow().select(["task"])
    )
    return max(row_multiset(partition_ids).values())


def test_stock_ledger_scales_partitions_with_request_count(many_requests, ample_stock):
    ledger_df = stock.ledger(many_requests, ample_stock)
    assert max_rows_per_task(ledger_df) < 15_000
    daily_df = stock.daily_movement(ledger_df).select("n_requests", "lowest_dosage")
    assert row_multiset(daily_df) == {(100, 400): 799, (100, 341): 1}


def test_request_deduplication_scales_partitions_with_row_count(many_requests):
    outliers_df = stock.find_outlier_withdrawals(many_requests)
    assert "hashpartitioning(request_id" in get_physical_plan(outliers_df)
    assert (
        ", 8), REPARTITION_BY_NUM"
        in get_physical_plan(outliers_df).rpartition("partitioning(request_id")[2]
    )
    assert row_multiset(outliers_df) == row_multiset([(0, 0, 60, 1.0, 100)])


def test_settle_calls_does_not_broadcast_stock_for_large_input(
    many_requests, ample_stock
):
    settled_df = entries.settle_calls(
        entries.to_entries(many_requests, entries.CALL), ample_stock
    )
    assert "Broadcast" not in get_physical_plan(settled_df)
    assert row_multiset(settled_df.groupBy("status", "name").count()) == row_multiset(
        [("ok", "Testol", 80_000)]
    )


def test_closing_balances_aggregate_entries_before_sorting(spark):
    settled_df = create_df(
        spark,
        """step long, entry_kind string, entry_id long, medication_name string, name string,
        status string, dosage_after long""",
        [
            (1, "call", 9, None, "Testol", "ok", 4),
            (2, "edit", 3, "Renamed", "Testol", "ok", 7),
            (3, "edit", 5, "Testol", "Renamed", "ok", 8),
            (4, "call", 2, None, "Testol", "ok", None),
        ],
    )
    balances_df = entries.get_closing_balances(
        settled_df.withColumn("medication_id", F.lit(1)), "step"
    )
    assert "HashAggregate" in get_physical_plan(balances_df).rpartition("Sort ")[2]
    assert row_multiset(balances_df) == row_multiset([(1, "Testol", None, 5, 9)])


def test_segmented_window_scales_partitions_with_row_count(many_requests):
    segments = Segments.plan(many_requests, "medication_id", "request_id")
    running_max_df = segments.with_highest_before(
        many_requests, "met", F.col("request_id")
    )
    assert max_rows_per_task(running_max_df) < 15_000
    gap_counts_df = running_max_df.groupBy(F.col("request_id") - F.col("met")).count()
    assert row_multiset(gap_counts_df) == row_multiset([(None, 800), (800, 79_200)])


def test_screen_prescriptions_avoids_join_explosion_on_popular_medication(spark):
    # 30 conditions have 10 patients each, all on medication 1. Other patients have no medication.
    links = [(n, "diagnosis", min(n // 10, 30)) for n in range(3000)]
    links += [(n, "medication", 1) for n in range(300)]
    # Patient 0 has more conditions than the medication has indications.
    links += [(0, "diagnosis", n) for n in range(31, 71)]
    tables = (
        create_df(spark, "patient_id long, link_kind string, target_id long", links),
        spark.range(3000).toDF("patient_id"),
        spark.range(71).selectExpr(
            "id AS diagnoses_id", "'c' || id AS diagnosis_result"
        ),
        create_df(spark, MEDICATIONS, [(1, "Testol", 1)]),
    )
    join_row_counts = []

    def tiled_join_spy(*args):
        joined_df = tiled_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    with patch.object(prescriptions, "tiled_join", tiled_join_spy):
        screened_df = prescriptions.screen_prescriptions(*tables)
    assert sum(join_row_counts) == 299 + 30
    assert row_multiset(
        screened_df.select("patient_id", "verdict", "fitting_condition")
    ) == row_multiset([(n, "fits", f"c{n // 10}") for n in range(300)])


def test_bucketed_write_sorts_by_bucket_regardless_of_other_write_settings(spark):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "saveAsTable", capture_plan_and_save):
        bucketed_df = materialize_bucketed(spark.range(20), "id")
    assert "Sort [pmod(hash(id" in plans[0] and row_multiset(
        bucketed_df
    ) == row_multiset(spark.range(20))
