"""Tests for withdrawals and updates on the stock ledger. All medications are synthetic."""

import re
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    row_multiset,
    list_finished_runs,
    create_df,
    get_local_path,
    get_physical_plan,
    stopped_at_write,
)
from wardflow.errors import IntegrityError, WithdrawalError
from wardflow.operators.balances import MAY_BE_LAST
from wardflow.plans import entries
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.procedures.formulary import MedicationEditor
from wardflow.schemas import DOSAGE_REQUESTS, MEDICATION_UPDATES, MEDICATIONS
from wardflow.sources.database import Database
from wardflow.sources.layout import NET_CHANGES
from wardflow.sources.ledger import Ledger

STOCK = [(20, "Testol", 3), (21, "Mockazine", None)]
NOON = datetime(2024, 5, 1, 12)


def seed_stock(home, rows=STOCK):
    home.store_table(MEDICATIONS.name, create_df(home.spark, MEDICATIONS, rows))
    return home


def get_file_row_counts(home, pattern="*.parquet"):
    return {
        file: pq.read_metadata(file).num_rows
        for file in get_local_path(home).rglob(pattern)
    }


@pytest.fixture
def large(strained, tmp_path):
    """Return a database with 200 medications, in a session with broadcast joins disabled."""
    database = Database.create(strained, location=str(tmp_path))
    return seed_stock(
        database, [(medication_id, None, 10) for medication_id in range(200)]
    )


class TestSingleWithdrawal:
    @pytest.fixture
    def counter(self, home):
        return WithdrawalProcessor(seed_stock(home))

    @pytest.mark.parametrize(
        ("amount", "left", "is_logged"),
        [(1, 2, True), (3, 0, True), (-2, 5, True), (0, 3, False), (None, None, False)],
    )
    def test_accepted_withdrawal_updates_stock_and_audit_log(
        self, counter, amount, left, is_logged
    ):
        counter.take(20, amount, NOON)
        assert row_multiset(counter.stock()) == row_multiset(
            [(20, "Testol", left), STOCK[1]]
        )
        assert row_multiset(counter.audit_log()) == row_multiset(
            [(20, "Testol", 3, left, NOON, "single_call", None)] * is_logged
        )

    @pytest.mark.parametrize(
        ("medication", "amount", "message"),
        [
            (99, 1, "Nonexistent record for the given medication."),
            (None, 1, "Nonexistent record for the given medication."),
            (20, 4, "Insufficient medication dosage."),
            (21, -1, "Insufficient medication dosage."),
            (20, 2 - 2**31, "Medication dosage out of range."),
        ],
    )
    def test_rejected_withdrawal_raises_and_commits_nothing(
        self, counter, home, medication, amount, message
    ):
        with pytest.raises(WithdrawalError) as exc_info:
            counter.take(medication, amount)
        assert (str(exc_info.value), exc_info.value.sqlstate) == (message, "45000")
        assert not list_finished_runs(get_local_path(home))

    def test_interrupted_withdrawal_leaves_stock_and_audit_log_unchanged(
        self, counter, home
    ):
        with stopped_at_write(get_local_path(home)):
            counter.take(20, 1)
        assert row_multiset(counter.stock()) == row_multiset(STOCK)
        assert counter.audit_log().isEmpty()


def test_withdrawal_reads_one_bucket_and_writes_two_rows(large):
    processor = WithdrawalProcessor(large)
    expected_stock = dict.fromkeys(range(200), 10)
    for medication_id in (0, 0, 1):
        before = get_file_row_counts(large)
        processor.take(medication_id, 3)
        expected_stock[medication_id] -= 3
        after = get_file_row_counts(large)
        assert before.items() <= after.items()
        assert [after[file] for file in after.keys() - before.keys()] == [1, 1]
    assert row_multiset(processor.stock().drop("medication_name")) == row_multiset(
        list(expected_stock.items())
    )
    plan = get_physical_plan(processor.look_up(0))
    assert re.findall(r"SelectedBucketsCount: (\d+) out of 4", plan) == ["1", "1"]
    assert plan.count("FileScan") == 2 and "Exchange" not in get_physical_plan(
        processor.stock()
    )


def test_processes_late_requests_and_skips_duplicates(spark, home):
    processor = WithdrawalProcessor(seed_stock(home))
    for request_ids in ([5], [2, 5], [2], []):
        requests = [(request_id, 20, 2, None) for request_id in request_ids]
        processor.serve(create_df(spark, DOSAGE_REQUESTS, requests))
    processed_df = processor.served_calls().select(
        "request_id", "status", "dosage_after"
    )
    assert row_multiset(processed_df) == row_multiset(
        [(5, "ok", 1), (2, "insufficient", 1)]
    )
    assert processor.ledger.runs() == [1, 2]


def test_closing_balances_use_few_candidate_rows(spark):
    requests = [
        (request_id, 20 + request_id % 2, -1, None) for request_id in range(1000)
    ]
    requests = create_df(spark, DOSAGE_REQUESTS, requests + requests[-2:])
    entries_df = entries.to_entries(requests, entries.CALL)
    settled_df = entries.settle_calls(entries_df, create_df(spark, MEDICATIONS, STOCK))
    assert row_multiset(
        settled_df.filter(MAY_BE_LAST).select("entry_id")
    ) == row_multiset([(998,), (999,)])
    assert row_multiset(
        entries.get_closing_balances(settled_df, "entry_id")
    ) == row_multiset(
        [(20, "Testol", 503, None, 998), (21, "Mockazine", None, None, 999)]
    )


def test_snapshot_comparison_avoids_shuffle_and_rewrite(large):
    editor = MedicationEditor(large)
    original_post = Ledger.post
    plans = []

    def capture_plan_and_post(ledger, add):
        plans.append(get_physical_plan(add[NET_CHANGES]))
        original_post(ledger, add)

    first_batch = [
        (1, 7, "Renamed", 11, NOON),
        (2, 7, "Again", 12, NOON),
        (3, 900, "New", 1, NOON),
    ]
    second_batch = [
        (4, 8, None, 0, NOON),
        (5, 8, None, 10, NOON),
        (6, 900, None, 2, NOON),
    ]
    with patch.object(Ledger, "post", capture_plan_and_post):
        for updates in (first_batch, first_batch + second_batch):
            editor.merge_and_compare(
                create_df(large.spark, MEDICATION_UPDATES, updates), NOON
            )
    assert len(plans) == 2 and all(
        "Join" in plan and "Exchange" not in plan for plan in plans
    )
    assert row_multiset(editor.net_changes()) == row_multiset(
        [(7, None, 10, 12, NOON), (900, "New", 1, 2, NOON)]
    )
    assert sorted(row.update_id for row in editor.update_log().collect()) == [
        1,
        2,
        4,
        5,
        6,
    ]
    assert sum(get_file_row_counts(large, "section=balances/*.parquet").values()) == 4


class TestBulkUpdate:
    def test_logs_old_name_and_current_timestamp(self, spark, home):
        editor = MedicationEditor(seed_stock(home))
        editor.update_where("true", {"dosage": "9", "medication_name": "'Renamed'"})
        [audit_row] = editor.audit_log().collect()
        assert (*audit_row[:4], audit_row.entry_id) == (20, "Testol", 3, 9, None)
        now = spark.sql("SELECT localtimestamp()").first()[0]
        assert 0 <= (now - audit_row.change_time).total_seconds() < 600

    def test_repeated_updates_retain_at_most_two_stock_snapshots(self, large):
        for _ in range(4):
            MedicationEditor(large).update_where(
                "medication_id = 5", {"dosage": "dosage - 1"}
            )
            assert (
                sum(get_file_row_counts(large, "section=balances/*.parquet").values())
                <= 400
            )
        assert (5, None, 6) in row_multiset(large.read("medications"))
        assert large.read("medication_changes").count() == 4

    def test_interruption_or_duplicate_key_leaves_stock_unchanged(self, home):
        editor = MedicationEditor(seed_stock(home))
        with stopped_at_write(get_local_path(home)):
            editor.update_where("true", {"dosage": "0"})
        with pytest.raises(IntegrityError):
            editor.update_where("medication_id = 20", {"Medication_ID": "21"})
        assert (
            row_multiset(editor.stock()) == row_multiset(STOCK)
            and editor.audit_log().isEmpty()
        )


def test_compaction_preserves_stock_and_stale_update_detection(spark, home):
    editor = MedicationEditor(seed_stock(home))
    editor.merge(create_df(spark, MEDICATION_UPDATES, [(9, 20, "Testol", 90, NOON)]))
    editor.carry_forward()
    assert get_physical_plan(editor.stock()).count("FileScan") == 1
    editor.merge(create_df(spark, MEDICATION_UPDATES, [(5, 20, "Outdated", 50, NOON)]))
    assert row_multiset(editor.stock()) == row_multiset([(20, "Testol", 90), STOCK[1]])
    assert editor.audit_log().count() == 1
