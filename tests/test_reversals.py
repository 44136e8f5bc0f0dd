"""Tests for reversing withdrawals with compensating ledger entries. All data is synthetic."""

from datetime import datetime

import pytest

from tests.support import (
    row_multiset,
    unregister_database,
    create_df,
    get_local_path,
    stopped_at_write,
    write_inputs,
)
from wardflow.jobs import stock
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.schemas import DOSAGE_REQUESTS, MEDICATIONS
from wardflow.sources.database import Database

STOCK = [(20, "Testol", 10), (21, "Mockazine", 5)]
NOON = datetime(2024, 5, 1, 12)
REQUESTS = [
    (1, 20, 4, None),
    (2, 20, 9, None),  # rejected: insufficient stock
    (3, 20, -1, None),  # refill
    (4, 20, 2, None),
    (5, 21, 3, None),
    (6, 21, None, None),  # sets the stock to null
    (7, 99, 1, None),  # nonexistent medication
]


def ids(home, *request_ids):
    return create_df(
        home.spark, "request_id long", [(request_id,) for request_id in request_ids]
    )


@pytest.fixture
def counter(home):
    home.store_table(MEDICATIONS.name, create_df(home.spark, MEDICATIONS, STOCK))
    processor = WithdrawalProcessor(home)
    processor.serve(create_df(home.spark, DOSAGE_REQUESTS, REQUESTS))
    return processor


def test_reverses_only_successful_withdrawals_and_appends_to_audit_log(counter, home):
    audit_rows = row_multiset(counter.audit_log())
    processed_requests = row_multiset(counter.served_calls())
    counter.reverse(ids(home, None, 4, 4, *range(9)), NOON)
    assert row_multiset(counter.reversals().drop("reversed_at")) == row_multiset(
        [
            (1, 20, 4, "ok", 5, 9),
            (4, 20, 2, "ok", 9, 11),
            (5, 21, 3, "insufficient", None, None),
        ]
    )
    assert row_multiset(home.read("medications")) == row_multiset(
        [(20, "Testol", 11), (21, "Mockazine", None)]
    )
    assert row_multiset(home.read("medication_changes")) == audit_rows + row_multiset(
        [
            (20, "Testol", 5, 9, NOON, "reversal", 1),
            (20, "Testol", 9, 11, NOON, "reversal", 4),
        ]
    )
    counter.serve(create_df(home.spark, DOSAGE_REQUESTS, REQUESTS))
    assert row_multiset(counter.served_calls()) == processed_requests


def test_reversal_is_idempotent_across_interruptions_and_sessions(counter, home):
    for write_completes in (False, True):
        with stopped_at_write(get_local_path(home), finishes=write_completes):
            counter.reverse(ids(home, 4))
    unregister_database(home)
    new_processor = WithdrawalProcessor(Database.create(home.spark, home.name))
    new_processor.reverse(ids(home, 1, 4))
    reversals_df = new_processor.audit_log("reversal").select(
        "entry_id", "dosage_before", "dosage_after"
    )
    assert row_multiset(reversals_df) == row_multiset([(4, 5, 7), (1, 7, 11)])


def test_unusual_withdrawals_on_hot_key_are_reversed_in_order(strained, tmp_path):
    requests = [
        (request_id, 20, 1 if request_id % 3 else 10, None) for request_id in range(150)
    ]
    data_dir = write_inputs(
        tmp_path, medications=[(20, "Testol", 600)], dosage_requests=requests
    )
    assert row_multiset(
        stock.reverse_unusual_withdrawals(strained, data_dir)
    ) == row_multiset([(3 * i, 20, 10, "ok", 10 * i, 10 * i + 10) for i in range(50)])
