"""Tests for closing stock periods. All medications, requests and updates are synthetic."""

from datetime import datetime

import pytest

from tests.support import (
    row_multiset,
    list_finished_runs,
    unregister_database,
    create_df,
    get_local_path,
    stopped_at_write,
)
from wardflow.procedures.bookkeeper import StockStatementWriter
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.procedures.formulary import MedicationEditor
from wardflow.schemas import DOSAGE_REQUESTS, MEDICATION_UPDATES, MEDICATIONS
from wardflow.sources.database import Database
from wardflow.sources.layout import BALANCES

STOCK = [
    (20, "Testol", 10),
    (21, "Mockazine", 5),
    (22, "Fakerin", None),
    (23, "Dummex", 8),
]
NOON = datetime(2024, 5, 1, 12)


@pytest.fixture
def books(home):
    home.store_table(MEDICATIONS.name, create_df(home.spark, MEDICATIONS, STOCK))
    return StockStatementWriter(home)


def test_statement_covers_all_stock_change_types(books, home):
    requests = [
        (1, 20, 4, None),
        (2, 20, 9, None),  # rejected: insufficient stock
        (3, 20, -3, None),  # refill
        (4, 21, None, None),  # sets the stock to null
        (5, 99, 1, None),  # nonexistent medication
    ]
    updates = [
        (1, 20, "Testol", 10, NOON),
        (2, 21, "Mockazine", 7, NOON),
        (3, 24, "Newol", 6, NOON),
    ]
    processor = WithdrawalProcessor(home)
    editor = MedicationEditor(home)
    processor.serve(create_df(home.spark, DOSAGE_REQUESTS, requests))
    processor.take(20, 1)
    processor.reverse(create_df(home.spark, "request_id long", [(1,)]))
    editor.merge(create_df(home.spark, MEDICATION_UPDATES, updates))
    editor.update_where("medication_id = 23", {"dosage": "dosage + 1"})
    balances = row_multiset(books.balances())
    audit_rows = row_multiset(books.audit_log())

    books.close_period()
    assert row_multiset(home.read("stock_statements")) == row_multiset(
        [
            (1, 20, 10, 5, 3, 4, -2, 0, 10, 0),
            (1, 21, 5, 0, 0, 0, 0, 2, 7, 2),
            (1, 22, None, 0, 0, 0, 0, 0, None, None),
            (1, 23, 8, 0, 0, 0, 1, 0, 9, 0),
            (1, 24, None, 0, 0, 0, 0, 1, 6, None),
        ]
    )
    assert (row_multiset(books.balances()), row_multiset(books.audit_log())) == (
        balances,
        audit_rows,
    )
    assert books.ledger.read(BALANCES).count() == len(balances)


def test_period_opens_from_previous_statement_without_reading_older_runs(books, home):
    processor = WithdrawalProcessor(home)
    processor.take(20, 4)
    [old_run] = list_finished_runs(get_local_path(home))
    books.close_period()
    first_statement = row_multiset(books.statement())
    for old_file in old_run.rglob("*.parquet"):
        old_file.write_bytes(b"spoilt for the test, so that reading it would fail")

    processor.take(20, -1)
    books.close_period()
    assert row_multiset(books.statement().filter("medication_id < 22")) == row_multiset(
        [(2, 20, 6, 0, 1, 0, 0, 0, 7, 0), (2, 21, 5, 0, 0, 0, 0, 0, 5, 0)]
    )
    assert row_multiset(books.statement(1)) == first_statement
    for period in (0, 3):
        with pytest.raises(ValueError, match="not been closed"):
            books.statement(period)


def test_period_is_closed_once_across_interruptions_and_sessions(books, home):
    WithdrawalProcessor(home).take(20, 4)
    for write_completes in (False, True):
        with stopped_at_write(get_local_path(home), finishes=write_completes):
            books.close_period()
        assert books.statement().isEmpty()
    unregister_database(home)
    new_writer = StockStatementWriter(Database.create(home.spark, home.name))
    new_writer.close_period()
    statements_df = new_writer.database.read("stock_statements").filter(
        "medication_id = 20"
    )
    assert row_multiset(statements_df) == row_multiset(
        [(1, 20, 10, 4, 0, 0, 0, 0, 6, 0)]
    )
    assert row_multiset(new_writer.stock()) == row_multiset(
        [(20, "Testol", 6), *STOCK[1:]]
    )


def test_opening_balance_is_null_without_initial_load(home):
    home.insert_rows(MEDICATIONS.name, create_df(home.spark, MEDICATIONS, STOCK[:1]))
    writer = StockStatementWriter(home)
    writer.close_period()
    assert row_multiset(writer.statement()) == row_multiset(
        [(1, 20, None, 0, 0, 0, 0, 0, 10, None)]
    )
