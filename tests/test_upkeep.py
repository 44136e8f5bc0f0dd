"""Tests for restoring archived patients and recording bookings. All data is synthetic."""

from datetime import date

import pytest

from tests.awkward import LONG_MAX
from tests.support import (
    row_multiset,
    create_df,
    get_local_path,
    stopped_at_write,
    write_inputs,
)
from wardflow.errors import IntegrityError, RejectedRowsError
from wardflow.operators.ranks import with_row_numbers
from wardflow.procedures import bookings, upkeep
from wardflow.procedures.database import open_database_with_inputs
from wardflow.schemas import PATIENTS, VISITS
from wardflow.sources.layout import ARCHIVED_TABLES, archive_of

JUNE, JULY = date(2024, 6, 30), date(2024, 7, 1)

# Only patient 1 is active in July. Patients 2 and 3 share visit 20.
CLINIC = {
    "patients": [(patient_id, None, None, None, None, 1) for patient_id in (1, 2, 3)],
    "visits": [(10, "2024-08-01", 30), (20, "2024-01-01", 40), (30, None, 50)],
    "diagnoses": [(5, "2023-01-01", "Asthma")],
    "patient_links": [
        *((1, "visit", 10), (2, "visit", 20), (2, "visit", 20), (2, "diagnosis", 5)),
        *((3, "visit", 20), (3, "visit", 30), (3, "visit", 44), (1, "Visit", 99)),
    ],
    "new_visits": [
        *((1, JUNE, 60), (1, JUNE, 60), (1, JUNE, None), (2, date(2024, 1, 5), 90)),
        *((1, JULY, 30), (1, None, 30), (9, JUNE, 30), (None, JUNE, 30)),
    ],
}


@pytest.fixture
def clinic(spark, tmp_path):
    return open_database_with_inputs(
        spark, write_inputs(tmp_path, **CLINIC), ARCHIVED_TABLES
    )


def create_patient_ids_df(database, *patient_ids):
    return create_df(
        database.spark, "patient_id long", [(patient_id,) for patient_id in patient_ids]
    )


def get_archived_ids(database):
    """Return archived IDs by table, asserting that each row is either live or archived, not both."""
    ids_by_table = {}
    for table in ARCHIVED_TABLES:
        archived_rows = row_multiset(database.read(archive_of(table)))
        assert row_multiset(database.read(table.name)) + archived_rows == row_multiset(
            CLINIC[table.name]
        )
        ids_by_table[table.name] = sorted(row[0] for row in archived_rows.elements())
    return ids_by_table


def test_restore_includes_visit_shared_with_archived_patient(clinic):
    upkeep.archive_inactive(clinic, JULY)
    with stopped_at_write(get_local_path(clinic)):
        upkeep.restore_patients(clinic, create_patient_ids_df(clinic, 2))
    assert get_archived_ids(clinic)["visits"] == [20, 30]

    for _ in range(2):
        upkeep.restore_patients(
            clinic, create_patient_ids_df(clinic, 2, 2, 1, 404, None)
        )
    assert get_archived_ids(clinic) == {
        "patients": [3],
        "patient_links": [3, 3, 3],
        "new_visits": [],
        "visits": [30],
        "diagnoses": [],
    }
    assert clinic.record_ledger().runs() == [1, 3]


def test_restore_does_not_duplicate_reused_ids(clinic):
    upkeep.archive_inactive(clinic, JULY)
    clinic.insert_rows(
        PATIENTS.name, create_df(clinic.spark, PATIENTS, CLINIC["patients"][1:2])
    )
    clinic.insert_rows(VISITS.name, create_df(clinic.spark, VISITS, [(30, None, None)]))
    upkeep.restore_patients(clinic, create_patient_ids_df(clinic, 2))
    with pytest.raises(RejectedRowsError, match="visits refuses 30"):
        upkeep.restore_patients(clinic, create_patient_ids_df(clinic, 3))
    assert clinic.record_ledger().runs() == [1, 2, 3]


def test_due_bookings_become_visits_with_ids_above_current_max(clinic):
    for _ in range(2):
        bookings.record_due(clinic, JULY)
    expected_visits = [(45, 2, "2024-01-05", 90), (46, 1, "2024-06-30", None)]
    expected_visits += [(visit_id, 1, "2024-06-30", 60) for visit_id in (47, 48)]
    assert row_multiset(bookings.read_recorded_visits(clinic)) == row_multiset(
        expected_visits
    )
    assert row_multiset(clinic.read("new_visits")) == row_multiset(
        CLINIC["new_visits"][4:]
    )
    new_links = [
        (patient_id, "visit", visit_id) for visit_id, patient_id, *_ in expected_visits
    ]
    assert row_multiset(clinic.read("patient_links")) == row_multiset(
        CLINIC["patient_links"] + new_links
    )
    assert clinic.read("visits").count() == 7 and clinic.record_ledger().runs() == [1]

    bookings.record_due(clinic)
    assert row_multiset(bookings.read_recorded_visits(clinic)) == row_multiset(
        [*expected_visits, (49, 1, "2024-07-01", 30)]
    )


def test_visit_id_overflow_raises_and_records_no_bookings(clinic):
    clinic.insert_rows(
        VISITS.name, create_df(clinic.spark, VISITS, [(LONG_MAX - 3, None, None)])
    )
    with pytest.raises(IntegrityError, match="no 4 free ids"):
        bookings.record_due(clinic, JULY)
    assert row_multiset(clinic.read("new_visits")) == row_multiset(CLINIC["new_visits"])


def test_row_numbers_are_consecutive_with_skewed_sort_key(strained):
    values = [None, *[7] * 300, *range(100)]
    numbered_df = with_row_numbers(
        create_df(strained, "n int", [(n,) for n in values]), "place", "n"
    )
    expected = enumerate([None, *sorted(values[1:])])
    assert row_multiset(numbered_df.select("place", "n")) == row_multiset(
        list(expected)
    )
    assert len(numbered_df.inputFiles()) == 4
