"""Late-arriving rows with IDs below the high-water mark are not lost. All data is synthetic."""

from datetime import datetime

import pytest

from tests.support import row_multiset, create_df
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.procedures.formulary import MedicationEditor
from wardflow.procedures.register import PatientLoader
from wardflow.schemas import (
    DOSAGE_REQUESTS,
    MEDICATION_UPDATES,
    MEDICATIONS,
    PATIENT_INTAKE,
    PATIENTS,
    ROOMS,
)

NOON = datetime(2024, 5, 1, 12)
STOCK = [(20, "Testol", 3), (21, "Mockazine", 4)]
NEWEST = (9, 20, "Testol", 90, NOON)
OVERTAKEN = (5, 20, "Testol", 50, NOON)
LATE_EVENT = (6, 21, "Mockazine", 60, NOON)


@pytest.fixture
def stocked(spark, home):
    home.store_table(MEDICATIONS.name, create_df(spark, MEDICATIONS, STOCK))
    return home


def test_late_update_is_applied_unless_superseded(spark, stocked):
    editor = MedicationEditor(stocked)
    all_updates = [NEWEST, OVERTAKEN, LATE_EVENT] * 2
    for updates in ([NEWEST], all_updates, all_updates):
        editor.merge(create_df(spark, MEDICATION_UPDATES, updates))
    assert row_multiset(editor.stock()) == row_multiset(
        [(20, "Testol", 90), (21, "Mockazine", 60)]
    )
    update_log_df = editor.update_log().select(
        "update_id", "dosage_before", "dosage_after"
    )
    assert row_multiset(update_log_df) == row_multiset([(9, 3, 90), (6, 4, 60)])
    assert row_multiset(MedicationEditor(stocked).overtaken_updates()) == row_multiset(
        [OVERTAKEN]
    )


def test_late_requests_and_updates_apply_to_current_stock_exactly_once(spark, stocked):
    processor = WithdrawalProcessor(stocked)
    all_requests = [(8, 20, 1, NOON), (2, 21, 7, NOON)]
    full_batch = all_requests, [NEWEST, OVERTAKEN, LATE_EVENT]
    for requests, updates in ((all_requests[:1], [NEWEST]), full_batch, full_batch):
        processor.serve_between_edits(
            create_df(spark, DOSAGE_REQUESTS, requests),
            create_df(spark, MEDICATION_UPDATES, updates),
        )
    assert row_multiset(processor.stock()) == row_multiset(
        [(20, "Testol", 89), (21, "Mockazine", 53)]
    )
    assert row_multiset(MedicationEditor(stocked).overtaken_updates()) == row_multiset(
        [OVERTAKEN]
    )


def test_upsert_keeps_valid_row_with_highest_intake_id_in_any_arrival_order(
    spark, home
):
    def make_row(intake_id, patient_id, room_id):
        return intake_id, 1, patient_id, f"Name {intake_id}", None, None, None, room_id

    loader = PatientLoader(home)
    early = [make_row(8, 1, 1), make_row(9, 2, 404)]
    late = [make_row(3, 1, 1), make_row(4, 2, 1), make_row(5, 3, 404)]
    for batch in (early, early + late, late):
        loader.upsert(
            create_df(spark, PATIENT_INTAKE, batch),
            create_df(spark, ROOMS, [(1, 101, 1)]),
        )
    patients_df = home.read(PATIENTS.name).select("patient_id", "last_name")
    assert row_multiset(patients_df) == row_multiset([(1, "Name 8"), (2, "Name 4")])
    assert row_multiset(home.read("quarantine").select("intake_id")) == row_multiset(
        [(9,), (5,)]
    )
    assert row_multiset(
        home.read("overtaken_upserts").select("intake_id")
    ) == row_multiset([(3,)])
