"""Tests for reports, using a small clinic dataset with hand-computed expected rows."""

from datetime import date

import pytest

from tests.support import row_multiset, get_physical_plan, write_inputs
from wardflow.jobs import care, listings, quality, reports, upkeep, visits, year_2024
from wardflow.plans import snapshots
from wardflow.schemas import get_input_table
from wardflow.sources.parquet import read_table

# Synthetic data. Room 2 has no department, patient 3 has no room, and patient 9 does not exist.
CLINIC = {
    "departments": [(1, "Surgery"), (2, "Cardiology"), (5, "Closed")],
    "rooms": [(1, 101, 1), (2, 102, 7)],
    "nurses": [
        (1, "Nash", "Nia", 1, None),
        (3, "Oak", "Oli", 2, 1),
        (4, "Pine", "Pat", 8, 1),
    ],
    "patients": [
        (1, "Ash", "Ann", "1980-05-10", "F", 1),
        (2, "Birch", "Bo", None, "M", 2),
        (3, " ASH", "ann", "1980-05-10", "f", 6),
    ],
    "visits": [(1, "2024-08-01", 60), (3, "soon", 44), (4, "2024-01-02", None)],
    "diagnoses": [
        (2, "2023-03-15", "Asthma"),
        *((10 + n, None, " asthma: mild") for n in range(4)),
        *(
            (20 + n, None, typo)
            for n, typo in enumerate(["astmha", "asthm", "azthmo", ":x"])
        ),
    ],
    "medications": [(1, "Testol", 1), (2, "Mockazine", 2), (3, "tonic", None)],
    "new_visits": [*[(2, date(2024, 6, 30), 30)] * 2, (None, None, None)],
    "patient_links": [
        *(
            (1, "visit", 1),
            (1, "visit", 99),
            (2, "visit", 4),
            (3, "visit", 3),
            (1, "visit", 3),
        ),
        *((2, "diagnosis", 2), (2, "diagnosis", 2), (9, "diagnosis", 2)),
        *((3, "medication", 1), (3, "medication", 2), (3, "medication", 99)),
    ],
    "patient_intake": [
        (1, 1, 2, None, None, None, None, None),
        (2, 1, None, *[None] * 4, 1),
    ],
}

# Maps each job to the columns to select and the expected rows.
EXPECTED = {
    reports.patient_info: (
        "patient_id room_number department_name visit_duration",
        [(1, 101, "Surgery", 60), (2, 102, None, None)],
    ),
    reports.patient_diagnosis_links: ("*", [(2, 2)]),
    reports.patient_medication_links: ("*", [(1, 1), (2, 2), (3, 3)]),
    reports.patient_visit_links: (
        "*",
        [(1, 1, "Ash", "2024-08-01", 60), (3, 3, " ASH", "soon", 44)],
    ),
    reports.patient_visit_report: (
        "*",
        [("Ann", "Ash", "2024-08-01", 60), ("ann", " ASH", "soon", 44)],
    ),
    reports.patient_medication_report: ("*", [("Ann", "Ash", "Testol", 1)]),
    reports.patient_diagnosis_report: (
        "first_name diagnosis_result",
        [("Ann", None), ("Bo", "Asthma"), ("ann", None)],
    ),
    reports.room_nurse_report: ("*", [(101, "Nash", "Nia"), (102, None, None)]),
    reports.linked_visit_report: (
        "patient_id visit_id visit_duration",
        [(1, 1, 60), (1, 99, None), (1, 3, 44), (2, 4, None), (3, 3, 44)],
    ),
    reports.linked_medication_report: ("patient_id medication_name", [(3, "Testol")]),
    reports.linked_diagnosis_report: (
        "patient_id diagnosis_result",
        [(1, None), (2, "Asthma"), (2, "Asthma"), (3, None)],
    ),
    quality.check_not_null: ("sum(null_rows) max(n_rows)", [(2, 9)]),
    quality.check_primary_key: ("patient_id n_rows", [(2, 2)]),
    quality.check_foreign_key: ("missing_id n_rows", [(6, 1), (7, 1), (8, 1)]),
    quality.check_unique_prefix: ("prefix n_rows", [("T", 2)]),
    visits.union_all: (
        "*",
        [
            ("visits", 1, None, date(2024, 8, 1), 60),
            ("visits", 3, None, None, 44),
            ("visits", 4, None, date(2024, 1, 2), None),
            *[("new_visits", None, 2, date(2024, 6, 30), 30)] * 2,
            ("new_visits", None, None, None, None),
        ],
    ),
    listings.filter_equal: ("patient_id", [(1,), (3,)]),
    listings.visits_between: ("visit_id", [(1,)]),
    listings.head_nurses: ("nurse_id", [(1,)]),
    listings.supervised_across_departments: ("nurse_id", [(3,), (4,)]),
    listings.patient_rooms: ("patient_id room_number", [(1, 101), (2, 102)]),
    listings.room_departments: ("room_id department_name", [(1, "Surgery"), (2, None)]),
    listings.nurse_departments: (
        "nurse_id department_name",
        [(1, "Surgery"), (3, "Cardiology"), (4, None)],
    ),
    care.department_census: (
        "department_id n_rooms n_patients n_nurses",
        [(1, 1, 1, 1), (2, 0, 0, 1), (5, 0, 0, 0)],
    ),
    care.patient_identity_groups: ("*", [(1, 1, 2), (2, 2, 1), (3, 1, 2)]),
    upkeep.merge_duplicate_patients: (
        "patient_id n_records n_links n_bookings",
        [(1, 2, 7, 0), (2, 1, 3, 2)],
    ),
    upkeep.standardize_diagnoses: (
        "condition_name is_corrected",
        [
            *[("asthma", False)] * 5,
            *[("asthma", True)] * 2,
            ("azthmo", False),
            (None, False),
        ],
    ),
    year_2024.midyear_archive_2024: (
        "*",
        [
            *(
                ("patients", 2, 1),
                ("patients", 3, 1),
                ("new_visits", 2, 2),
                ("visits", 4, 1),
            ),
            *(("patient_links", 2, 3), ("patient_links", 3, 4)),
        ],
    ),
}


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("clinic"), **CLINIC)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, clinic, job):
    columns, expected_rows = EXPECTED[job]
    assert row_multiset(job(spark, clinic).selectExpr(columns.split())) == row_multiset(
        expected_rows
    )


def test_diagnosis_report_uses_at_most_four_file_scans(strained, clinic):
    def read(name):
        if name == snapshots.DIAGNOSIS_LINKS.name:
            return snapshots.DIAGNOSIS_LINKS.derive(read)
        return read_table(strained, clinic, get_input_table(name))

    assert (
        get_physical_plan(snapshots.DIAGNOSIS_REPORT.derive(read)).count("FileScan")
        <= 4
    )


def test_checkup_lengths_are_uniform_and_deterministic(spark, strained, medium_tables):
    samples = listings.draw_checkup_lengths(spark, medium_tables).collect()
    patients_df = read_table(spark, medium_tables, get_input_table("patients"))
    assert row_multiset([row[:1] for row in samples]) == row_multiset(
        patients_df.select("patient_id")
    )
    assert row_multiset(
        listings.draw_checkup_lengths(strained, medium_tables)
    ) == row_multiset(samples)

    counts = row_multiset([row[-1:] for row in samples])
    expected = len(samples) / 61
    assert sorted(counts) == [(minutes,) for minutes in range(30, 91)]
    assert all(abs(count - expected) <= 5 * expected**0.5 for count in counts.values())
