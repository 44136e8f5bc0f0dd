"""Procedures share one database, expose their changes to SQL, and leave input files unmodified."""

import uuid
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    row_multiset,
    unregister_database,
    create_df,
    get_local_path,
    stopped_at_write,
    write_inputs,
)
from wardflow.errors import IntegrityError, RejectedRowsError
from wardflow.jobs import audit, database, intake, reports, stock, upkeep, visits
from wardflow.procedures import constraints
from wardflow.procedures import database as setup
from wardflow.schemas import BASE_TABLES, MEDICATIONS, NEW_VISITS, NURSES, VISITS
from wardflow.sources import catalog
from wardflow.sources.database import Database

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)

# Synthetic test data: the clinic, people and medications are fictional.
CLINIC = {
    "departments": [(1, "Surgery")],
    "rooms": [(1, 101, 1), (2, 102, 9)],
    "patients": [(1, "Ash", "Ann", None, "F", 1), (2, "Birch", "Bo", None, "M", 2)],
    "diagnoses": [(1, None, "Asthma")],
    "nurses": [(1, "Cedar", "Cy", 1, None)],
    "medications": [(20, "Testol", 5), (21, "tonic", 1)],
    "visits": [(2, "2024-01-02", 30)],
    "new_visits": [(1, date(2024, 7, 1), 60), *[(2, None, 45)] * 2],
    "patient_intake": [
        (1, 1, 3, "Dale", "Di", None, "X", 1),
        (2, 2, 4, "Elm", "Ed", None, "M", 1),
        (3, 2, 1, "Ash", "Ann", None, "F", 1),
    ],
    "dosage_requests": [(1, 20, 2, MAY), (2, 20, 9, JUNE), (3, 20, 1, MAY)],
    "medication_updates": [(1, 20, "Renamed", 10, JUNE)],
}


class Clinic:
    """Test harness with its own input directory, database name and Spark session."""

    def __init__(self, spark, input_dir):
        self.spark = spark.newSession()
        self.name = f"test_{uuid.uuid4().hex}"
        self.data_dir = write_inputs(input_dir, **CLINIC)

    def run(self, job, **options):
        return job(self.spark, self.data_dir, database=self.name, **options)

    def opened(self):
        return Database.create(self.spark, self.name)

    def select(self, columns, table):
        return row_multiset(
            self.spark.sql(f"SELECT {columns} FROM {self.name}.{table}")
        )

    def input_files(self):
        paths = Path(self.data_dir).rglob("*")
        return {path: path.read_bytes() for path in paths if path.is_file()}


@pytest.fixture
def clinic(spark, tmp_path):
    return Clinic(spark, tmp_path / "inputs")


@pytest.mark.parametrize(
    ("opener", "options"),
    [
        pytest.param(database.build_database, {}, id="built"),
        pytest.param(database.build_database, {"buckets": 2}, id="bucketed"),
        pytest.param(database.open_inputs, {}, id="attached"),
    ],
)
def test_end_to_end_workflow_on_shared_database(clinic, opener, options):
    original_inputs = clinic.input_files()
    clinic.run(opener, **options)
    clinic.run(reports.patient_info)

    clinic.run(stock.take_dosage)
    clinic.run(stock.operate_pharmacy)
    assert clinic.select("*", "medications") == row_multiset(
        [(20, "Renamed", 0), (21, "tonic", 1)]
    )
    clinic.run(audit.update_where, condition="medication_id = 21", value="0")
    rejected_df = clinic.run(stock.take_dosage, medication_id=21)
    assert rejected_df.first().outcome == "Insufficient medication dosage."
    audit_rows = clinic.select(
        "entry_kind, name, dosage_before, dosage_after", "medication_changes"
    )
    assert audit_rows == row_multiset(
        [
            ("single_call", "Testol", 5, 4),
            ("call", "Testol", 4, 2),
            ("edit", "Testol", 2, 10),
            ("call", "Renamed", 10, 1),
            ("call", "Renamed", 1, 0),
            ("bulk_update", "tonic", 1, 0),
        ]
    )

    clinic.run(database.store_occupancy)
    clinic.run(intake.admit_patients)
    new_visit_df = create_df(clinic.spark, VISITS, [(3, "2024-03-04", 90)])
    Database(clinic.spark, clinic.name).insert_rows("visits", new_visit_df)
    expected = row_multiset([(1, None), (2, 30), (3, 90)])
    assert clinic.select("patient_id, visit_duration", "patient_info") == expected
    assert (
        row_multiset(
            clinic.run(reports.patient_info).select("patient_id", "visit_duration")
        )
        == expected
    )
    assert row_multiset(clinic.run(visits.count_visits_function)) == row_multiset(
        [(30, 2), (90, 1), (None, 0)]
    )
    assert clinic.select("sum(n_patients)", "room_occupancy_snapshot") == row_multiset(
        [(2,)]
    )

    clinic.run(database.generate_visits)
    assert clinic.select("count(*)", "new_visits") == row_multiset([(13,)])
    assert clinic.input_files() == original_inputs


def test_rebuild_recovers_write_interrupted_before_catalog_update(clinic):
    clinic.run(database.build_database)
    with stopped_at_write(get_local_path(clinic.opened()), finishes=True):
        clinic.run(stock.take_dosage)
    assert clinic.select("sum(dosage)", "medications") == row_multiset([(6,)])
    assert clinic.select("dosage_after", "medication_changes") == row_multiset([])
    clinic.run(database.build_database)
    assert clinic.select("sum(dosage)", "medications") == row_multiset([(5,)])
    assert clinic.select("dosage_after", "medication_changes") == row_multiset([(4,)])


def test_alternating_sessions_do_not_lose_withdrawals(spark, clinic):
    for session in (clinic.spark, spark, clinic.spark):
        result_df = stock.take_dosage(session, clinic.data_dir, database=clinic.name)
    assert row_multiset(result_df.select("dosage", "audit_rows")) == row_multiset(
        [(2, 3), (1, 0)]
    )


def test_tables_are_reregistered_when_database_is_missing_from_catalog(clinic):
    first_run_rows = row_multiset(clinic.run(stock.operate_pharmacy))
    unregister_database(clinic.opened())
    assert row_multiset(clinic.run(stock.operate_pharmacy)) == first_run_rows
    assert clinic.select("sum(dosage)", "medications") == row_multiset([(1,)])


@pytest.mark.parametrize("job", [stock.dispense_audit_trail, stock.operate_pharmacy])
def test_refill_exceeding_int32_does_not_fail_current_or_later_jobs(clinic, job):
    write_inputs(
        clinic.data_dir, dosage_requests=[(9, 21, -(2**31), None), (10, 20, -5, None)]
    )
    clinic.run(database.open_inputs)
    clinic.run(job)
    result_df = clinic.run(stock.take_dosage).filter("medication_id = 21")
    assert row_multiset(result_df.select("dosage", "outcome")) == row_multiset(
        [(2**31 + 1, "ok")]
    )
    assert (21, "tonic", 2**31) in row_multiset(clinic.run(audit.update_where))
    assert (21, "tonic", 2**31, 0, False) in row_multiset(
        clinic.run(audit.merge_medication_updates)
    )


@pytest.mark.parametrize("opener", [database.build_database, database.open_inputs])
def test_generated_bookings_persist_across_sessions_and_rebuilds(clinic, opener):
    clinic.run(opener)
    first_run_rows = row_multiset(clinic.run(database.generate_visits))
    unregister_database(clinic.opened())
    second_run_rows = row_multiset(clinic.run(database.generate_visits))
    unregister_database(clinic.opened())
    clinic.run(opener)
    assert (
        clinic.select("*", "new_visits")
        == row_multiset(CLINIC["new_visits"]) + first_run_rows + second_run_rows
    )
    assert clinic.opened().record_ledger().runs() == [1, 2]


def test_insert_rows_enforces_primary_key_on_every_base_table(clinic):
    clinic.run(database.open_inputs)
    db = clinic.opened()
    for index, table in enumerate(BASE_TABLES):
        existing_key, *other_values = CLINIC[table.name][0]
        invalid_keys = [[7, existing_key], [7, 7], [7, None]][index % 3]
        with pytest.raises(RejectedRowsError):
            db.insert_rows(
                table.name,
                create_df(
                    clinic.spark, table, [(key, *other_values) for key in invalid_keys]
                ),
            )
        assert clinic.select("*", table.name) == row_multiset(CLINIC[table.name])

    db.insert_rows(
        "Medications", create_df(clinic.spark, MEDICATIONS, [(7, "Testol", 1)])
    )
    db.insert_rows(
        "new_visits", create_df(clinic.spark, NEW_VISITS, CLINIC["new_visits"])
    )
    counts = dict(db.row_counts().collect())
    assert (counts["medications"], counts["new_visits"]) == (3, 6)
    assert not any("ledger" in name or "opening" in name for name in counts)


def test_store_table_overwrites_existing_table_but_not_stock_view(clinic):
    clinic.run(stock.take_dosage)
    db = clinic.opened()
    rows = [(1, None, 5), (2, None, 6)]
    db.insert_rows(VISITS.name, create_df(clinic.spark, VISITS, [(9, None, None)]))
    assert row_multiset(
        db.store_table(VISITS.name, create_df(clinic.spark, VISITS, rows))
    ) == row_multiset(rows)
    with pytest.raises(IntegrityError):
        db.store_table(VISITS.name, create_df(clinic.spark, VISITS, rows * 2))
    with pytest.raises(ValueError, match="is a view"):
        db.store_table(MEDICATIONS.name, create_df(clinic.spark, MEDICATIONS, rows))


def test_jobs_do_not_modify_session_state(clinic):
    def get_session_state():
        return clinic.spark.catalog.currentDatabase(), clinic.spark.conf.getAll

    initial_state = get_session_state()
    for job in (reports.patient_info, visits.count_visits_function, stock.take_dosage):
        clinic.run(job).collect()
    assert get_session_state() == initial_state


def test_defaults_use_current_time_and_random_seed(clinic):
    first_run_rows, second_run_rows = (
        clinic.run(database.generate_visits).collect() for _ in range(2)
    )
    now = clinic.spark.sql("SELECT localtimestamp()").first()[0]
    assert len(first_run_rows) == 10 and first_run_rows != second_run_rows
    assert all(1 <= row.patient_id <= 20 for row in first_run_rows)
    assert all(-1 <= (row.visit_date - now.date()).days < 30 for row in first_run_rows)
    assert (
        abs(clinic.run(audit.audit_changes).first().change_time - now).total_seconds()
        < 600
    )
    assert visits.upcoming_visits(clinic.spark, clinic.data_dir).isEmpty()


def test_rejections_cascade_and_later_inserts_are_validated_against_stored_rows(clinic):
    assert row_multiset(clinic.run(upkeep.enforce_constraints)) == row_multiset(
        [
            ("rooms", 2, "foreign_key", 9, 1),
            ("patients", 2, "foreign_key", 2, 1),
            ("new_visits", 2, "foreign_key", 2, 2),
            ("medications", 21, "unique_prefix", 20, 1),
        ]
    )

    def insert(table, rows, **constraint_options):
        constrained_table = constraints.with_enforced_constraints(
            table, **constraint_options
        )
        clinic.opened().insert(
            {constrained_table: create_df(clinic.spark, table, rows)}
        )

    nurses = [
        (n, None, None, department_id, None)
        for n, department_id in ((1, 1), (2, 7), (3, None), (4, 1))
    ]
    with pytest.raises(RejectedRowsError) as exc_info:
        insert(NURSES, nurses)
    assert row_multiset(
        exc_info.value.refused.select("nurse_id", "reason")
    ) == row_multiset([(1, "primary_key"), (2, "foreign_key"), (3, "not_null")])
    with pytest.raises(RejectedRowsError, match="unique_prefix"):
        insert(MEDICATIONS, [(1, "Ťuk", 1), (2, "other", 1)])

    insert(NURSES, nurses[1::2], check_foreign_keys=False)
    insert(MEDICATIONS, [(1, "Ťuk", 1)], prefix_length=2)
    assert clinic.select("nurse_id", "nurses") == row_multiset([(1,), (2,), (4,)])
    assert clinic.select("medication_id", "medications") == row_multiset([(1,), (20,)])


def test_bucket_count_is_chosen_per_table(spark, small_tables):
    session = spark.newSession()
    with patch.object(catalog, "BUCKET_BYTES", 4000):
        setup.build(session, small_tables)
    n_files = {
        name: len(session.table(name).inputFiles())
        for name in ("departments", "patients")
    }
    assert n_files["departments"] == 1 and n_files["patients"] in (2, 4, 8, 16)


def test_second_export_includes_new_rows(clinic, tmp_path):
    for new_rows, n_visits in (([], 1), ([(5, None, 1)], 2)):
        write_inputs(clinic.data_dir, visits=new_rows)
        report_df = database.export_and_restore(
            clinic.spark, clinic.data_dir, location=str(tmp_path)
        )
        [visits_report] = report_df.filter("table_name = 'visits'").collect()
        assert (visits_report.n_rows, visits_report.differing_rows) == (n_visits, 0)
