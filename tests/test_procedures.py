"""Tests for patient ingestion, incremental report refresh and the database build."""

import uuid
from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_table,
    row_multiset,
    list_finished_runs,
    create_df,
    get_local_path,
    get_physical_plan,
    run_sql,
    stopped_at_write,
    create_session_with_conf,
    write_inputs,
)
from wardflow.errors import IntegrityError
from wardflow.jobs import database, database_sql, intake
from wardflow.plans import reports, snapshots
from wardflow.procedures import refresh
from wardflow.schemas import DEPARTMENTS, PATIENT_INTAKE, PATIENTS, ROOMS, VISITS
from wardflow.sources.database import Database
from wardflow.sources.layout import BATCH_VERDICTS, QUARANTINE
from wardflow.sources.parquet import read_tables


def test_interrupted_load_commits_no_rows_or_validation_results(
    spark, small_tables, home
):
    with stopped_at_write(get_local_path(home)):
        intake.validated_append(spark, small_tables, database=home.name)
    [patients] = read_tables(spark, small_tables, PATIENTS)
    assert row_multiset(home.read(PATIENTS.name)) == row_multiset(patients)
    assert home.read(BATCH_VERDICTS).isEmpty() and home.read(QUARANTINE).isEmpty()


@pytest.mark.parametrize("job", [intake.validated_append, intake.intake_quarantine])
def test_every_incoming_row_is_stored_or_quarantined(spark, small_tables, home, job):
    job(spark, small_tables, location=home.location)
    patients, incoming_df = read_tables(spark, small_tables, PATIENTS, PATIENT_INTAKE)
    stored_df = home.read(PATIENTS.name)
    quarantined_df = home.read(QUARANTINE)

    def collect_patient_rows(*dfs):
        return row_multiset(
            [row for df in dfs for row in df.select(PATIENTS.columns).collect()]
        )

    assert collect_patient_rows(stored_df, quarantined_df) == collect_patient_rows(
        patients, incoming_df
    )
    assert (
        stored_df.select("patient_id").distinct().count()
        == stored_df.count()
        > patients.count()
    )


def test_upsert_patients_is_idempotent(spark, small_tables, home):
    first_run_df = intake.upsert_patients(spark, small_tables, location=home.location)
    quarantined_rows = row_multiset(home.read(QUARANTINE))
    second_run_df = intake.upsert_patients(spark, small_tables, location=home.location)
    assert row_multiset(second_run_df) == row_multiset(
        [(*row[:-1], "unchanged") for row in first_run_df.collect()]
    )
    assert quarantined_rows and row_multiset(home.read(QUARANTINE)) == quarantined_rows


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, small_tables, home
):
    intake.refresh_patient_info(spark, small_tables, location=home.location)
    patients, incoming_df = read_tables(spark, small_tables, PATIENTS, PATIENT_INTAKE)
    latest_by_id = {row.patient_id: tuple(row) for row in patients.collect()}
    for row in sorted(incoming_df.dropna(subset=["patient_id", "room_id"]).collect()):
        latest_by_id[row.patient_id] = row[2:]
    related_tables = read_tables(spark, small_tables, ROOMS, DEPARTMENTS, VISITS)
    rebuilt_df = reports.patient_info(
        create_df(spark, PATIENTS, list(latest_by_id.values())), *related_tables
    )
    assert row_multiset(home.read(refresh.REPORT_NAME)) == row_multiset(rebuilt_df)

    runs_before = list_finished_runs(get_local_path(home))
    assert intake.refresh_patient_info(
        spark, small_tables, location=home.location
    ).isEmpty()
    assert list_finished_runs(get_local_path(home)) == runs_before


class TestBuild:
    def test_rerun_completes_interrupted_build(self, spark, small_tables):
        session = spark.newSession()
        db_name = f"test_{uuid.uuid4().hex}"
        with patch.object(Database, "create_view", side_effect=InterruptedError):
            with pytest.raises(InterruptedError):
                database.build_database(session, small_tables, database=db_name)
        objects_df = database.build_database(session, small_tables, database=db_name)
        assert_same_table(
            objects_df.toArrow(), run_sql(database_sql.BUILD_DATABASE, small_tables)
        )

        n_long_visits = session.table("visits").filter("visit_duration >= 60").count()
        assert session.sql("SELECT count_visits(60)").first()[0] == n_long_visits

    def test_bucketed_tables_join_without_shuffle(self, spark, small_tables):
        session = create_session_with_conf(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        db_name = f"test_{uuid.uuid4().hex}"
        for n_buckets in (3, 5):
            objects_df = database.build_database(
                session, small_tables, database=db_name, buckets=n_buckets
            )
            assert_same_table(
                objects_df.toArrow(), run_sql(database_sql.BUILD_DATABASE, small_tables)
            )
        assert "Exchange" not in get_physical_plan(
            snapshots.VISIT_LINKS.derive(session.table)
        )
        assert len(Database(session, db_name).table_names()) == 16

    def test_duplicate_primary_key_fails_before_creating_database(
        self, spark, tmp_path
    ):
        data_dir = write_inputs(tmp_path, departments=[(1, "a"), (1, "b")])
        with pytest.raises(IntegrityError, match="departments.department_id"):
            database.build_database(spark, data_dir, database="never_made")
        assert not spark.catalog.databaseExists("never_made")
