"""Interrupted, repeated and incremental job runs produce the same result as one clean run."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.awkward import generate_edge_case_tables, without_max_visit_id
from tests.support import (
    assert_same_table,
    list_finished_runs,
    unregister_database,
    run_sql,
    get_selected_cases,
    get_reference_sql,
    stopped_at_write,
    write_inputs,
)
from wardflow.errors import ConflictingJobsError
from wardflow.jobs import audit, intake, stock, streams, upkeep, year_2024
from wardflow.schemas import (
    DOSAGE_REQUESTS,
    MEDICATION_UPDATES,
    NEW_VISITS,
    PATIENT_INTAKE,
    REQUEST_ARRIVALS,
    VISITS,
)
from wardflow.sources.database import Database

TABLES = without_max_visit_id(generate_edge_case_tables(seed=2))
# These patients have no visits and are pending readmission, so they are archived and then restored.
TABLES["patients"] += [
    (patient_id, None, None, None, None, 1) for patient_id in range(101, 111)
]
DATABASE_JOBS = (
    stock.operate_pharmacy,
    intake.admit_patients,
    upkeep.enforce_constraints,
)


class Drill:
    """Run a job with isolated inputs and database. Each public method is a recovery scenario."""

    def __init__(self, spark, job, folder):
        self.job, self.folder = job, folder
        self.home = {"location": str(folder / "home")}
        if job in DATABASE_JOBS:
            self.home = {"database": f"test_{uuid.uuid4().hex}"}
        self.database = Database.create(
            spark, self.home.get("database"), str(folder / "home")
        )
        self.data_dir = write_inputs(folder / "inputs", **TABLES)

    def stop_resume_and_repeat(self, write=1, **options):
        """Interrupt and resume the job, then rerun it with an empty catalog, as in a new session."""
        with stopped_at_write(self.folder, write):
            self._run(self.data_dir, **options)
        self._check(self._run(self.data_dir, **options), self.data_dir)
        runs = list_finished_runs(self.folder)
        unregister_database(self.database)
        self._check(self._run(self.data_dir, **options), self.data_dir)
        assert list_finished_runs(self.folder) == runs

    def stop_between_deliveries(self, size):
        self.stop_resume_and_repeat(write=2, delivery_bytes=size)

    def stop_before_publishing(self, write=1):
        with stopped_at_write(self.folder, write, finishes=True):
            self._run(self.data_dir)
        self._check(self._run(self.data_dir), self.data_dir)

    def stop_before_the_sink_lists_its_files(self):
        self.replay_a_stored_batch("rows/_spark_metadata/*")

    def replay_a_stored_batch(self, *extra_patterns):
        self._run(self.data_dir)
        patterns = "checkpoint/commits/*", *extra_patterns
        commits = [
            commit for pattern in patterns for commit in self.folder.rglob(pattern)
        ]
        assert commits
        for commit in commits:
            commit.unlink()
        self._check(self._run(self.data_dir), self.data_dir)

    def arrive_in_any_order(self, table):
        incremental_dir = write_inputs(
            self.folder / "growing", **{**TABLES, table.name: []}
        )
        for batch_index in range(3):
            write_inputs(
                incremental_dir, **{table.name: TABLES[table.name][batch_index::3]}
            )
            self._check(self._run(incremental_dir), incremental_dir)

    def follow_a_growing_table(self, table, order=0, with_copies=True):
        initial_rows = [row for row in TABLES[table.name] if row[order] < 30]
        new_rows = [row for row in TABLES[table.name] if row[order] >= 30]
        incremental_dir = write_inputs(
            self.folder / "growing", **{**TABLES, table.name: initial_rows}
        )
        self._run(incremental_dir)
        for batch in (
            (new_rows + initial_rows[::2], initial_rows) if with_copies else [new_rows]
        ):
            write_inputs(incremental_dir, **{table.name: batch})
            self._check(self._run(incremental_dir), self.data_dir)

    def follow(self, other):
        other(self.database.spark, self.data_dir, **self.home)
        self._check(self._run(self.data_dir), self.data_dir)

    def refuse_to_follow(self, other):
        other(self.database.spark, self.data_dir, **self.home)
        runs = list_finished_runs(self.folder)
        with pytest.raises(ConflictingJobsError):
            self._run(self.data_dir)
        assert list_finished_runs(self.folder) == runs

    def _run(self, data_dir, **options):
        return self.job(self.database.spark, data_dir, **self.home, **options)

    def _check(self, result_df, data_dir):
        assert_same_table(
            result_df.toArrow(), run_sql(get_reference_sql(self.job), data_dir)
        )


def make_case(job, scenario, **options):
    return f"{job.__name__}-{scenario.__name__}", (job, partial(scenario, **options))


CASES = dict(
    [
        make_case(stock.dispense_audit_trail, Drill.stop_resume_and_repeat),
        make_case(
            stock.dispense_in_installments, Drill.stop_resume_and_repeat, write=2
        ),
        make_case(audit.audit_update_log, Drill.stop_resume_and_repeat),
        make_case(year_2024.year_end_audit_2024, Drill.stop_resume_and_repeat),
        make_case(audit.merge_medication_updates, Drill.stop_resume_and_repeat),
        make_case(intake.load_patients, Drill.stop_resume_and_repeat),
        make_case(intake.intake_quarantine, Drill.stop_resume_and_repeat),
        make_case(intake.validated_append, Drill.stop_resume_and_repeat),
        make_case(intake.validated_append, Drill.stop_before_publishing),
        make_case(streams.stream_dispense, Drill.stop_between_deliveries, size=3000),
        make_case(
            streams.stream_dispense_late, Drill.stop_between_deliveries, size=5000
        ),
        make_case(
            streams.stream_low_stock_alerts, Drill.stop_between_deliveries, size=4000
        ),
        make_case(
            streams.stream_audit_changes, Drill.stop_between_deliveries, size=2000
        ),
        make_case(
            streams.stream_validated_append, Drill.stop_between_deliveries, size=3000
        ),
        make_case(
            year_2024.whole_pharmacy_stream_2024,
            Drill.stop_between_deliveries,
            size=9000,
        ),
        make_case(streams.stream_medication_table, Drill.stop_resume_and_repeat),
        make_case(streams.stream_count_visits, Drill.stop_resume_and_repeat, write=2),
        make_case(streams.stream_daily_demand, Drill.stop_resume_and_repeat),
        make_case(streams.stream_dispense, Drill.stop_before_publishing),
        make_case(streams.stream_count_visits, Drill.stop_before_publishing, write=2),
        make_case(streams.stream_daily_demand, Drill.stop_before_publishing),
        make_case(streams.stream_dispense, Drill.replay_a_stored_batch),
        make_case(streams.stream_audit_changes, Drill.replay_a_stored_batch),
        make_case(streams.stream_low_stock_alerts, Drill.replay_a_stored_batch),
        make_case(streams.stream_booking_info, Drill.replay_a_stored_batch),
        make_case(
            streams.stream_booking_info, Drill.stop_before_the_sink_lists_its_files
        ),
        make_case(
            streams.stream_medication_table,
            Drill.arrive_in_any_order,
            table=MEDICATION_UPDATES,
        ),
        make_case(streams.stream_count_visits, Drill.arrive_in_any_order, table=VISITS),
        make_case(
            streams.stream_daily_demand,
            Drill.arrive_in_any_order,
            table=DOSAGE_REQUESTS,
        ),
        make_case(
            streams.stream_booking_info, Drill.arrive_in_any_order, table=NEW_VISITS
        ),
        make_case(
            streams.stream_dispense, Drill.follow_a_growing_table, table=DOSAGE_REQUESTS
        ),
        make_case(
            streams.stream_low_stock_alerts,
            Drill.follow_a_growing_table,
            table=DOSAGE_REQUESTS,
        ),
        make_case(
            streams.stream_dispense_late,
            Drill.follow_a_growing_table,
            table=REQUEST_ARRIVALS,
        ),
        make_case(
            streams.stream_audit_changes,
            Drill.follow_a_growing_table,
            table=MEDICATION_UPDATES,
        ),
        make_case(
            streams.stream_validated_append,
            Drill.follow_a_growing_table,
            table=PATIENT_INTAKE,
            order=1,
            with_copies=False,
        ),
        make_case(
            streams.stream_low_stock_alerts, Drill.follow, other=streams.stream_dispense
        ),
        make_case(
            streams.stream_dispense, Drill.follow, other=streams.stream_low_stock_alerts
        ),
        make_case(
            streams.stream_audit_changes,
            Drill.follow,
            other=streams.stream_validated_append,
        ),
        make_case(
            intake.upsert_patients,
            Drill.refuse_to_follow,
            other=intake.intake_quarantine,
        ),
        make_case(
            intake.intake_quarantine,
            Drill.refuse_to_follow,
            other=intake.upsert_patients,
        ),
        make_case(
            intake.load_patients, Drill.refuse_to_follow, other=intake.validated_append
        ),
        make_case(
            intake.validated_append, Drill.refuse_to_follow, other=intake.load_patients
        ),
        make_case(
            audit.audit_update_log, Drill.follow, other=audit.merge_medication_updates
        ),
        make_case(
            audit.audit_update_log, Drill.follow, other=streams.stream_medication_table
        ),
        make_case(audit.audit_update_log, Drill.follow, other=audit.audit_changes),
        make_case(
            audit.merge_medication_updates, Drill.follow, other=audit.audit_update_log
        ),
        make_case(stock.operate_pharmacy, Drill.stop_resume_and_repeat),
        make_case(stock.operate_pharmacy, Drill.stop_before_publishing),
        make_case(intake.admit_patients, Drill.stop_resume_and_repeat),
        make_case(upkeep.enforce_constraints, Drill.stop_resume_and_repeat, write=3),
        make_case(upkeep.enforce_constraints, Drill.stop_before_publishing, write=3),
        make_case(upkeep.merge_duplicate_patients, Drill.stop_resume_and_repeat),
        make_case(year_2024.midyear_archive_2024, Drill.stop_resume_and_repeat),
        make_case(
            year_2024.midyear_restore_2024, Drill.stop_resume_and_repeat, write=2
        ),
        make_case(year_2024.midyear_visits_2024, Drill.stop_resume_and_repeat),
        make_case(year_2024.midyear_visits_2024, Drill.stop_before_publishing),
    ]
)


@pytest.fixture(scope="module")
def drills(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by case name."""
    pool, futures = ThreadPoolExecutor(6), {}
    for case_params in get_selected_cases(request, "drills"):
        job, scenario = CASES[case_params["name"]]
        harness = Drill(spark, job, tmp_path_factory.mktemp("drill"))
        futures[case_params["name"]] = pool.submit(scenario, harness)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_recovery(drills, name):
    drills[name].result()
