"""Every job runs on typical, edge-case and empty tables and matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables, without_max_visit_id
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_selected_cases,
    get_reference_sql,
    write_inputs,
)
from wardflow.cli import discover_folder_jobs

JOBS = discover_folder_jobs()
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# These jobs fail if the maximum possible visit ID is already in use; that case is tested separately.
JOBS_NEEDING_FREE_VISIT_IDS = ("record_due_bookings", "midyear_visits_2024")


def find_forbidden_plan_nodes(plan):
    return [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module", autouse=True)
def plans_are_checked_before_they_are_stored():
    """Check the physical plan for forbidden nodes before each Parquet or table write.

    A job that materializes its output returns a plain scan, which hides the plan that produced it.
    """

    def patch_writer_method(method_name):
        original_write = getattr(DataFrameWriter, method_name)

        def check_and_write(writer, *args, **kwargs):
            assert find_forbidden_plan_nodes(get_physical_plan(writer._df)) == []
            original_write(writer, *args, **kwargs)

        return patch.object(DataFrameWriter, method_name, check_and_write)

    with patch_writer_method("parquet"), patch_writer_method("saveAsTable"):
        yield


def run_job(name, session, data_dir):
    result_df = JOBS[name](session, data_dir)
    return data_dir, result_df.toArrow(), get_physical_plan(result_df)


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def runs(request, spark, strained, small_tables, tmp_path_factory):
    """Run the selected jobs concurrently on one input dataset and yield their futures by job name."""
    session, data_dir, data_dir_overrides = spark, small_tables, {}
    if request.param == "awkward":
        session, tables = strained, generate_edge_case_tables(seed=1)
        data_dir = write_inputs(tmp_path_factory.mktemp("awkward"), **tables)
        free_visit_ids_dir = write_inputs(
            tmp_path_factory.mktemp("awkward"), **without_max_visit_id(tables)
        )
        data_dir_overrides = dict.fromkeys(
            JOBS_NEEDING_FREE_VISIT_IDS, free_visit_ids_dir
        )
    elif request.param == "empty":
        data_dir = write_inputs(tmp_path_factory.mktemp("empty"))

    cases = get_selected_cases(request, "runs")
    selected_jobs = [case["name"] for case in cases if case["runs"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            run_job, name, session, data_dir_overrides.get(name, data_dir)
        )
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(runs, name):
    data_dir, actual_table, plan = runs[name].result()
    assert find_forbidden_plan_nodes(plan) == []
    if reference_sql := get_reference_sql(JOBS[name]):
        assert_same_table(actual_table, run_sql(reference_sql, data_dir))
