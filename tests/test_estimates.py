"""Approximate aggregates stay within their documented error bounds of the exact results."""

from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import create_df, run_sql, write_inputs
from wardflow.jobs import estimates
from wardflow.jobs.common_sql import parse_date_strict
from wardflow.plans.estimates import frequent_medications, column_statistics
from wardflow.schemas import BASE_TABLES


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def data_dir(request, medium_tables, tmp_path_factory):
    if request.param == "typical":
        return medium_tables
    tables = generate_edge_case_tables(seed=3) if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


def get_exact_rows(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_table_statistics(spark, data_dir):
    stats_by_column = {
        row[:2]: row[2:]
        for row in estimates.approx_table_statistics(spark, data_dir).collect()
    }
    assert len(stats_by_column) == 25
    for table in BASE_TABLES:
        for column, values in (
            run_sql(f"FROM {table.name}", data_dir).to_pydict().items()
        ):
            n_rows, n_nulls, n_distinct = stats_by_column[table.name, column]
            assert (n_rows, n_nulls) == (len(values), values.count(None))
            assert is_close(n_distinct, len(set(values) - {None}))


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    df = create_df(spark, "text string", [("",), (" ",), ("a",), ("A",), (None,)])
    assert tuple(column_statistics(df).first()) == ("text", 5, 1, 4)


def test_rolling_distinct_patients(spark, data_dir):
    bookings = [
        row[:2]
        for row in get_exact_rows("FROM new_visits", data_dir)
        if None not in row[:2]
    ]
    actual = estimates.approx_distinct_patients(spark, data_dir).collect()
    assert sorted(row.visit_date for row in actual) == sorted(
        {day for _, day in bookings}
    )
    for window_end, n_bookings, n_patients in actual:
        patients = [
            patient for patient, day in bookings if 0 <= (window_end - day).days < 30
        ]
        assert n_bookings == len(patients) and is_close(n_patients, len(set(patients)))


def test_duration_quantiles(spark, data_dir):
    query = f"""
        SELECT left(visit_date, 7), list(visit_duration ORDER BY visit_duration) FROM visits
        WHERE visit_duration IS NOT NULL AND ({parse_date_strict("visit_date")}) IS NOT NULL GROUP BY 1"""
    durations_by_month = dict(get_exact_rows(query, data_dir))
    actual = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row.visit_month for row in actual) == sorted(durations_by_month)
    for month, n, *quantiles in actual:
        assert n == len(durations_by_month[month]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, minutes in enumerate(durations_by_month[month], start=1)
                if minutes == value
            ]
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)


def test_frequent_medications(spark, data_dir):
    exact_counts = Counter(
        row[1]
        for row in get_exact_rows("FROM dosage_requests", data_dir)
        if row[1] is not None
    )
    estimated_counts = dict(
        estimates.approx_busy_medications(spark, data_dir).collect()
    )
    n = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.01 * n} <= set(
        estimated_counts
    )
    for key, count in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.008 * n
            and abs(count - exact_counts[key]) <= 0.002 * n
        )


def test_frequent_medications_when_cardinality_exceeds_sketch_capacity(spark):
    medication_id_expr = (
        "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 17 THEN -2 ELSE id END"
    )
    requests_df = spark.range(500_000).selectExpr(
        f"{medication_id_expr} AS medication_id"
    )
    [heavy_hitter] = frequent_medications(requests_df).collect()
    assert (
        heavy_hitter.medication_id == -1
        and abs(heavy_hitter.estimated_rows - 5000) <= 1000
    )
