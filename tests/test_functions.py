"""Tests for date parsing, text normalization and the SQL visit count function."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward import INT_MAX, INT_MIN
from tests.support import create_df, get_physical_plan
from wardflow.functions import dates, text
from wardflow.procedures import database as setup
from wardflow.schemas import VISITS
from wardflow.sources.database import Database
from wardflow.sources.parquet import read_table


def evaluate(spark, column_fn, values):
    df = create_df(spark, "text string", [(value,) for value in values])
    return dict(df.select("text", column_fn(F.col("text")).cast("string")).collect())


def create_visits_df(spark, durations):
    return create_df(
        spark,
        VISITS,
        [(visit_id, None, minutes) for visit_id, minutes in enumerate(durations)],
    )


def test_classifies_invalid_dates(spark):
    expected = {
        **dict.fromkeys(["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]),
        **dict.fromkeys([None, ""], "missing"),
        **dict.fromkeys(
            [" ", "2024-1-01", "2024-01-01\n", "２０２４-01-01"], "bad_format"
        ),
        **dict.fromkeys(
            ["2023-02-29", "1500-02-29", "0000-01-01", "2024-00-10"], "no_such_day"
        ),
    }
    assert evaluate(spark, dates.date_problem, expected) == expected


def test_parses_birth_dates_in_alternate_formats(spark):
    expected = {
        **dict.fromkeys(
            [" 1961-03-04 ", "1961/3/4", "04.03.1961", "1961-03-04 00:00:00"],
            "1961-03-04",
        ),
        **dict.fromkeys(
            ["1961-03", "1961-03-045", "31.02.1961", "1900-01-01", "n/a", "", None]
        ),
    }
    assert evaluate(spark, dates.birth_date, expected) == expected


def test_normalizes_text_to_lowercase_unaccented_letters(spark):
    expected = {
        " ČAPEK ": "capek",
        "C\u030capek": "capek",
        "O'Néill": "oneill",
        "Ёж": "еж",
        " - ": None,
    }
    assert evaluate(spark, text.bare_letters, expected) == expected


def test_sql_count_function_accepts_any_threshold_and_reflects_inserts(spark):
    durations = [INT_MIN, -257, -1, 0, 60, 60, 255, 256, 70_000, 2**24, INT_MAX]
    database = Database.create(spark)
    database.create_table(VISITS.name, VISITS.schema)
    count_visits = setup.define_count_function(database)
    literal_query = f"SELECT {count_visits}(60), {count_visits}(NULL)"
    assert tuple(spark.sql(literal_query).first()) == (0, 0)

    database.insert_rows(VISITS.name, create_visits_df(spark, [*durations, None]))
    assert tuple(spark.sql(literal_query).first()) == (7, 0)

    thresholds = {
        min(INT_MAX, max(INT_MIN, value + offset))
        for value in durations
        for offset in (-300, -1, 0, 1)
    }
    thresholds_df = create_df(spark, "n int", [(value,) for value in thresholds])
    counts_df = thresholds_df.selectExpr("n", f"{count_visits}(n)")
    assert dict(counts_df.collect()) == {
        n: sum(value >= n for value in durations) for n in thresholds
    }
    assert "NestedLoop" not in get_physical_plan(counts_df)
