"""Tests for model accuracy on holdout data and for the absence of data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import row_multiset, create_df, run_sql, write_inputs
from wardflow.jobs import models
from wardflow.models import demand, durations, matching, returns
from wardflow.plans.reports import patient_locations
from wardflow.schemas import (
    DEPARTMENTS,
    DOSAGE_REQUESTS,
    MEDICATIONS,
    NEW_VISITS,
    PATIENTS,
    ROOMS,
)
from wardflow.sources.parquet import read_tables

CUTOFF = models.LAST_QUARTER


def test_duration_model_beats_median_baseline_without_leakage(spark, medium_tables):
    bookings, *dimension_tables = read_tables(
        spark, medium_tables, NEW_VISITS, PATIENTS, ROOMS, DEPARTMENTS
    )
    locations = patient_locations(*dimension_tables)
    predictions_df = durations.predict_durations(bookings, locations, CUTOFF)
    query = f"""
        SELECT median(visit_duration) FILTER (visit_date < '{CUTOFF}') AS median,
               count(visit_duration) FILTER (visit_date >= '{CUTOFF}') AS later
        FROM new_visits JOIN patients USING (patient_id)"""
    [reference_stats] = run_sql(query, medium_tables).to_pylist()
    pdf = predictions_df.toPandas()
    mae = (pdf.visit_duration - pdf.predicted_minutes).abs().mean(skipna=False)
    assert len(pdf) == reference_stats["later"]
    assert mae <= 0.85 * (pdf.visit_duration - reference_stats["median"]).abs().mean()

    perturbed_duration = F.col("visit_duration") + F.when(
        F.col("visit_date") >= CUTOFF, 50
    ).otherwise(0)
    perturbed_df = durations.predict_durations(
        bookings.withColumn("visit_duration", perturbed_duration).repartition(3),
        locations,
        CUTOFF,
    )
    assert row_multiset(perturbed_df.drop("visit_duration")) == row_multiset(
        predictions_df.drop("visit_duration")
    )

    untrained_df = durations.predict_durations(bookings, locations, date(2000, 1, 1))
    assert row_multiset(
        untrained_df.select("predicted_minutes").distinct()
    ) == row_multiset([(None,)])


def test_return_risk_meets_auc_threshold_without_leakage(spark, medium_tables):
    bookings, patients = read_tables(spark, medium_tables, NEW_VISITS, PATIENTS)
    risk_df = returns.predict_return_risk(bookings, patients, CUTOFF)
    query = f"""
        SELECT patient_id, count(*) FILTER (visit_date < '{CUTOFF}'),
               count(*) FILTER (visit_date BETWEEN '{CUTOFF}' AND '2024-10-30') > 0
        FROM patients LEFT JOIN new_visits USING (patient_id) GROUP BY patient_id"""
    assert row_multiset(risk_df.drop("probability")) == row_multiset(
        run_sql(query, medium_tables)
    )

    pdf = risk_df.toPandas()
    n_positives = pdf.returned.sum()
    u_statistic = (
        pdf.probability.rank()[pdf.returned].sum() - n_positives * (n_positives + 1) / 2
    )
    assert u_statistic / (n_positives * (len(pdf) - n_positives)) >= 0.68

    history_only_df = returns.predict_return_risk(
        bookings.where(F.col("visit_date") < CUTOFF), patients, CUTOFF
    )
    assert row_multiset(history_only_df.drop("returned")) == row_multiset(
        risk_df.drop("returned")
    )


def test_demand_forecast_beats_naive_baseline_without_leakage(spark, medium_tables):
    requests, medications = read_tables(
        spark, medium_tables, DOSAGE_REQUESTS, MEDICATIONS
    )
    start = date(2024, 12, 2)
    forecast_df = demand.forecast_demand(requests, medications, start)
    query = """
        SELECT medication_id,
               coalesce(sum(amount) FILTER (day BETWEEN '2024-11-04' AND '2024-12-01'), 0),
               coalesce(sum(amount) FILTER (day BETWEEN '2024-12-02' AND '2024-12-29'), 0)
        FROM medications LEFT JOIN (
            SELECT DISTINCT *, requested_at::DATE AS day FROM dosage_requests WHERE amount > 0
        ) USING (medication_id) GROUP BY medication_id"""
    assert row_multiset(forecast_df.drop("forecast_units")) == row_multiset(
        run_sql(query, medium_tables)
    )

    pdf = forecast_df.toPandas()
    total_abs_error = (pdf.actual_units - pdf.forecast_units).abs().sum(skipna=False)
    assert total_abs_error <= 0.9 * (pdf.actual_units - pdf.previous_units).abs().sum()

    history_only_df = demand.forecast_demand(
        requests.where(F.col("requested_at") < start), medications, start
    )
    assert row_multiset(history_only_df.drop("actual_units")) == row_multiset(
        forecast_df.drop("actual_units")
    )


def test_demand_forecast_adapts_to_level_shift(spark):
    start = datetime(2024, 12, 2)
    requests = [
        (days, 1, 10 if days < 130 else 1, start - timedelta(days=days))
        for days in range(1, 330)
    ]
    medications = create_df(spark, MEDICATIONS, [(1, None, 0), (2, None, 0)])
    forecast_df = demand.forecast_demand(
        create_df(spark, DOSAGE_REQUESTS, requests), medications, start.date()
    )
    units_by_medication = dict(
        forecast_df.select("medication_id", "forecast_units").collect()
    )
    assert units_by_medication == {1: pytest.approx(280, abs=2), 2: 0}


def test_demand_forecast_uses_full_request_history(spark):
    start = datetime(2024, 12, 2)

    def get_forecast_units(old_amount):
        requests = [
            (n, 1, 10, start - timedelta(days=days))
            for n, days in enumerate((5, 35, 120))
        ]
        requests.append((9, 1, old_amount, start - timedelta(days=500)))
        tables = create_df(spark, DOSAGE_REQUESTS, requests), create_df(
            spark, MEDICATIONS, [(1, None, 0)]
        )
        return demand.forecast_demand(*tables, start.date()).first().forecast_units

    assert get_forecast_units(120) < get_forecast_units(150)


def test_patient_clusters_are_compact_and_converged(spark, medium_tables):
    pdf = models.patient_segments(spark, medium_tables).toPandas()
    features = np.log1p(pdf[["n_visits", "n_diagnoses", "n_medications"]])
    centroids = features.groupby(pdf.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).values.sum()
    )


def test_predictions_are_finite_on_edge_case_tables(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables(seed=4))
    predicted_minutes = (
        models.visit_duration_model(spark, data_dir)
        .select("predicted_minutes")
        .toPandas()
    )
    forecast_units = (
        models.medication_demand_forecast(spark, data_dir).toPandas().forecast_units
    )
    assert len(predicted_minutes) and np.isfinite(predicted_minutes.values).all()
    assert np.isfinite(forecast_units).all() and (forecast_units >= 0).all()
    assert (
        models.return_visit_risk(spark, data_dir)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


def test_match_patients_finds_injected_duplicates(spark):
    # All people are synthetic, with names generated from random syllables.
    rng = random.Random(6)

    def generate_name():
        syllables = (
            rng.choice("bčdfklmnprstvž") + rng.choice("aeiouá") for _ in range(4)
        )
        return "".join(syllables).title()

    def add_typo(name):
        pos = rng.randrange(1, len(name) - 1)
        return rng.choice(
            [
                name[:pos] + name[pos + 1 :],
                name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
            ]
        )

    last_names = [generate_name() for _ in range(500)]
    first_names = [generate_name() for _ in range(150)]
    patients = [
        (
            n,
            rng.choice(last_names),
            rng.choice(first_names),
            date(1940, 1, 1) + timedelta(rng.randrange(25_000)),
            rng.choice("FM"),
            rng.randrange(400),
        )
        for n in range(3000)
    ]
    records = [
        (n, last, first, str(birth_date), *rest)
        for n, last, first, birth_date, *rest in patients
    ]
    for n, last, first, birth_date, gender, room in patients[:250]:
        variants = [
            (add_typo(last), first, str(birth_date), gender, room + 1),
            (last, add_typo(first), f"{birth_date:%Y/%m/%d}", gender, room + 1),
            (rng.choice(last_names), first, str(birth_date), gender, room),
            (
                f" {last.upper()} ",
                first.replace("á", "a"),
                f"{birth_date:%d.%m.%Y}",
                None,
                room + 1,
            ),
            (last, first, None, gender.lower(), room),
        ]
        records.append((10_000 + n, *variants[n % 5]))
    records += [
        (20_000 + n, "Unknown", "Unknown", "1900-01-01", "X", 7) for n in range(1500)
    ]

    # Two records of one patient, whose twin sibling shares their blocking keys and sorts first.
    records += [
        (30_000, "Wu", "Bea", "1999-09-09", "F", 5),
        (30_001, "Wu", "Ada", "1999-09-09", "F", 5),
        (30_002, "Wu", "Aad", "1999-09-09", "F", 5),
    ]
    # A typo in a short name changes both its three-letter prefix and suffix.
    records += [
        (30_003, "Xi", "Otto", None, "M", 6),
        (30_004, "Xi", "Oto", None, "M", 6),
    ]

    scored_pairs = matching.match_patients(
        create_df(spark, PATIENTS, records)
    ).collect()
    matched_pairs = {
        (row.patient_a, row.patient_b) for row in scored_pairs if row.is_match
    }
    injected_pairs = {(n, 10_000 + n) for n in range(250)}
    assert len(matched_pairs & injected_pairs) >= 0.97 * max(
        len(injected_pairs), len(matched_pairs)
    )
    assert len(scored_pairs) < len(records)
    assert (30_001, 30_002) in matched_pairs
    assert (30_003, 30_004) in {(row.patient_a, row.patient_b) for row in scored_pairs}


def test_injected_prescription_errors_are_flagged(spark, tmp_path):
    # Synthetic data in which condition n is treated with medication n.
    rng = random.Random(7)
    links = []
    injected_errors = set()
    for patient_id in range(2000):
        condition_id, wrong_medication_id = rng.sample(range(40), 2)
        links += [
            (patient_id, "diagnosis", condition_id + 100 * (patient_id % 2)),
            (patient_id, "medication", condition_id),
        ]
        if patient_id % 3 == 0:
            links.append((patient_id, "medication", 99))
        if patient_id % 40 == 0:
            links.append((patient_id, "medication", wrong_medication_id))
            injected_errors.add((patient_id, wrong_medication_id))
    data_dir = write_inputs(
        tmp_path,
        patients=[(n, None, None, None, None, 1) for n in range(2001)],
        diagnoses=[
            *((n, None, f"Condition {n}") for n in range(40)),
            *((100 + n, None, f" CONDITION {n}: notes") for n in range(40)),
        ],
        medications=[(n, None, 1) for n in range(100)],
        patient_links=[*links, (2000, "medication", 1)],
    )
    screened_rows = models.unexpected_prescriptions(spark, data_dir).collect()
    flagged_rows = [row for row in screened_rows if row.verdict == "unexpected"]
    assert {row[:2] for row in flagged_rows} == injected_errors
    assert all(
        row.usual_condition == f"condition {row.medication_id}" for row in flagged_rows
    )
    assert {row.verdict for row in screened_rows if row.medication_id == 99} == {
        "unclear"
    }
    assert [
        row.patient_id for row in screened_rows if row.verdict == "undiagnosed"
    ] == [2000]
