"""Prediction and clustering jobs. Models with a cutoff train on earlier data and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.models import demand, durations, matching, prescriptions, returns, usage
from wardflow.plans import reports
from wardflow.schemas import (
    DEPARTMENTS,
    DIAGNOSES,
    DOSAGE_REQUESTS,
    MEDICATIONS,
    NEW_VISITS,
    PATIENT_LINKS,
    PATIENTS,
    ROOMS,
)
from wardflow.sources.parquet import read_table, read_tables

LAST_QUARTER = date(2024, 10, 1)


def visit_duration_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Train on bookings before `cutoff` and predict later visit durations for scheduling."""
    locations = reports.patient_locations(
        *read_tables(spark, data_dir, PATIENTS, ROOMS, DEPARTMENTS)
    )
    return durations.predict_durations(
        read_table(spark, data_dir, NEW_VISITS), locations, cutoff
    )


def medication_demand_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 12, 2)
) -> DataFrame:
    """Forecast each medication's demand for four weeks from its request history."""
    requests, medications = read_tables(spark, data_dir, DOSAGE_REQUESTS, MEDICATIONS)
    return demand.forecast_demand(requests, medications, cutoff)


def return_visit_risk(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict each patient's probability of a visit in the next 30 days from booking history."""
    return returns.predict_return_risk(
        *read_tables(spark, data_dir, NEW_VISITS, PATIENTS), cutoff
    )


def patient_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster patients by their usage of visits, diagnoses and medications."""
    return usage.segment_patients_by_usage(
        *read_tables(spark, data_dir, PATIENTS, PATIENT_LINKS), segments
    )


def fuzzy_patient_matching(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Score candidate duplicate patients, tolerating typos, name changes and reformatted dates."""
    return matching.match_patients(read_table(spark, data_dir, PATIENTS), threshold)


def unexpected_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn diagnosis-medication associations and flag the links that match none of them."""
    tables = (PATIENT_LINKS, PATIENTS, DIAGNOSES, MEDICATIONS)
    return prescriptions.screen_prescriptions(*read_tables(spark, data_dir, *tables))
