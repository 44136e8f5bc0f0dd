"""Patient and department analytics: aggregates, timelines and rankings."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import care, departments, identity
from wardflow.schemas import (
    DEPARTMENTS,
    DIAGNOSES,
    MEDICATIONS,
    NEW_VISITS,
    NURSES,
    PATIENT_LINKS,
    PATIENTS,
    ROOMS,
    VISITS,
)
from wardflow.sources.parquet import read_table, read_tables


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, diagnoses, medications and bookings into one row per patient."""
    tables = (PATIENTS, PATIENT_LINKS, VISITS, DIAGNOSES, MEDICATIONS, NEW_VISITS)
    return care.summarize_patients(*read_tables(spark, data_dir, *tables))


def diagnosis_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to the patient's latest diagnosis as of the visit date."""
    tables = (PATIENT_LINKS, PATIENTS, VISITS, DIAGNOSES)
    return care.diagnosis_at_visit(*read_tables(spark, data_dir, *tables))


def care_episodes(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's bookings into episodes, splitting on gaps over `max_gap_days`."""
    return care.sessionize_bookings(
        read_table(spark, data_dir, NEW_VISITS), max_gap_days
    )


def medication_pairs(
    spark: SparkSession, data_dir: str, *, min_patients: int = 3
) -> DataFrame:
    """Find medication pairs taken by the same patients, with co-occurrence counts and lift."""
    tables = (PATIENT_LINKS, PATIENTS, MEDICATIONS)
    return care.medication_pairs(*read_tables(spark, data_dir, *tables), min_patients)


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate patient records, following matches transitively."""
    return identity.identity_groups(read_table(spark, data_dir, PATIENTS))


def department_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report room, patient and nurse counts and the patient-to-nurse ratio per department."""
    return departments.census(
        *read_tables(spark, data_dir, DEPARTMENTS, ROOMS, PATIENTS, NURSES)
    )


def department_visit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and distinct patients per department and month, with rollup totals."""
    bookings_df = read_table(spark, data_dir, NEW_VISITS)
    return departments.visit_load(
        bookings_df, _read_patient_departments(spark, data_dir)
    )


def top_diagnoses_by_department(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Rank the top diagnoses in each department by distinct patient count."""
    links_df, diagnoses_df = read_tables(spark, data_dir, PATIENT_LINKS, DIAGNOSES)
    return departments.top_diagnoses(
        links_df, diagnoses_df, _read_patient_departments(spark, data_dir), places
    )


def _read_patient_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    input_dfs = read_tables(spark, data_dir, PATIENTS, ROOMS, DEPARTMENTS)
    return departments.patient_departments(*input_dfs)
