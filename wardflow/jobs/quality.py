"""Data quality checks for constraints that Parquet does not enforce. Each returns its findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_date_lenient
from wardflow.operators import integrity
from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import links, quality
from wardflow.schemas import (
    DIAGNOSES,
    INPUT_TABLES,
    MEDICATION_UPDATES,
    MEDICATIONS,
    PATIENT_INTAKE,
    PATIENT_LINKS,
    PATIENTS,
    TEXT_DATE_COLUMNS,
    VISITS,
    UniquePrefix,
    get_input_table,
)
from wardflow.sources.parquet import read_table, read_tables

PROFILED_LENGTHS = (1, 2, 4, 8, 16, 32)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column, for both stored and staged rows."""
    tables = [table for table in INPUT_TABLES if table.rules.required]
    return union_by_name(
        with_constant_columns(
            integrity.count_nulls(df, table.rules.required), table_name=table.name
        )
        for table, df in zip(tables, read_tables(spark, data_dir, *tables))
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient ids that would violate the primary key if all staged rows were loaded."""
    patients, intake = read_tables(spark, data_dir, PATIENTS, PATIENT_INTAKE)
    combined = union_by_name(
        [
            with_constant_columns(patients, stored=True),
            with_constant_columns(intake, stored=False),
        ]
    )
    return integrity.find_duplicate_keys(
        combined, "patient_id", F.bool_or("stored").alias("is_stored")
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row, and count the orphaned rows for each."""
    violations = []
    for child_table in INPUT_TABLES:
        for foreign_key in child_table.rules.foreign_keys:
            child_df, parent_df = read_tables(
                spark, data_dir, child_table, get_input_table(foreign_key.parent)
            )
            orphans = integrity.find_missing_parents(child_df, parent_df, foreign_key)
            violations.append(
                with_constant_columns(
                    orphans,
                    child_table=child_table.name,
                    child_column=foreign_key.column,
                )
            )
    return union_by_name(violations)


def check_unique_prefix(
    spark: SparkSession, data_dir: str, *, length: int = 1
) -> DataFrame:
    """Find medication names that violate a unique constraint on their first `length` characters."""
    constraint = UniquePrefix("medication_name", length)
    return integrity.colliding_prefixes(
        read_table(spark, data_dir, MEDICATIONS), constraint
    )


def prefix_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the medications that a unique name-prefix constraint would reject, by prefix length."""
    medications = read_table(spark, data_dir, MEDICATIONS)
    return quality.profile_prefix_collisions(
        medications, "medication_name", PROFILED_LENGTHS
    )


def check_new_medications(
    spark: SparkSession, data_dir: str, *, length: int = 4
) -> DataFrame:
    """Validate new medications, in insert order, against a unique name-prefix constraint."""
    input_dfs = read_tables(spark, data_dir, MEDICATIONS, MEDICATION_UPDATES)
    return quality.new_medication_verdicts(*input_dfs, length)


def check_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose date string cannot be parsed as a valid date."""
    violations = []
    for table, column in TEXT_DATE_COLUMNS:
        df = read_table(spark, data_dir, table)
        invalid_dates = quality.find_invalid_dates(df, table.rules.primary_key, column)
        violations.append(with_constant_columns(invalid_dates, table_name=table.name))
    return union_by_name(violations)


def repair_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected date for each invalid date string that can be parsed unambiguously."""
    invalid_dates = check_text_dates(spark, data_dir).drop("problem")
    return invalid_dates.withColumn(
        "repaired_date", parse_date_lenient(F.col("date_text"))
    ).dropna()


def check_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and orphaned rows in the link table, which has no key constraints."""
    patient_links, patients = read_tables(spark, data_dir, PATIENT_LINKS, PATIENTS)
    tables_by_kind = {
        links.VISIT: VISITS,
        links.DIAGNOSIS: DIAGNOSES,
        links.MEDICATION: MEDICATIONS,
    }
    targets_by_kind = {
        kind: read_table(spark, data_dir, table)
        for kind, table in tables_by_kind.items()
    }
    return quality.find_invalid_links(patient_links, patients, targets_by_kind)
