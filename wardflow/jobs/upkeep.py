"""Data maintenance jobs: validated inserts, deduplication, archiving and name standardization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import IntegrityError, RejectedRowsError
from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import spellings
from wardflow.procedures import bookings, constraints, upkeep
from wardflow.procedures import database as setup
from wardflow.schemas import (
    BASE_TABLES,
    DIAGNOSES,
    MEDICATIONS,
    NEW_VISITS,
    NURSES,
    PATIENT_LINKS,
    PATIENTS,
    VISITS,
    Table,
    get_input_table,
)
from wardflow.sources.database import Database
from wardflow.sources.layout import (
    ARCHIVED_TABLES,
    REPLACED_PATIENTS,
    archive_of,
    quarantine_name,
)
from wardflow.sources.parquet import read_table
from wardflow.workspace import materialize, short_lived_intermediates


def enforce_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix_length: int | None = 1,
    check_foreign_keys: bool = True,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Migrate all tables into a database, enforcing constraints, and report quarantined rows."""
    db = Database.create(spark, database, location)
    constraint_options = prefix_length, check_foreign_keys
    inputs = {
        constraints.with_enforced_constraints(table, *constraint_options): read_table(
            spark, data_dir, table
        )
        for table in (*BASE_TABLES, NEW_VISITS)
    }
    constraints.migrate(db, inputs)
    return union_by_name(
        _count_rows_by_id(table, db.read(quarantine_name(table)), "reason", "cause_id")
        for table in inputs
    )


def checked_append(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = NURSES.name,
    prefix_length: int | None = 1,
    check_foreign_keys: bool = True,
    raise_refusal: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Atomically insert one input table into a database and return the stored row count.

    If the insert is rejected, count the invalid rows by reason, or re-raise if `raise_refusal`.
    """
    target_table = constraints.with_enforced_constraints(
        get_input_table(table), prefix_length, check_foreign_keys
    )
    parent_tables = [
        get_input_table(fk.parent) for fk in target_table.rules.foreign_keys
    ]
    db = setup.open_database_with_inputs(spark, data_dir, parent_tables, database)
    row_count = F.count("*").alias("n_rows")
    violation_dfs = []
    try:
        db.insert({target_table: read_table(spark, data_dir, target_table)})
    except RejectedRowsError as exc:
        if raise_refusal:
            raise
        violation_dfs.append(
            exc.refused.groupBy(F.col("reason").alias("outcome")).agg(row_count)
        )
    return union_by_name(
        [
            with_constant_columns(
                db.read(target_table.name).agg(row_count), outcome="stored"
            ),
            *violation_dfs,
        ]
    )


def append_medications(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix_length: int = 1,
    database: str | None = None,
) -> DataFrame:
    """Insert the medications unless doing so would duplicate an id or a name prefix."""
    return checked_append(
        spark,
        data_dir,
        table=MEDICATIONS.name,
        prefix_length=prefix_length,
        database=database,
    )


def merge_duplicate_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Deduplicate patients, reassign links and bookings to the surviving record, and count them."""
    db = setup.open_database_with_inputs(
        spark, data_dir, upkeep.MERGED_TABLES, database, location
    )
    upkeep.merge_duplicates(db)

    patients_df = db.read(PATIENTS.name)
    replaced_df = db.read(REPLACED_PATIENTS)
    ids_by_metric = {
        "n_records": patients_df.select("patient_id").union(
            replaced_df.select("kept_id")
        ),
        "n_links": db.read(PATIENT_LINKS.name).select("patient_id"),
        "n_bookings": db.read(NEW_VISITS.name).select("patient_id"),
    }
    count_exprs = (
        F.count_if(F.col("counted") == metric).alias(metric) for metric in ids_by_metric
    )
    tagged_ids_df = union_by_name(
        with_constant_columns(df, counted=metric)
        for metric, df in ids_by_metric.items()
    )
    return patients_df.join(
        tagged_ids_df.groupBy("patient_id").agg(*count_exprs), "patient_id"
    )


def archive_inactive_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Archive the records of patients inactive since `cutoff` (default: six months ago)."""
    cutoff = (
        cutoff or spark.range(1).select(F.add_months(F.current_date(), -6)).first()[0]
    )
    db = setup.open_database_with_inputs(
        spark, data_dir, ARCHIVED_TABLES, database, location
    )
    upkeep.archive_inactive(db, cutoff)
    return union_by_name(
        _count_rows_by_id(table, db.read(archive_of(table)))
        for table in ARCHIVED_TABLES
    )


def restore_archived_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    returning: str = "patient_intake",
    first_cutoff: date | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Restore the archived patients listed in the `returning` table and count the restored rows.

    If `first_cutoff` is given and the database has no archive yet, archive with that cutoff first.
    """
    db = setup.open_database_with_inputs(
        spark, data_dir, ARCHIVED_TABLES, database, location
    )
    if first_cutoff and not upkeep.has_archive(db):
        upkeep.archive_inactive(db, first_cutoff)
    upkeep.restore_patients(db, read_table(spark, data_dir, get_input_table(returning)))
    return union_by_name(
        _count_rows_by_id(table, df)
        for table, df in upkeep.read_restored_rows(db).items()
    )


def record_due_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Convert bookings dated before `today` (default: the current date) into linked visits.

    Returns all visits created from bookings. To verify that their ids are in use, the job tries
    to insert them again and checks that the database rejects them as duplicates.
    """
    tables = NEW_VISITS, PATIENTS, VISITS, PATIENT_LINKS
    db = setup.open_database_with_inputs(spark, data_dir, tables, database, location)
    bookings.record_due(db, today)
    with short_lived_intermediates(spark):
        recorded_df = materialize(
            bookings.read_recorded_visits(db).select(VISITS.columns)
        )
        if not recorded_df.isEmpty():
            _assert_duplicates_rejected(db, VISITS, recorded_df)
    return bookings.read_recorded_visits(db)


def standardize_diagnoses(
    spark: SparkSession,
    data_dir: str,
    *,
    ratio: float = 5.0,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Suggest a standard condition name for each diagnosis and persist the spelling mapping."""
    diagnoses_df = read_table(spark, data_dir, DIAGNOSES)
    db = Database.create(spark, database, location)
    mapping_df = db.store_table(
        "condition_spellings",
        spellings.standardize_condition_names(diagnoses_df, ratio),
    )
    spellings_df = diagnoses_df.select(
        "diagnoses_id", spellings.condition_spelling().alias("spelling")
    )
    is_corrected = ~F.col("spelling").eqNullSafe(F.col("condition_name"))
    return spellings_df.join(mapping_df, "spelling", "left").select(
        "diagnoses_id", "spelling", "condition_name", is_corrected.alias("is_corrected")
    )


def _assert_duplicates_rejected(
    home: Database, table: Table, existing_df: DataFrame
) -> None:
    try:
        home.insert_rows(table.name, existing_df)
    except RejectedRowsError:
        return
    raise IntegrityError(f"{table.name} has accepted ids that it already held.")


def _count_rows_by_id(table: Table, rows: DataFrame, *details: str) -> DataFrame:
    grouped = rows.groupBy(F.col(table.columns[0]).alias("row_id"), *details)
    return with_constant_columns(
        grouped.agg(F.count("*").alias("n_rows")), table_name=table.name
    )
