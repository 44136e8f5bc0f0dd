"""Deterministic 2024 variants of jobs that otherwise depend on the current time or randomness."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs import audit, database, streams, upkeep, visits
from wardflow.schemas import PATIENTS, VISITS
from wardflow.sources.parquet import read_table

NEW_YEAR = date(2024, 1, 1)
MIDYEAR = date(2024, 7, 1)
YEAR_END = datetime(2025, 1, 1)


def trial_bookings_2024(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Generate as many random January bookings as there are recorded visits, over all patients."""
    n_visits, n_patients = (
        read_table(spark, data_dir, table).count() for table in (VISITS, PATIENTS)
    )
    return database.generate_visits(
        spark,
        data_dir,
        count=n_visits,
        start=NEW_YEAR,
        n_patients=n_patients,
        seed=seed,
    )


def midyear_bookings_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookings for the 30 days starting July 1."""
    return visits.upcoming_visits(spark, data_dir, today=MIDYEAR)


def midyear_archive_2024(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Archive the patients with no activity on or after July 1."""
    return upkeep.archive_inactive_patients(
        spark, data_dir, cutoff=MIDYEAR, location=location
    )


def midyear_restore_2024(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Restore the patients awaiting admission, after archiving with a July 1 cutoff."""
    return upkeep.restore_archived_patients(
        spark, data_dir, first_cutoff=MIDYEAR, location=location
    )


def midyear_visits_2024(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Record the bookings from the first half of the year as visits."""
    return upkeep.record_due_bookings(
        spark, data_dir, today=MIDYEAR, location=location, database=database
    )


def year_end_stocktaking_2024(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge the year's updates, run a year-end bulk update and withdrawal, and return the log."""
    return audit.audit_every_update(
        spark, data_dir, at=YEAR_END, location=location, database=database
    )


def whole_pharmacy_stream_2024(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply the year's update and request streams to the stock, then flush the reorder buffer."""
    db_options = {"location": location, "database": database}
    return streams.stream_operate_pharmacy(
        spark, data_dir, input_ended=True, delivery_bytes=delivery_bytes, **db_options
    )


def year_end_audit_2024(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Log each medication's net dosage change with a year-end timestamp."""
    return audit.audit_changes(spark, data_dir, at=YEAR_END, location=location)
