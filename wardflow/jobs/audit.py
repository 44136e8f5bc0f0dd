"""Jobs that update the medication table directly and audit the changes."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import WithdrawalError
from wardflow.functions.dates import timestamp_or_now
from wardflow.plans import audit
from wardflow.procedures.database import open_database_with_inputs
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.procedures.formulary import MedicationEditor
from wardflow.procedures.stockroom import downcast_dosages
from wardflow.schemas import MEDICATION_CHANGES, MEDICATION_UPDATES, MEDICATIONS
from wardflow.sources.parquet import read_table, read_tables
from wardflow.workspace import save_snapshot


def update_where(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = "dosage >= 25",
    column: str = "dosage",
    value: str = "dosage - 1",
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Update a column of the matching medications; `condition` and `value` are SQL expressions."""
    editor = _open_formulary(spark, data_dir, database, location)
    editor.update_where(condition, {column: value})
    return downcast_dosages(editor.stock(), "dosage")


def merge_medication_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert the update log into the stored medication table."""
    medications_df, updates_df = _read_inputs(spark, data_dir)
    editor = _open_formulary(spark, data_dir, database, location)
    editor.merge(updates_df)
    update_counts_df = updates_df.groupBy("medication_id").agg(
        F.count_distinct("update_id").alias("n_updates")
    )
    existing_ids_df = medications_df.select(
        "medication_id", F.lit(False).alias("is_new")
    )
    return (
        downcast_dosages(editor.stock(), "dosage")
        .join(update_counts_df, "medication_id", "left")
        .join(existing_ids_df, "medication_id", "left")
        .fillna({"n_updates": 0, "is_new": True})
    )


def audit_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge the updates and log each net dosage change between the before and after snapshots.

    Audit rows are timestamped with `at`, which defaults to the current time.
    """
    editor = _open_formulary(spark, data_dir, database, location)
    editor.merge_and_compare(read_table(spark, data_dir, MEDICATION_UPDATES), at)
    return downcast_dosages(editor.net_changes(), "dosage_before", "dosage_after")


def audit_update_log(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply pending updates in order and log every dosage change."""
    editor = _open_formulary(spark, data_dir, database, location)
    editor.merge(read_table(spark, data_dir, MEDICATION_UPDATES))
    return downcast_dosages(editor.update_log(), "dosage_before", "dosage_after")


def audit_every_update(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = "dosage >= 25",
    dosage: str = "dosage - 1",
    medication_id: int = 20,
    amount: int = 1,
    at: datetime | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge the updates, run a bulk update and a withdrawal, and return the resulting audit log.

    A rejected withdrawal is a no-op. Audit rows for the bulk update and the withdrawal are
    timestamped with `at`, which defaults to the current time.
    """
    editor = _open_formulary(spark, data_dir, database, location)
    editor.merge(read_table(spark, data_dir, MEDICATION_UPDATES))
    editor.update_where(condition, {"dosage": dosage}, at)
    with suppress(WithdrawalError):
        WithdrawalProcessor(editor.database).take(medication_id, amount, at)
    audit_table = editor.database.qualified(MEDICATION_CHANGES.name)
    return spark.sql(f"SELECT {', '.join(audit.CHANGE_COLUMNS)} FROM {audit_table}")


def audit_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the medication changes that the audit rule does not capture."""
    return audit.find_unaudited_updates(*_read_inputs(spark, data_dir))


def medication_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the SCD Type 2 history of each medication's name and dosage, with validity intervals."""
    return save_snapshot(
        audit.build_version_history(*_read_inputs(spark, data_dir)),
        "medication_history",
        location,
    )


def medications_as_of(
    spark: SparkSession, data_dir: str, *, at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Rebuild the medication table as of `at` by replaying the updates made up to that time."""
    medications_df, updates_df = _read_inputs(spark, data_dir)
    return audit.apply_updates(
        medications_df, updates_df.filter(F.col("changed_at") <= timestamp_or_now(at))
    )


def _open_formulary(
    spark: SparkSession, data_dir: str, database: str | None, location: str | None
) -> MedicationEditor:
    return MedicationEditor(
        open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, MEDICATIONS, MEDICATION_UPDATES)
