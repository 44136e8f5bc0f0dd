"""The patient view, link table and report snapshots, and reports based on `patient_links`."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import links, reports, snapshots
from wardflow.procedures import database as setup
from wardflow.schemas import (
    BASE_TABLES,
    DEPARTMENTS,
    DIAGNOSES,
    MEDICATIONS,
    NURSES,
    PATIENT_LINKS,
    PATIENTS,
    ROOMS,
    VISITS,
)
from wardflow.sources.parquet import read_table, read_tables
from wardflow.workspace import save_snapshot


def patient_info(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Create and return the main view: each patient with their room, department and visit."""
    tables = (PATIENTS, ROOMS, DEPARTMENTS, VISITS)
    return setup.create_patient_view(
        setup.open_database_with_inputs(spark, data_dir, tables, database)
    )


def patient_diagnosis_links(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the link table that joins patients to diagnoses on `patient_id = diagnoses_id`."""
    return _store_snapshot(spark, data_dir, location, snapshots.DIAGNOSIS_LINKS)


def patient_medication_links(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the link table that joins patients to medications on `patient_id = medication_id`."""
    return _store_snapshot(spark, data_dir, location, snapshots.MEDICATION_LINKS)


def patient_visit_links(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the link table that joins patients to visits on `patient_id = visit_id`."""
    return _store_snapshot(spark, data_dir, location, snapshots.VISIT_LINKS)


def patient_visit_report(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the report of linked patients with their visit date and duration."""
    return _store_snapshot(spark, data_dir, location, snapshots.VISIT_REPORT)


def patient_medication_report(
    spark: SparkSession, data_dir: str, *, dosage: int = 1, location: str | None = None
) -> DataFrame:
    """Save the report of patients whose linked medication has the given dosage."""
    return _store_snapshot(
        spark, data_dir, location, snapshots.MEDICATION_REPORT, dosage=dosage
    )


def patient_diagnosis_report(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the report of every patient with their linked diagnosis, if any."""
    return _store_snapshot(spark, data_dir, location, snapshots.DIAGNOSIS_REPORT)


def room_nurse_report(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the report that joins each department to the room and nurse with the same id."""
    return _store_snapshot(spark, data_dir, location, snapshots.ROOM_NURSE_REPORT)


def linked_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visit link of a known patient, including links with no matching visit."""
    patient_links, *entity_dfs = read_tables(
        spark, data_dir, PATIENT_LINKS, PATIENTS, VISITS
    )
    return reports.visit_report(
        links.filter_by_kind(patient_links, links.VISIT), *entity_dfs
    )


def linked_medication_report(
    spark: SparkSession, data_dir: str, *, dosage: int = 1
) -> DataFrame:
    """Report each link from a known patient to a medication with the given dosage."""
    patient_links, *entity_dfs = read_tables(
        spark, data_dir, PATIENT_LINKS, PATIENTS, MEDICATIONS
    )
    return reports.medication_report(
        links.filter_by_kind(patient_links, links.MEDICATION), *entity_dfs, dosage
    )


def linked_diagnosis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row per patient and diagnosis link, or a single row for a patient with none."""
    patient_links, *entity_dfs = read_tables(
        spark, data_dir, PATIENT_LINKS, PATIENTS, DIAGNOSES
    )
    return reports.diagnosis_report(
        links.filter_by_kind(patient_links, links.DIAGNOSIS), *entity_dfs
    )


def room_nurse_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each room to all nurses in its department."""
    return reports.room_nurse_roster(
        *read_tables(spark, data_dir, DEPARTMENTS, ROOMS, NURSES)
    )


def _store_snapshot(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    table: snapshots.DerivedTable,
    **options,
) -> DataFrame:
    base_tables = {base.name: base for base in BASE_TABLES}
    link_tables = {link.name: link for link in snapshots.LINK_TABLES}

    def resolve_table(name: str) -> DataFrame:
        if name in link_tables:
            return link_tables[name].derive(resolve_table)
        return read_table(spark, data_dir, base_tables[name])

    return save_snapshot(table.derive(resolve_table, **options), table.name, location)
