"""Jobs that ingest staged intake rows into the patient table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.changes import latest_per_key
from wardflow.plans import reports
from wardflow.procedures import database as setup
from wardflow.procedures.refresh import MaterializedPatientInfo
from wardflow.procedures.register import PatientLoader
from wardflow.schemas import DEPARTMENTS, PATIENT_INTAKE, PATIENTS, ROOMS, VISITS
from wardflow.sources.database import Database
from wardflow.sources.parquet import read_table, read_tables


def load_patients(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Load each insert batch atomically, without foreign key checks, and return all patients."""
    loader = PatientLoader(
        setup.open_database_with_inputs(spark, data_dir, [PATIENTS], location=location)
    )
    loader.load_batches(
        read_table(spark, data_dir, PATIENT_INTAKE), check_foreign_keys=False
    )
    return loader.patients()


def admit_patients(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Load insert batches into the database's patient table and return its patient view."""
    patients_df, intake_df = read_tables(spark, data_dir, PATIENTS, PATIENT_INTAKE)
    db = setup.open_database_with_inputs(
        spark, data_dir, (PATIENTS, ROOMS, DEPARTMENTS, VISITS), database
    )
    if not db.has(setup.PATIENT_VIEW):
        setup.create_patient_view(db)
    PatientLoader(db).load_batches(intake_df, check_foreign_keys=False)
    existing_ids_df = patients_df.select("patient_id", F.lit(False).alias("is_new"))
    view_df = spark.sql(f"SELECT * FROM {db.qualified(setup.PATIENT_VIEW)}")
    return view_df.join(existing_ids_df, "patient_id", "left").fillna({"is_new": True})


def validated_append(
    spark: SparkSession,
    data_dir: str,
    *,
    check_foreign_keys: bool = True,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load insert batches with all constraints enforced; report any rejection reason per batch."""
    loader, intake_df, rooms_df = _open_register(spark, data_dir, database, location)
    loader.load_batches(
        intake_df, {ROOMS.name: rooms_df}, PATIENTS.rules, check_foreign_keys
    )
    return loader.batch_verdicts(check_foreign_keys)


def intake_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load staged rows individually, quarantine invalid ones and return each row's outcome."""
    loader, intake_df, rooms_df = _open_register(spark, data_dir, database, location)
    loader.load_rows(intake_df, rooms_df)
    return loader.row_verdicts()


def upsert_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert the latest valid staged row for each patient."""
    loader, intake_df, rooms_df = _open_register(spark, data_dir, database, location)
    return loader.upsert(intake_df, rooms_df)


def refresh_patient_info(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Merge staged patient changes into the materialized patient view and return what changed."""
    patients_df, intake_df = read_tables(spark, data_dir, PATIENTS, PATIENT_INTAKE)
    lookup_dfs = read_tables(spark, data_dir, ROOMS, DEPARTMENTS, VISITS)
    materialized_view = MaterializedPatientInfo(
        Database.create(spark, location=location),
        reports.patient_info(patients_df, *lookup_dfs),
        setup.choose_buckets(spark, data_dir, PATIENTS),
    )
    complete_df = intake_df.dropna(subset=PATIENTS.rules.required)
    changes_df = latest_per_key(complete_df, "patient_id", "intake_id").select(
        PATIENTS.columns
    )
    return materialized_view.refresh(changes_df, *lookup_dfs)


def _open_register(
    spark: SparkSession, data_dir: str, database: str | None, location: str | None
) -> tuple[PatientLoader, DataFrame, DataFrame]:
    """Return the database's patient loader, the staged intake rows and the database's rooms."""
    db = setup.open_database_with_inputs(
        spark, data_dir, (PATIENTS, ROOMS), database, location
    )
    return (
        PatientLoader(db),
        read_table(spark, data_dir, PATIENT_INTAKE),
        db.read(ROOMS.name),
    )
