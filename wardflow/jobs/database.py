"""Jobs that build, inspect and export the database."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.sets import union_by_name
from wardflow.plans import snapshots
from wardflow.plans.visits import LONG_VISIT_MINUTES
from wardflow.procedures import bookings, dump
from wardflow.procedures import database as setup
from wardflow.schemas import (
    BASE_TABLES,
    INPUT_TABLES,
    LOG_TABLES,
    MEDICATION_CHANGES,
    NEW_VISITS,
    PATIENTS,
    ROOMS,
    VISITS,
    get_input_table,
)
from wardflow.session import run_concurrently
from wardflow.sources.database import Database
from wardflow.sources.parquet import read_table
from wardflow.workspace import new_folder_path


def build_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the full database and list each object with its kind and row count."""
    db = setup.build(spark, data_dir, database, location, buckets)
    names_by_kind = {
        "base": [table.name for table in BASE_TABLES],
        "log": [table.name for table in LOG_TABLES],
        "snapshot": [
            table.name for table in (*snapshots.LINK_TABLES, *snapshots.REPORTS)
        ],
        "view": [setup.PATIENT_VIEW],
    }
    return union_by_name(
        db.row_counts(names).select(
            "table_name", F.lit(kind).alias("kind"), "table_rows"
        )
        for kind, names in names_by_kind.items()
    ).toDF("object_name", "object_kind", "n_rows")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base and log tables in the catalog with their exact row counts."""
    db = setup.open_database_with_inputs(spark, data_dir, (*BASE_TABLES, NEW_VISITS))
    db.create_table(MEDICATION_CHANGES.name, MEDICATION_CHANGES.schema)
    setup.create_patient_view(db)
    return db.row_counts()


def avg_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average row count of the base tables, excluding the patient view."""
    db = setup.open_database_with_inputs(spark, data_dir, BASE_TABLES)
    setup.create_patient_view(db)
    return db.average_row_count()


def generate_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    start: date | None = None,
    n_patients: int = 20,
    seed: int | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Append random bookings to a stored copy of the booking log and return the new rows.

    `start` defaults to today. Without a `seed`, each call generates different bookings.
    """
    db = setup.open_database_with_inputs(
        spark, data_dir, [NEW_VISITS], database, location
    )
    return bookings.generate_bookings(db, count, start, n_patients, seed)


def snapshot_and_view(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    minutes: int = LONG_VISIT_MINUTES,
) -> DataFrame:
    """Show which long visits are missing from a snapshot taken before the data for `year` is loaded.

    The same query is saved as both a snapshot table and a view. Only the view reflects the later
    load.
    """
    visits_df = read_table(spark, data_dir, VISITS)
    is_later_load = F.col("visit_date").startswith(str(year)).eqNullSafe(True)
    db = Database.create(spark)
    db.store_table(VISITS.name, visits_df.filter(~is_later_load))

    query = (
        f"SELECT * FROM {db.qualified(VISITS.name)} WHERE visit_duration >= {minutes:d}"
    )
    db.store_table("long_visits_kept", db.create_view("long_visits", query))
    db.insert_rows(VISITS.name, visits_df.filter(is_later_load))

    snapshot_df = db.read("long_visits_kept").select(
        "visit_id", F.lit(True).alias("in_snapshot")
    )
    return db.read("long_visits").join(snapshot_df, "visit_id", "left").fillna(False)


def export_and_restore(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Export the base tables as text, reload them and compare each copy with its source.

    Each run writes to a new numbered folder under `location`.
    """
    location = dump.next_dump_path(spark, location or new_folder_path(spark, "dumps"))
    round_trip_checks = [
        partial(
            dump.dump_and_verify, read_table(spark, data_dir, table), table, location
        )
        for table in BASE_TABLES
    ]
    return union_by_name(run_concurrently(spark, round_trip_checks))


def open_inputs(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Create a database over all input files, make it current and return its table row counts."""
    db = setup.open_database_with_inputs(spark, data_dir, INPUT_TABLES, database)
    db.use()
    return db.row_counts()


def scan_table(
    spark: SparkSession, data_dir: str, *, table: str = PATIENTS.name
) -> DataFrame:
    """Read an input table by name using its declared schema."""
    return read_table(spark, data_dir, get_input_table(table))


def load_table(
    spark: SparkSession, data_dir: str, *, table: str = VISITS.name
) -> DataFrame:
    """Create a table in a new database from its schema, validate the input's keys and load it."""
    table_def = get_input_table(table)
    db = Database.create(spark)
    db.create_table(table_def.name, table_def.schema, if_not_exists=False)
    db.insert_rows(table_def.name, read_table(spark, data_dir, table_def))
    return db.read(table_def.name)


def store_occupancy(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Materialize the current patient count per room as the `room_occupancy_snapshot` table."""
    db = setup.open_database_with_inputs(spark, data_dir, (ROOMS, PATIENTS), database)
    return db.store_table("room_occupancy_snapshot", setup.create_occupancy_view(db))


def occupancy_view(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Create and read the `room_occupancy` view, which gives the current patient count per room."""
    db = setup.open_database_with_inputs(spark, data_dir, (ROOMS, PATIENTS), database)
    return setup.create_occupancy_view(db)
