"""Set up the clinic database in the Spark catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.counting import create_count_function
from wardflow.operators.integrity import require_valid_keys
from wardflow.plans import reports, snapshots
from wardflow.schemas import (
    BASE_TABLES,
    MEDICATION_CHANGES,
    MEDICATIONS,
    NEW_VISITS,
    PATIENTS,
    VISITS,
    Table,
)
from wardflow.session import run_concurrently
from wardflow.sources import files
from wardflow.sources.catalog import Buckets
from wardflow.sources.database import MIN_STOCK_BUCKETS, Database
from wardflow.sources.parquet import read_table, table_path

PATIENT_VIEW = "patient_info"
COUNT_FUNCTION = "count_visits"


def build(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    location: str | None = None,
    n_buckets: int | None = None,
) -> Database:
    """Create and select the database, load its tables, then create snapshots, view and function.

    A null in a required column or a duplicate primary key raises `IntegrityError` before anything
    is loaded; foreign keys are not checked. Each table is replaced atomically, so rerunning this,
    even after an interruption, neither loses nor duplicates rows.

    Once procedures have modified the database, its tables are newer than the input. Existing tables
    are then preserved, and only missing ones are loaded before the snapshots are rebuilt.

    Each table is bucketed by primary key. The bucket count depends on table size and is always a
    power of two, so that joins on keys avoid a shuffle. Bucketing never affects results.
    """
    inputs = {
        table: read_table(spark, data_dir, table)
        for table in (*BASE_TABLES, NEW_VISITS)
    }
    run_concurrently(
        spark, [partial(require_valid_keys, inputs[table], table) for table in inputs]
    )

    database = Database.create(spark, name, location)
    database.use()
    if database.is_in_use():
        inputs = {
            table: df for table, df in inputs.items() if not database.has(table.name)
        }
    buckets = {
        table: choose_buckets(spark, data_dir, table, n_buckets)
        for table in BASE_TABLES
    }

    database.create_table(MEDICATION_CHANGES.name, MEDICATION_CHANGES.schema)
    _store_tables(
        database, [(table.name, df, buckets.get(table)) for table, df in inputs.items()]
    )
    for stage, bucket_spec in (
        (snapshots.LINK_TABLES, buckets[PATIENTS]),
        (snapshots.REPORTS, None),
    ):
        _store_tables(
            database,
            [(table.name, table.derive(database.read), bucket_spec) for table in stage],
        )
    create_patient_view(database)
    define_count_function(database)
    return database


def open_database_with_inputs(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    name: str | None = None,
    location: str | None = None,
) -> Database:
    """Open a database and attach the input files for any of `tables` that are missing from it."""
    database = Database.create(spark, name, location)
    for table in tables:
        database.attach_table(table.name, table.schema, table_path(data_dir, table))
    return database


def create_patient_view(database: Database) -> DataFrame:
    """Create the `patient_info` view, which reflects later changes to its four source tables."""
    return _create_view(database, PATIENT_VIEW, reports.PATIENT_INFO_QUERY)


def create_occupancy_view(database: Database) -> DataFrame:
    """Create the `room_occupancy` view, which counts the patients in each room."""
    return _create_view(database, "room_occupancy", reports.ROOM_OCCUPANCY_QUERY)


def define_count_function(database: Database) -> str:
    """Define `count_visits(minutes)`, which counts visits at least that long, and return its name."""
    function_name = database.qualified(COUNT_FUNCTION)
    table_name = database.qualified(VISITS.name)
    create_count_function(database.spark, function_name, table_name, "visit_duration")
    return function_name


def choose_buckets(
    spark: SparkSession, data_dir: str, table: Table, count: int | None = None
) -> Buckets | None:
    """Return a table's primary key bucket spec, using `count` if given or else the input size."""
    key = table.rules.primary_key
    if count is not None:
        return Buckets(key, count) if count > 1 else None
    size_bytes = files.size_in_bytes(spark, table_path(data_dir, table))
    return Buckets.for_size(
        key, size_bytes, MIN_STOCK_BUCKETS if table is MEDICATIONS else 1
    )


def _store_tables(
    database: Database, tables: list[tuple[str, DataFrame, Buckets | None]]
) -> None:
    run_concurrently(
        database.spark, [partial(database.store_table, *table) for table in tables]
    )


def _create_view(database: Database, name: str, template: str) -> DataFrame:
    qualified_names = {
        table.name: database.qualified(table.name) for table in BASE_TABLES
    }
    return database.create_view(name, template.format(**qualified_names))
