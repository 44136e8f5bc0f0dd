"""Test helpers for building small inputs, comparing results and injecting write failures."""

import uuid
from collections import Counter
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from wardflow.schemas import INPUT_TABLES
from wardflow.sources import editions
from wardflow.sources.catalog import Namespace

# Per folder: the number of writes until the injected failure, and whether the last one commits.
_planned_failures = {}


def create_session_with_conf(spark, settings):
    """Create a separate session on the same JVM with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_arrow_table(schema, rows):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, table, rows):
    """Create a DataFrame from tuples, given a table definition or a DDL schema string."""
    schema = spark._parse_ddl(table) if isinstance(table, str) else table.schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_parquet_file(folder, table, rows):
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table.schema, rows),
        Path(folder) / f"{uuid.uuid4().hex}.parquet",
    )


def write_inputs(folder, **rows):
    """Append rows to the named input tables and create any other missing tables as empty."""
    for table in INPUT_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        if table.name in rows or not path.exists():
            append_parquet_file(path, table, rows.get(table.name, []))
    return str(folder)


def row_multiset(rows):
    """Return the rows of a DataFrame, Arrow table or list as a Counter, ignoring row order."""
    if isinstance(rows, pa.Table):
        return Counter(zip(*(column.to_pylist() for column in rows)))
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def get_reference_sql(job):
    """Return the job's DuckDB reference query from its sibling `_sql` module, or None."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in INPUT_TABLES:
            arrow_table = pq.read_table(f"{data_dir}/{table.name}.parquet")
            connection.from_arrow(arrow_table).create(table.name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _row_counts(actual) == _row_counts(expected)


def _row_counts(table):
    # Compare dates as epoch days, since Python cannot represent dates beyond the year 9999.
    columns = [
        column.cast("int32") if column.type == pa.date32() else column
        for column in table
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))


def get_physical_plan(rows):
    """Return the physical plan, which is the final executed plan if the DataFrame was collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_selected_cases(request, fixture):
    """Return the parameters of the tests selected in this pytest session that use `fixture`."""
    return [
        item.callspec.params
        for item in request.session.items
        if fixture in item.fixturenames
    ]


def list_finished_runs(folder):
    """Return the directories of all committed runs across the ledgers under `folder`."""
    return {marker.parent for marker in Path(folder).rglob("run=*/*/_SUCCESS")}


def get_local_path(database):
    return Path(database.location.removeprefix("file:"))


def unregister_database(database):
    """Drop the database's tables and views from the catalog to simulate a new session.

    The database itself is kept because dropping it would delete its files.
    """
    views = database.view_names()
    for _, name, is_temporary in database.spark.sql(
        f"SHOW TABLES IN {database.name}"
    ).collect():
        if not is_temporary:
            object_type = "VIEW" if name in views else "TABLE"
            database.spark.sql(f"DROP {object_type} {database.qualified(name)}")


@contextmanager
def stoppable_writes():
    """Patch the writers so `stopped_at_write` can inject failures, in multiple folders at once."""
    original_write_table = Namespace.write_folder
    original_write_snapshot = editions.write_folder

    def fail_if_planned(written_path):
        for folder, plan in list(_planned_failures.items()):
            if f"{folder}/" in written_path:
                plan["writes"] -= 1
                if plan["writes"] == 0:
                    if not plan["finishes"]:
                        Path(written_path.removeprefix("file:"), "_SUCCESS").unlink()
                    raise RuntimeError("stopped for the test")

    def patched_write_table(namespace, writer, folder, buckets):
        original_write_table(namespace, writer, folder, buckets)
        if "/run=" in folder:
            fail_if_planned(folder)

    def patched_write_snapshot(rows, folder, **options):
        result = original_write_snapshot(rows, folder, **options)
        fail_if_planned(folder)
        return result

    with patch.object(Namespace, "write_folder", patched_write_table):
        with patch.object(editions, "write_folder", patched_write_snapshot):
            yield


@contextmanager
def stopped_at_write(folder, number=1, finishes=False):
    """Inject a failure at the `number`-th run or snapshot write under `folder` and expect it.

    The failure is raised after all data files are written. Spark's `_SUCCESS` marker is kept only
    if `finishes` is true. Must be used within `stoppable_writes`.
    """
    _planned_failures[str(folder)] = {"writes": number, "finishes": finishes}
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            yield
    finally:
        del _planned_failures[str(folder)]
