"""Managing tables and views in the Spark catalog, so that they can be queried from SQL."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.text import quote_identifier, quote_literal
from wardflow.operators.sets import union_by_name
from wardflow.session import SKEW_JOIN_SETTINGS, temporary_defaults
from wardflow.sources import editions, files

BUCKET_BYTES = 128 * 2**20

_MAX_BUCKETS = 2**16
_DRAFT = "_draft_"


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec on `column`. Tables with the same bucket `count` join without a shuffle."""

    column: str
    count: int
    are_sorted: bool = field(default=True, compare=False)

    @classmethod
    def for_size(
        cls, column: str, size_bytes: int, min_buckets: int = 1
    ) -> "Buckets | None":
        """Choose a power-of-two bucket count for a table's size. Return None if one is enough."""
        count = max(
            min(1 << (size_bytes // BUCKET_BYTES).bit_length(), _MAX_BUCKETS),
            min_buckets,
        )
        return cls(column, count) if count > 1 else None

    @classmethod
    def of_folder(cls, folder: str) -> "Buckets | None":
        """Parse the bucketing spec from the folder name, since Parquet files do not record it."""
        match = re.search(r"-in-(\d+)-buckets-of-(\w+)$", folder)
        return cls(match[2], int(match[1])) if match else None

    def suffix(self) -> str:
        return f"-in-{self.count:d}-buckets-of-{self.column}"

    def clause(self) -> str:
        column = quote_identifier(self.column)
        sort_clause = f"SORTED BY ({column})" if self.are_sorted else ""
        return f"CLUSTERED BY ({column}) {sort_clause} INTO {self.count:d} BUCKETS"

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by bucket id to write one file per bucket. Small inputs use few tasks."""
        bucket_id = F.pmod(F.hash(self.column), F.lit(self.count))
        return rows.repartition(bucket_id).sortWithinPartitions(bucket_id, self.column)


class Namespace:
    """A catalog database that stores each table as a folder of versions under its location."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    @cached_property
    def location(self) -> str:
        metadata_df = self.spark.sql(f"DESCRIBE DATABASE {quote_identifier(self.name)}")
        return dict(metadata_df.collect())["Location"]

    def use(self) -> None:
        """Set this as the current database for resolving unqualified names."""
        self.spark.catalog.setCurrentDatabase(self.name)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified SQL name of a table or view."""
        return f"{quote_identifier(self.name)}.{quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def create_table(
        self, name: str, schema: StructType, *, if_not_exists: bool = True
    ) -> None:
        """Create an empty table. If it exists, keep it, or fail when `if_not_exists` is false."""
        if not (if_not_exists and self.has(name)):
            folder = editions.next_version_path(self.spark, self._home(name))
            files.make_folder(self.spark, folder)
            self.declare(name, schema, folder)

    def attach_table(self, name: str, schema: StructType, path: str) -> None:
        """Register the Parquet files at `path` as table `name`, unless that table already exists.

        The table is copy-on-write: the files are never modified, and are copied only on the first
        change.
        """
        if not self.has(name):
            self.declare(name, schema, files.qualify_path(self.spark, path))

    def recover_tables(self) -> None:
        """Register stored tables that are missing from the catalog, e.g. in a new session."""
        for name in files.list_names(self.spark, self.location):
            folder = not self.has(name) and editions.latest_version_path(
                self.spark, self._home(name)
            )
            if folder:
                schema = self.spark.read.parquet(folder).schema
                self.declare(name, schema, folder, Buckets.of_folder(folder))

    def store_table(
        self, name: str, rows: DataFrame, buckets: Buckets | None = None
    ) -> DataFrame:
        """Save a snapshot of `rows` as table `name`, and return it.

        The rows are written to a new folder before the table is pointed at it, so an interrupted
        job leaves either the old or the new data, and `rows` may be derived from the table being
        replaced. If the schema is unchanged, the existing bucketing is preserved.
        """
        if self.has(name) and self.read(name).dtypes == rows.dtypes:
            self._move(name, self._write_edition(name, rows, self.buckets_of(name)))
        else:
            self.store_anew(name, rows, buckets)
        editions.expire_versions(self.spark, self._home(name))
        return self.read(name)

    def own_table(self, name: str, home: str | None = None) -> None:
        """Copy an attached table into the database, under the folder `home` (default: `name`)."""
        latest_path = editions.latest_version_path(self.spark, self._home(home or name))
        if not latest_path or files.qualify_path(
            self.spark, latest_path
        ) != self.folder_of(name):
            copy_path = self._write_edition(
                home or name, self.read(name), self.buckets_of(name)
            )
            self._move(name, copy_path)

    def store_anew(self, name: str, rows: DataFrame, buckets: Buckets | None) -> None:
        """Create or replace table `name` with the data and schema of `rows` and these `buckets`."""
        folder = self._write_edition(name, rows, buckets)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.declare(name, rows.schema, folder, buckets)

    def rename_table(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any table called `new_name`. No files are moved or deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(new_name)}")
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create and return a view. It is evaluated on every read, so it reflects later changes."""
        self.define_view(name, query)
        return self.read(name)

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or atomically replace the query of an existing one."""
        command = "ALTER" if self.has(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def table_names(self) -> list[str]:
        """List this database's tables, excluding views and staging tables."""
        tables = self._lasting_names("TABLES") - self.view_names()
        return sorted(name for name in tables if not name.startswith(_DRAFT))

    def view_names(self) -> set[str]:
        return self._lasting_names("VIEWS")

    def row_counts(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return `table_name` and exact `table_rows` for `names`, by default for all tables."""

        def count_rows(name: str, rows: DataFrame) -> DataFrame:
            return rows.select(
                F.lit(name).alias("table_name"), F.count("*").alias("table_rows")
            )

        names = self.table_names() if names is None else names
        if not names:
            return count_rows("", self.spark.range(0)).filter(F.lit(False))
        return union_by_name(
            count_rows(name.lower(), self.read(name)) for name in names
        )

    def average_row_count(self) -> DataFrame:
        """Return one row with the mean table row count to 4 decimals, or null if no tables exist."""
        return self.row_counts().agg(
            F.round(F.avg("table_rows"), 4).alias("avg_row_count")
        )

    def folder_of(self, name: str) -> str:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        [(metadata_json,)] = metadata_df.collect()
        return files.qualify_path(self.spark, json.loads(metadata_json)["location"])

    def buckets_of(self, name: str) -> Buckets | None:
        return Buckets.of_folder(self.folder_of(name))

    def declare(
        self,
        name: str,
        schema: StructType,
        path: str,
        buckets: Buckets | None = None,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        """Register the Parquet files at `path` as an external table, so dropping it keeps them."""
        columns_ddl = ", ".join(
            f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns_ddl}) USING parquet {partition_clause} "
            f"{buckets.clause() if buckets else ''} LOCATION {quote_literal(path)}"
        )

    def write_folder(
        self, writer: DataFrameWriter, folder: str, buckets: Buckets | None
    ) -> None:
        """Write Parquet files with `writer` to a folder that must not exist yet."""
        writer = writer.options(**editions.WITH_MARKER)
        with temporary_defaults(self.spark, SKEW_JOIN_SETTINGS):
            if buckets is None:
                writer.parquet(folder)
                return
            # Bucketed writes require a table. Dropping the staging table leaves the files in place.
            staging_table = self.qualified(f"{_DRAFT}{uuid.uuid4().hex}")
            writer = writer.bucketBy(buckets.count, buckets.column)
            if buckets.are_sorted:
                writer = writer.sortBy(buckets.column)
            writer.saveAsTable(staging_table, format="parquet", path=folder)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _write_edition(
        self, name: str, rows: DataFrame, buckets: Buckets | None
    ) -> str:
        folder = editions.next_version_path(self.spark, self._home(name))
        if buckets:
            folder += buckets.suffix()
            rows = rows.repartition(buckets.count, buckets.column)
        self.write_folder(rows.write, folder, buckets)
        files.note_as_own(folder)
        return folder

    def _move(self, name: str, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {quote_literal(folder)}"
        )

    def _home(self, name: str) -> str:
        return f"{self.location}/{name.lower()}"

    def _lasting_names(self, kind: str) -> set[str]:
        listing = self.spark.sql(
            f"SHOW {kind} IN {quote_identifier(self.name)}"
        ).collect()
        return {name for _, name, is_temporary in listing if not is_temporary}
