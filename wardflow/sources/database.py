"""A clinic database: the initially loaded tables, plus two ledgers that record all later changes."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import RejectedRowsError
from wardflow.functions.text import quote_identifier, quote_literal
from wardflow.operators.integrity import require_valid_keys, with_constraint_violations
from wardflow.schemas import MEDICATIONS, PATIENTS, Constraints, Table
from wardflow.sources import files, layout
from wardflow.sources.catalog import Buckets, Namespace
from wardflow.sources.ledger import Ledger
from wardflow.workspace import materialize_measured, release, get_shared_root

# Bucket even a small stock table, so that query plans are the same at every size.
MIN_STOCK_BUCKETS = 4

_INSERTABLE_BY_NAME = {table.name: table for table in layout.INSERTABLE_TABLES}
_ALL_SECTIONS = [
    section for sections in layout.SECTIONS.values() for section in sections
]


class Database(Namespace):
    """A namespace for the clinic's tables that enforces their key constraints on every insert.

    A table is plain Parquet until it is first modified. From then on its name refers to a view over
    that Parquet table and a ledger; `sources.layout` describes both ledgers.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        super().__init__(spark, name)
        self._ledgers: dict[str, Ledger] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, name: str | None = None, location: str | None = None
    ) -> "Database":
        """Open a database, creating it if needed. With no name or location, create a new one.

        Its folder is `location`, or is derived from its name. All tables and changes in that folder
        are recovered, even if they were never registered in this catalog.
        """
        if name is None and location is not None:
            digest = hashlib.sha256(
                files.qualify_path(spark, location).encode()
            ).hexdigest()
            name = f"clinic_{digest[:32]}"
        name = name or f"clinic_{uuid.uuid4().hex}"
        folder = files.qualify_path(
            spark, location or f"{get_shared_root(spark)}/wardflow/{name}.db"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(folder)}"
        )
        database = cls(spark, name)
        database.recover_tables()
        for ledger_name in layout.SECTIONS:
            if database._has_begun(ledger_name):
                database._ledger(ledger_name)
        return database

    def stock_ledger(self) -> Ledger:
        """Return the ledger for `medications` and `medication_changes`, with all runs published."""
        return self._ledger(layout.STOCK_LEDGER)

    def record_ledger(self) -> Ledger:
        """Return the ledger for all other tables, with all runs published."""
        return self._ledger(layout.RECORD_LEDGER)

    def ledger_of(self, table: Table) -> Ledger:
        return (
            self.stock_ledger()
            if table.name == MEDICATIONS.name
            else self.record_ledger()
        )

    def is_in_use(self) -> bool:
        """Return whether a procedure or insert has initialized a ledger since the initial load."""
        return any(map(self._has_begun, layout.SECTIONS))

    def insert_rows(
        self, name: str, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append `rows`, mapping their values by position to `columns` (default: `rows.columns`).

        The column list may be partial and in any order or case; omitted columns are set to null.
        An unknown or repeated name raises `ValueError`. For clinic tables, a null in a required
        column or a duplicate key (against stored rows or within `rows`) raises `RejectedRowsError`,
        and nothing is written.
        """
        table = _INSERTABLE_BY_NAME.get(name.lower())
        schema = table.schema if table else self.read(name).schema
        insert_columns = [column.lower() for column in columns or rows.columns]
        column_types = {field.name.lower(): field.dataType for field in schema}
        if unknown_columns := [
            column for column in insert_columns if column not in column_types
        ]:
            raise ValueError(f"{name} has no column {', '.join(unknown_columns)}.")
        if len(set(insert_columns)) != len(insert_columns) or len(
            insert_columns
        ) != len(rows.columns):
            raise ValueError(
                "The column list must name one distinct column for each value."
            )
        projection = [
            (F.col(column) if column in insert_columns else F.lit(None))
            .cast(data_type)
            .alias(column)
            for column, data_type in column_types.items()
        ]
        rows = rows.toDF(*insert_columns).select(projection)
        if table:
            self.insert({without_foreign_keys(table): rows})
        else:
            self.own_table(name)
            rows.write.insertInto(self.qualified(name))

    def insert(
        self,
        table_dfs: Mapping[Table, DataFrame],
        *,
        adding: Mapping[str, DataFrame] | None = None,
        replacing: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append rows to tables of one ledger, or raise `RejectedRowsError` on a violation.

        The insert is atomic. The same ledger run also appends to the sections in `adding` and
        overwrites those in `replacing`.
        """
        ledger = self.ledger_of(next(iter(table_dfs)))
        validated_dfs = {}
        ledger.show(*map(layout.section_of, table_dfs))
        for table, rows in table_dfs.items():
            validated_dfs[layout.section_of(table)], rejected_df = self.check(
                table, rows
            )
            if rejected_df is not None:
                violation = rejected_df.first()
                raise RejectedRowsError(
                    f"{table.name} refuses {violation[0]}: {violation.reason}.",
                    rejected_df,
                )
        ledger.post(validated_dfs | dict(adding or {}), replacing)
        release(*validated_dfs.values())

    def check(
        self, table: Table, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Validate `rows` against the table's constraints.

        Return `rows` with the `reason` and `cause_id` of any violation, and the invalid rows (None
        if there are none).
        """
        parent_dfs = {
            fk.parent: self.read(fk.parent) for fk in table.rules.foreign_keys
        }
        checked_df = with_constraint_violations(
            rows, self.read(table.name), table.rules, parent_dfs
        )
        if table.rules == Constraints():
            return checked_df, None
        checked_df, metrics = materialize_measured(checked_df, faults=F.count("reason"))
        return checked_df, (
            checked_df.dropna(subset="reason") if metrics["faults"] else None
        )

    def store_table(
        self, name: str, rows: DataFrame, buckets: Buckets | None = None
    ) -> DataFrame:
        """Save a snapshot of `rows` as table `name`.

        The stock table cannot be overwritten once it is backed by a ledger, as that would bypass
        its audit log. Use `Formulary.merge` or `update_where` instead.
        """
        if name.lower() not in self.view_names():
            return super().store_table(name, rows, buckets)
        table = _INSERTABLE_BY_NAME.get(name.lower())
        if table in (None, MEDICATIONS):
            raise ValueError(f"{name} is a view, and cannot be replaced by a snapshot.")
        require_valid_keys(rows, table)
        self.record_ledger().post(replace={table.name: rows.select(table.columns)})
        return self.read(name)

    def table_names(self) -> list[str]:
        """List the database's tables, both plain Parquet and ledger-backed."""
        internal_tables = {
            *layout.SECTIONS,
            *(section.opening for section in _ALL_SECTIONS),
        }
        ledger_views = self.view_names() & {section.view for section in _ALL_SECTIONS}
        return sorted(set(super().table_names()) - internal_tables | ledger_views)

    def _has_begun(self, ledger_name: str) -> bool:
        return bool(files.list_names(self.spark, f"{self.location}/{ledger_name}"))

    def _ledger(self, name: str) -> Ledger:
        if name in self._ledgers:
            self._ledgers[name].recover()
            return self._ledgers[name]
        n_buckets = 1
        if not self._has_begun(name):
            is_stock = name == layout.STOCK_LEDGER
            n_buckets = (
                self._bucket_the_stock() if is_stock else self._patient_buckets()
            )
        self._ledgers[name] = Ledger(self, name, layout.SECTIONS[name], n_buckets)
        return self._ledgers[name]

    def _patient_buckets(self) -> int:
        buckets = self.has(PATIENTS.name) and self.buckets_of(PATIENTS.name)
        return buckets.count if buckets else 1

    def _bucket_the_stock(self) -> int:
        """Return the initial stock table's bucket count, rewriting it first if it is unbucketed."""
        name = MEDICATIONS.name
        key = MEDICATIONS.rules.primary_key
        if not self.has(name):
            return MIN_STOCK_BUCKETS
        folder = self.folder_of(name)
        if (buckets := Buckets.of_folder(folder)) is None:
            size_bytes = files.size_in_bytes(self.spark, folder)
            buckets = Buckets.for_size(key, size_bytes, MIN_STOCK_BUCKETS)
            self.store_anew(name, self.read(name), buckets)
        return buckets.count


def without_foreign_keys(table: Table) -> Table:
    return replace(table, rules=replace(table.rules, foreign_keys=()))
