"""An append-only, partitioned Spark table exposed through views.

Spark has no multi-table transactions, but it can add several partitions to one table atomically.
Tables that must change together are therefore stored as *sections* of one ledger. Each transaction
is a *run*: one Spark write to a new folder, published by one `ALTER TABLE ... ADD PARTITION`.

    stock_ledger/runs/run=7/replaces=nothing/section=entries/
                                            /section=balances/

A run may also overwrite entire sections. The views exclude such a run until the single-row view
`<ledger>_bounds` is updated to point to it, which switches all of them atomically.

A ledger supports only one writer at a time.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wardflow.errors import ConcurrentWriteError
from wardflow.operators.sets import union_by_name
from wardflow.session import temporary_defaults
from wardflow.sources import files
from wardflow.sources.catalog import Buckets, Namespace
from wardflow.sources.editions import is_committed

_KEY_COLUMN = "key"
_REPLACES_NOTHING = "nothing"
_PARTITION_COLUMNS = {
    "run": IntegerType(),
    "replaces": StringType(),
    "section": StringType(),
}

# With two concurrent writers, Spark sorts a task's rows only once it needs a second output file.
# The large sections have no bucket key, so each of their tasks writes a single file without sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class Section:
    """A logical table within a ledger, and the view that exposes it.

    The view is named `shown_as`, defaulting to the section name. Its `query` selects from `{rows}`,
    which has the section's columns plus `run`. An existing table with the view's name is renamed to
    `opening_<name>`, and its rows are treated as run 0 without being copied.

    Rows are bucketed by the integer column `key`, if set. `stored_as` gives storage names for
    columns whose type conflicts with a column of the same name in another section.
    """

    name: str
    schema: StructType
    key: str | None = None
    shown_as: str | None = None
    query: str = "SELECT * EXCEPT (run) FROM {rows}"
    stored_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def view(self) -> str:
        return self.shown_as or self.name

    @property
    def opening(self) -> str:
        return f"opening_{self.view}"

    def stored_name(self, column: str) -> str:
        return _KEY_COLUMN if column == self.key else self.stored_as.get(column, column)

    def values_from(self, source_columns: Iterable[str]) -> dict[str, str]:
        """Map each column to a SQL cast expression, using null if it is not in `source_columns`."""
        source_exprs = {name: name for name in source_columns}
        return {
            column.name: f"CAST({source_exprs.get(column.name, 'NULL')} AS {column.dataType.simpleString()})"
            for column in self.schema
        }


class _Partition(NamedTuple):
    run: int
    replaces: str
    section: str

    @classmethod
    def parse(cls, path: str) -> "_Partition":
        run, replaces, section = (
            segment.partition("=")[2] for segment in path.split("/")
        )
        return cls(int(run), replaces, section)

    @property
    def path(self) -> str:
        return f"run={self.run}/replaces={self.replaces}/section={self.section}"

    @property
    def clause(self) -> str:
        return f"PARTITION (run={self.run}, replaces='{self.replaces}', section='{self.section}')"


class Ledger:
    """Manages the ledger table `name` in a namespace, and the views of its `sections`."""

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        sections: Iterable[Section],
        n_buckets: int = 1,
    ) -> None:
        """Open the ledger, or create it with `n_buckets` buckets on its sections' keys."""
        self.namespace = namespace
        self.spark = namespace.spark
        self.sections = {section.name: section for section in sections}
        self._table = namespace.qualified(name)
        self._bounds = f"{name}_bounds"
        self._bounds_query = None

        base_path = f"{namespace.location}/{name}"
        default_folder = "runs" + (
            Buckets(_KEY_COLUMN, n_buckets).suffix() if n_buckets > 1 else ""
        )
        self.folder = f"{base_path}/{next(iter(files.list_names(self.spark, base_path)), default_folder)}"
        buckets = Buckets.of_folder(self.folder)
        self.buckets = buckets and Buckets(_KEY_COLUMN, buckets.count, are_sorted=False)
        if not namespace.has(name):
            files.make_folder(self.spark, self.folder)
            partition_columns = list(_PARTITION_COLUMNS)
            namespace.declare(
                name, self._schema(), self.folder, self.buckets, partition_columns
            )
        self.recover()

    def recover(self) -> None:
        """Publish committed runs missing from the catalog. Call this before computing a change.

        Runs can be missing if the catalog is new, or if a job stopped right after its write.
        Spark's `RECOVER PARTITIONS` is not used because it would also register partial writes.
        """
        self._shown: set[str] = set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        self._partitions = [_Partition.parse(path) for (path,) in partition_rows]
        folders = files.list_names(self.spark, self.folder)
        started_runs = {int(folder.removeprefix("run=")) for folder in folders}
        self._next_run = max(started_runs, default=0) + 1
        self._publish(started_runs - set(self.runs()))

    def runs(self, *sections: str) -> list[int]:
        """Return the published runs that wrote to any of `sections` (default: all sections)."""
        selected_sections = sections or self.sections
        return sorted(
            {part.run for part in self._partitions if part.section in selected_sections}
        )

    def read(self, section: str) -> DataFrame:
        """Return a section's rows with their `run`, excluding rows overwritten by a later run."""
        return self.select(section, "SELECT * FROM {rows}")

    def select(self, section: str, query: str) -> DataFrame:
        """Run `query`, where the `{rows}` placeholder refers to the rows returned by `read`."""
        self.show(section)
        return self.spark.sql(query.format(rows=self._rows(self.sections[section])))

    def read_stream(self, name: str) -> DataFrame:
        """Return a file stream of the rows written to a section by the runs published so far."""
        section = self.sections[name]
        stored_fields = [
            StructField(section.stored_name(f.name), f.dataType) for f in section.schema
        ]
        reader = self.spark.readStream.schema(StructType(stored_fields)).options(
            **files.OF_ANY_AGE
        )
        run_ids = ",".join(map(str, self.runs(name)))
        stream_df = reader.parquet(
            f"{self.folder}/run={{{run_ids}}}/replaces=*/section={name}"
        )
        return stream_df.toDF(*section.schema.fieldNames())

    def post(
        self,
        add: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically append to the sections in `add` and overwrite the sections in `replace`.

        Missing columns are filled with null and extra columns are dropped. If another writer has
        started a run since `recover`, this raises `ConcurrentWriteError` and writes nothing.
        """
        add, replace = add or {}, replace or {}
        run = self._next_run
        folder = f"{self.folder}/run={self._next_run}"
        if files.exists(self.spark, folder):
            raise ConcurrentWriteError(f"{self._table} has changed meanwhile.")
        self.show(*add, *replace)
        for section in (
            self.sections[name] for name in add if not self._replacing_runs(name)
        ):
            if self.namespace.has(section.opening):
                self.namespace.own_table(section.opening, home=section.view)

        folder += f"/replaces={'+'.join(replace) or _REPLACES_NOTHING}"
        run_df = union_by_name(
            self._as_stored(*item) for item in (*add.items(), *replace.items())
        )
        with temporary_defaults(self.spark, _CONCURRENT_WRITER_SETTINGS):
            self.namespace.write_folder(
                run_df.write.partitionBy("section"), folder, self.buckets
            )
        for name in (*add, *replace):
            files.note_as_own(f"{folder}/section={name}")
        self._next_run += 1
        self._publish([run])
        for outdated_folder in self.outdated_folders() if replace else ():
            files.remove_if_owned(self.spark, outdated_folder)

    def outdated_folders(self) -> list[str]:
        """Return partition folders superseded by two overwrites, which no running query needs.

        `post` deletes the ones written by this process. The rest are left to a retention job.
        """
        min_retained_run = {
            name: [0, 0, *self._replacing_runs(name)][-2] for name in self.sections
        }
        outdated = (
            part
            for part in self._partitions
            if part.run < min_retained_run[part.section]
        )
        folders = (f"{self.folder}/{part.path}" for part in outdated)
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def show(self, *sections: str) -> None:
        """Create any missing views for `sections`, first renaming tables that use a view's name.

        The catalog is checked once per section after each `recover`, rather than on every read.
        """
        unchecked = [
            name for name in dict.fromkeys(sections) if name not in self._shown
        ]
        existing_views = self.namespace.view_names() if unchecked else ()
        for section in (self.sections[name] for name in unchecked):
            if section.view not in existing_views:
                if self.namespace.has(section.view):
                    self.namespace.rename_table(section.view, section.opening)
                query = section.query.format(rows=self._rows(section))
                self.namespace.define_view(section.view, query)
            self._shown.add(section.name)

    def _publish(self, runs: Iterable[int]) -> None:
        if new_partitions := [
            partition for run in runs for partition in self._finished_partitions(run)
        ]:
            clauses = " ".join(partition.clause for partition in new_partitions)
            self.spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {clauses}")
            self._partitions += new_partitions
        first_runs = {
            name: max(self._replacing_runs(name), default=0) for name in self.sections
        }
        bounds = {**first_runs, "last_switch": max(first_runs.values())}
        query = "SELECT " + ", ".join(
            f"{run} AS {name}" for name, run in bounds.items()
        )
        if query != self._bounds_query:
            self.namespace.define_view(self._bounds, query)
            self._bounds_query = query
        self.show(*(partition.section for partition in self._partitions))

    def _finished_partitions(self, run: int) -> list[_Partition]:
        """Return the committed partitions of `run`.

        A section overwritten with an empty DataFrame has no folder but still gets a partition.
        """
        for subfolder in files.list_names(self.spark, f"{self.folder}/run={run}"):
            folder, replaces = (
                f"{self.folder}/run={run}/{subfolder}",
                subfolder.partition("=")[2],
            )
            if is_committed(self.spark, folder):
                written = (
                    name.partition("=")[2]
                    for name in files.list_names(self.spark, folder)
                )
                sections = {*written, *replaces.split("+")} - {_REPLACES_NOTHING}
                return [
                    _Partition(run, replaces, section) for section in sorted(sections)
                ]
        return []

    def _replacing_runs(self, section: str) -> list[int]:
        section_partitions = (
            part for part in self._partitions if part.section == section
        )
        return sorted(
            part.run
            for part in section_partitions
            if section in part.replaces.split("+")
        )

    def _rows(self, section: Section) -> str:
        """Build a subquery for the section's current rows.

        Spark constant-folds the bounds and uses them for partition pruning.
        """
        bounds_view = self.namespace.qualified(self._bounds)
        first_run = f"(SELECT {section.name} FROM {bounds_view})"
        columns = (
            f"{section.stored_name(name)} AS {name}"
            for name in section.schema.fieldNames()
        )
        query = f"""
            SELECT {", ".join(columns)}, run FROM {self._table}
            WHERE section = '{section.name}' AND run >= {first_run}
              AND (replaces = '{_REPLACES_NOTHING}' OR run <= (SELECT last_switch FROM {bounds_view}))"""
        if self.namespace.has(section.opening):
            cast_exprs = section.values_from(
                self.namespace.read(section.opening).columns
            ).values()
            query += f"""
                UNION ALL
                SELECT {", ".join(cast_exprs)}, 0 FROM {self.namespace.qualified(section.opening)}
                WHERE {first_run} = 0"""
        return f"({query})"

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Convert `df` to the storage schema of section `name`.

        Sections without a key are not shuffled, so a hot medication or patient causes no skew.
        """
        section = self.sections[name]
        cast_exprs = section.values_from(df.columns).items()
        select_exprs = (
            f"{expr} AS {section.stored_name(column)}" for column, expr in cast_exprs
        )
        df = df.selectExpr(*select_exprs, f"'{name}' AS section")
        if self.buckets is None:
            return df
        if section.key is None:
            return df.selectExpr("*", f"CAST(NULL AS BIGINT) AS {_KEY_COLUMN}")
        return self.buckets.gather(df)

    def _schema(self) -> StructType:
        column_types = {}
        for section in self.sections.values():
            for column in section.schema:
                name = section.stored_name(column.name)
                if column_types.setdefault(name, column.dataType) != column.dataType:
                    raise ValueError(f"{section.name} gives {name} a second type.")
        return StructType(
            [StructField(*item) for item in (column_types | _PARTITION_COLUMNS).items()]
        )
