"""Patient record maintenance: merging duplicates, archiving patients and restoring them.

Each procedure commits all of its table changes in a single run of the database's record ledger.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import date_literal, parse_date_strict
from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import links
from wardflow.plans.identity import identity_groups
from wardflow.schemas import (
    DIAGNOSES,
    NEW_VISITS,
    PATIENT_LINKS,
    PATIENTS,
    VISITS,
    Table,
)
from wardflow.sources.database import Database, without_foreign_keys
from wardflow.sources.layout import (
    ARCHIVED_TABLES,
    REPLACED_PATIENTS,
    RESTORED_RECORDS,
    archive_of,
)
from wardflow.sources.ledger import Ledger
from wardflow.workspace import materialize, short_lived_intermediates

MERGED_TABLES = (PATIENTS, PATIENT_LINKS, NEW_VISITS)

_DATED_TARGETS = {
    links.VISIT: (VISITS, "visit_date"),
    links.DIAGNOSIS: (DIAGNOSES, "date_of_diagnosis"),
}


def merge_duplicates(database: Database) -> None:
    """Deduplicate patients, keeping the first record of each identity group.

    The duplicates' links and bookings are reassigned to the surviving record. `replaced_patients`
    maps each removed `patient_id` to the `kept_id` that replaces it.
    """
    ledger = database.record_ledger()
    with short_lived_intermediates(database.spark):
        live_dfs = _read_live_tables(ledger, MERGED_TABLES)
        duplicates_df = identity_groups(live_dfs[PATIENTS].drop("batch_id")).filter(
            "patient_id <> group_id"
        )
        id_map_df = materialize(
            duplicates_df.select("patient_id", F.col("group_id").alias("kept_id"))
        )
        previous_id_map_df = ledger.read(REPLACED_PATIENTS).drop("run")
        if id_map_df.isEmpty():
            return

        def remap_ids(df: DataFrame, column: str) -> DataFrame:
            joined_df = df.join(id_map_df.toDF(column, "_kept"), column, "left")
            return joined_df.withColumn(column, F.coalesce("_kept", column)).select(
                df.columns
            )

        ledger.post(
            replace={
                PATIENTS.name: live_dfs[PATIENTS].join(
                    id_map_df, "patient_id", "left_anti"
                ),
                PATIENT_LINKS.name: remap_ids(live_dfs[PATIENT_LINKS], "patient_id"),
                NEW_VISITS.name: remap_ids(live_dfs[NEW_VISITS], "patient_id"),
                REPLACED_PATIENTS: remap_ids(previous_id_map_df, "kept_id").union(
                    id_map_df
                ),
            }
        )


def archive_inactive(database: Database, cutoff: date) -> None:
    """Archive patients with no booking, visit or diagnosis on or after `cutoff`.

    Also archives their links and bookings, and any visits and diagnoses that only those links
    reference.
    """
    ledger = database.record_ledger()
    ledger.show(*map(archive_of, ARCHIVED_TABLES))
    with short_lived_intermediates(database.spark):
        live_dfs = _read_live_tables(ledger, ARCHIVED_TABLES)
        inactive_df = live_dfs[PATIENTS].join(
            _active_patients(live_dfs, cutoff), "patient_id", "left_anti"
        )
        inactive_df = materialize(inactive_df.select("patient_id"))
        if inactive_df.isEmpty():
            return
        orphaned_targets_df = materialize(
            live_dfs[PATIENT_LINKS]
            .filter(F.col("link_kind").isin(*_DATED_TARGETS))
            .join(inactive_df.withColumn("goes", F.lit(True)), "patient_id", "left")
            .groupBy(links.TARGET_JOIN_KEYS)
            .agg((F.count("goes") == F.count("*")).alias("all_go"))
            .filter("all_go")
        )
        archived_dfs, remaining_dfs = _split_tables(
            live_dfs, inactive_df, orphaned_targets_df
        )
        ledger.post(
            add={archive_of(table): df for table, df in archived_dfs.items()},
            replace={table.name: df for table, df in remaining_dfs.items()},
        )


def restore_patients(database: Database, patient_ids_df: DataFrame) -> None:
    """Restore the archived patients whose `patient_id` is in `patient_ids_df`.

    Also restores their links and bookings, and every archived visit or diagnosis that those links
    reference. Null, unknown and live ids are ignored. If the id of such a visit or diagnosis has
    since been reused, this raises `RejectedRowsError` and restores nothing.
    """
    ledger = database.record_ledger()
    with short_lived_intermediates(database.spark):
        archived_dfs = {
            table: ledger.read(archive_of(table)).drop("run")
            for table in ARCHIVED_TABLES
        }
        restorable_df = materialize(
            archived_dfs[PATIENTS]
            .select("patient_id")
            .join(
                patient_ids_df.select("patient_id").distinct(),
                "patient_id",
                "left_semi",
            )
            .join(ledger.read(PATIENTS.name), "patient_id", "left_anti")
        )
        if restorable_df.isEmpty():
            return
        links_df = archived_dfs[PATIENT_LINKS].join(
            restorable_df, "patient_id", "left_semi"
        )
        targets_df = materialize(links_df.select(links.TARGET_JOIN_KEYS).distinct())
        restored_dfs, remaining_dfs = _split_tables(
            archived_dfs, restorable_df, targets_df
        )
        restored_ids_df = union_by_name(
            with_constant_columns(
                df.select(F.col(table.columns[0]).alias("row_id")),
                table_name=table.name,
            )
            for table, df in restored_dfs.items()
        )
        database.insert(
            {without_foreign_keys(table): df for table, df in restored_dfs.items()},
            adding={RESTORED_RECORDS: restored_ids_df.distinct()},
            replacing={archive_of(table): df for table, df in remaining_dfs.items()},
        )


def has_archive(database: Database) -> bool:
    return bool(database.record_ledger().runs(archive_of(PATIENTS)))


def read_restored_rows(database: Database) -> dict[Table, DataFrame]:
    """Return each table's live rows whose id has been restored from the archive."""
    ledger = database.record_ledger()
    restored_ids_df = ledger.read(RESTORED_RECORDS)

    def filter_restored(table: Table, df: DataFrame) -> DataFrame:
        ids_df = restored_ids_df.filter(F.col("table_name") == table.name).select(
            "row_id"
        )
        return df.join(ids_df.toDF(table.columns[0]), table.columns[0], "left_semi")

    return {
        table: filter_restored(table, df)
        for table, df in _read_live_tables(ledger, ARCHIVED_TABLES).items()
    }


def _read_live_tables(
    ledger: Ledger, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    return {table: ledger.read(table.name).drop("run") for table in tables}


def _split_tables(
    table_dfs: Mapping[Table, DataFrame],
    patient_ids_df: DataFrame,
    targets_df: DataFrame,
) -> list[dict[Table, DataFrame]]:
    """Split each table into the rows matching the given patients or link targets, and the rest."""
    key_dfs = dict.fromkeys(MERGED_TABLES, patient_ids_df)
    for kind, (table, _) in _DATED_TARGETS.items():
        kind_targets_df = targets_df.filter(F.col("link_kind") == kind)
        key_dfs[table] = kind_targets_df.select(
            F.col("target_id").alias(table.rules.primary_key)
        )
    return [
        {
            table: df.join(key_dfs[table], key_dfs[table].columns, join_type)
            for table, df in table_dfs.items()
        }
        for join_type in ("left_semi", "left_anti")
    ]


def _active_patients(table_dfs: Mapping[Table, DataFrame], cutoff: date) -> DataFrame:
    recent_dfs = {
        kind: table_dfs[table].filter(
            parse_date_strict(F.col(date_column)) >= date_literal(cutoff)
        )
        for kind, (table, date_column) in _DATED_TARGETS.items()
    }
    links_df = table_dfs[PATIENT_LINKS].join(
        links.union_targets(recent_dfs), links.TARGET_JOIN_KEYS, "left_semi"
    )
    bookings_df = table_dfs[NEW_VISITS].filter(
        F.col("visit_date") >= date_literal(cutoff)
    )
    return union_by_name([links_df, bookings_df]).select("patient_id").distinct()
