"""Load a database with all constraints enforced, quarantining rows that violate them."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import MEDICATIONS, Table, UniquePrefix
from wardflow.session import run_concurrently
from wardflow.sources.database import Database, without_foreign_keys
from wardflow.sources.layout import quarantine_name, section_of
from wardflow.sources.ledger import Ledger
from wardflow.workspace import release


def with_enforced_constraints(
    table: Table, prefix_length: int | None = 1, check_foreign_keys: bool = True
) -> Table:
    """Return `table` with the constraints to enforce. `prefix_length=None` allows shared name prefixes."""
    table = table if check_foreign_keys else without_foreign_keys(table)
    if table.name != MEDICATIONS.name or prefix_length is None:
        return table
    unique_prefix = UniquePrefix("medication_name", prefix_length)
    return replace(table, rules=replace(table.rules, unique_prefixes=(unique_prefix,)))


def migrate(database: Database, inputs: Mapping[Table, DataFrame]) -> None:
    """Load parent tables first, validating each row as a separate insert and quarantining rejects.

    A table's accepted and rejected rows are committed in one run. A table that already has a
    quarantine has been migrated and is skipped.
    """
    ledgers = {table: database.ledger_of(table) for table in inputs}
    pending = [
        table for table in inputs if not ledgers[table].runs(quarantine_name(table))
    ]
    while pending:
        pending_names = {table.name for table in pending}
        ready = [
            t
            for t in pending
            if all(fk.parent not in pending_names for fk in t.rules.foreign_keys)
        ]
        if not ready:
            raise ValueError(
                f"The foreign keys of {', '.join(sorted(pending_names))} form a cycle."
            )
        for ledger in dict.fromkeys(ledgers[table] for table in ready):
            _move(
                database, ledger, {t: inputs[t] for t in ready if ledgers[t] is ledger}
            )
        pending = [table for table in pending if table not in ready]


def _move(
    database: Database, ledger: Ledger, inputs: Mapping[Table, DataFrame]
) -> None:
    ledger.show(*map(section_of, inputs))
    checks = [partial(database.check, *table_input) for table_input in inputs.items()]
    checked_dfs = dict(
        zip(inputs, (df for df, _ in run_concurrently(database.spark, checks)))
    )
    is_invalid = F.col("reason").isNotNull()
    ledger.post(
        add={
            section_of(table): df.filter(~is_invalid)
            for table, df in checked_dfs.items()
        },
        replace={
            quarantine_name(table): df.filter(is_invalid)
            for table, df in checked_dfs.items()
        },
    )
    release(*checked_dfs.values())
