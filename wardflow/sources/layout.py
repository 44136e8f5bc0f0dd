"""Storage layout of a clinic database: its two ledgers and the SQL views over them.

`stock_ledger` stores an entry for every call and edit, plus the balances of the medications
affected by each run. `medications` and `medication_changes` are views over this data, so stock
cannot change without also updating the audit log.

`record_ledger` stores the rows written to all other tables after their initial load, along with
their validation results, quarantined rows and archives.
"""

from wardflow import schemas
from wardflow.schemas import (
    DIAGNOSES,
    ID,
    MEDICATION_CHANGES,
    MEDICATIONS,
    NEW_VISITS,
    PATIENT_INTAKE,
    PATIENT_LINKS,
    PATIENTS,
    TEXT,
    VISITS,
    Table,
    extend_schema,
)
from wardflow.sources.ledger import Section

STOCK_LEDGER = "stock_ledger"
RECORD_LEDGER = "record_ledger"

ENTRIES = "entries"
BALANCES = "balances"
NET_CHANGES = "net_medication_changes"
HELD = "held_entries"
CLOCKS = "entry_clocks"
STATEMENTS = "stock_statements"

QUARANTINE = "quarantine"
ROW_VERDICTS = "row_verdicts"
BATCH_VERDICTS = "batch_verdicts"
UNCHECKED_BATCH_VERDICTS = "unchecked_batch_verdicts"
TAKEN_UPSERTS = "taken_upserts"
OVERTAKEN_UPSERTS = "overtaken_upserts"
REPLACED_PATIENTS = "replaced_patients"
RESTORED_RECORDS = "restored_records"
RECORDED_BOOKINGS = "recorded_bookings"

ARCHIVED_TABLES = (PATIENTS, PATIENT_LINKS, NEW_VISITS, VISITS, DIAGNOSES)
_OTHER_TABLES = (schemas.ROOMS, schemas.DEPARTMENTS, schemas.NURSES)
INSERTABLE_TABLES = (*ARCHIVED_TABLES, *_OTHER_TABLES, MEDICATIONS)

# Rename columns whose types conflict across sections: `visit_date` is a string for visits but not
# for bookings, and `dosage` has a wider type in balances than in loaded rows.
_STORED_COLUMN_NAMES = {
    NEW_VISITS.name: {"visit_date": "booked_date"},
    MEDICATIONS.name: {"dosage": "refused_dosage"},
}

# Balances are bucketed identically in every run, so this aggregation needs no shuffle.
LATEST_BALANCES_QUERY = """
SELECT medication_id,
       max_by(medication_name, run) AS medication_name, max_by(dosage, run) AS dosage,
       max(last_update_id) AS last_update_id, max(last_request_id) AS last_request_id
FROM {rows} GROUP BY medication_id"""

_STOCK_QUERY = f"SELECT {', '.join(MEDICATIONS.columns)} FROM ({LATEST_BALANCES_QUERY})"

# Audit only entries that change the dosage. `<>` also excludes changes to or from null.
_AUDIT_LOG_QUERY = f"""
SELECT {", ".join(MEDICATION_CHANGES.columns)} FROM {{rows}} WHERE dosage_before <> dosage_after"""


def archive_of(table: Table) -> str:
    return f"archived_{table.name}"


def quarantine_name(table: Table) -> str:
    return f"refused_{table.name}"


def section_of(table: Table) -> str:
    """Return the name of the section that stores rows inserted into `table`."""
    return BALANCES if table.name == MEDICATIONS.name else table.name


def _table_section(table: Table, name: str) -> Section:
    """Build a section for `table`. Patient rows also store a `batch_id`, which the view omits."""
    primary_key = table.rules.primary_key
    if table is PATIENTS:
        query = "SELECT * EXCEPT (run, batch_id) FROM {rows}"
        return Section(
            name, extend_schema(table.schema, batch_id=ID), primary_key, query=query
        )
    return Section(
        name,
        table.schema,
        primary_key,
        stored_as=_STORED_COLUMN_NAMES.get(table.name, {}),
    )


def _quarantine_section(table: Table) -> Section:
    schema = extend_schema(table.schema, reason=TEXT, cause_id=ID)
    return Section(
        quarantine_name(table),
        schema,
        stored_as=_STORED_COLUMN_NAMES.get(table.name, {}),
    )


SECTIONS = {
    STOCK_LEDGER: (
        Section(
            BALANCES,
            schemas.BALANCE_SCHEMA,
            "medication_id",
            MEDICATIONS.name,
            _STOCK_QUERY,
        ),
        Section(
            ENTRIES,
            schemas.ENTRY_SCHEMA,
            None,
            MEDICATION_CHANGES.name,
            _AUDIT_LOG_QUERY,
        ),
        Section(NET_CHANGES, MEDICATION_CHANGES.schema[:5]),
        Section(HELD, schemas.BUFFERED_ENTRY_SCHEMA),
        Section(CLOCKS, schemas.CLOCK_SCHEMA),
        Section(STATEMENTS, schemas.STATEMENT_SCHEMA, "medication_id"),
        _quarantine_section(MEDICATIONS),
    ),
    RECORD_LEDGER: (
        *(
            _table_section(table, table.name)
            for table in (*ARCHIVED_TABLES, *_OTHER_TABLES)
        ),
        *(_table_section(table, archive_of(table)) for table in ARCHIVED_TABLES),
        *map(_quarantine_section, (*ARCHIVED_TABLES, *_OTHER_TABLES)),
        Section(QUARANTINE, schemas.QUARANTINE_SCHEMA),
        Section(ROW_VERDICTS, schemas.ROW_VERDICT_SCHEMA),
        Section(BATCH_VERDICTS, schemas.BATCH_VERDICT_SCHEMA),
        Section(UNCHECKED_BATCH_VERDICTS, schemas.BATCH_VERDICT_SCHEMA),
        Section(TAKEN_UPSERTS, schemas.ROW_VERDICT_SCHEMA),
        Section(OVERTAKEN_UPSERTS, PATIENT_INTAKE.schema),
        Section(REPLACED_PATIENTS, schemas.REPLACED_PATIENT_SCHEMA),
        Section(RESTORED_RECORDS, schemas.RESTORED_RECORD_SCHEMA),
        Section(RECORDED_BOOKINGS, VISITS.schema[:1]),
    ),
}
