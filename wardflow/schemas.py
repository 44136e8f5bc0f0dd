"""Schemas and constraints for the tables of the clinic database.

Parquet enforces no constraints, so they are declared as plain data. `operators.integrity` reports
the rows that violate them and `operators.admission` rejects such rows.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LONG = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

INT_RANGE = range(-(2**31), 2**31)
LONG_RANGE = range(-(2**63), 2**63)


@dataclass(frozen=True)
class ForeignKey:
    """Each non-null value of `column` must exist in `parent_key` of the table `parent`."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class UniquePrefix:
    """The first `length` characters of `column` must be unique, ignoring case and accents."""

    column: str
    length: int


@dataclass(frozen=True)
class Constraints:
    """The constraints that a table's rows must satisfy."""

    required: tuple[str, ...] = ()
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique_prefixes: tuple[UniquePrefix, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and constraints."""

    name: str
    schema: StructType
    rules: Constraints = Constraints()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return `schema` with the given columns appended."""
    return StructType([*schema, *_build_schema(**column_types)])


_DEPARTMENT_FK = ForeignKey("department_id", "departments", "department_id")
_ROOM_FK = ForeignKey("room_id", "rooms", "room_id")
_PATIENT_FK = ForeignKey("patient_id", "patients", "patient_id")
_MEDICATION_FK = ForeignKey("medication_id", "medications", "medication_id")

_PATIENT_COLUMNS = {
    "patient_id": ID,
    "last_name": TEXT,
    "first_name": TEXT,
    "date_of_birth": TEXT,
    "gender": TEXT,
    "room_id": ID,
}
_REQUEST_COLUMNS = {
    "request_id": ID,
    "medication_id": ID,
    "amount": INT,
    "requested_at": TIMESTAMP,
}
_UPDATE_COLUMNS = {
    "update_id": ID,
    "medication_id": ID,
    "medication_name": TEXT,
    "dosage": INT,
    "changed_at": TIMESTAMP,
}

PATIENTS = Table(
    "patients",
    _build_schema(**_PATIENT_COLUMNS),
    Constraints(("patient_id", "room_id"), "patient_id", (_ROOM_FK,)),
)
ROOMS = Table(
    "rooms",
    _build_schema(room_id=ID, room_number=INT, department_id=ID),
    Constraints(("room_id", "department_id"), "room_id", (_DEPARTMENT_FK,)),
)
DEPARTMENTS = Table(
    "departments",
    _build_schema(department_id=ID, department_name=TEXT),
    Constraints(("department_id",), "department_id"),
)
NURSES = Table(
    "nurses",
    _build_schema(
        nurse_id=ID, last_name=TEXT, first_name=TEXT, department_id=ID, supervisor_id=ID
    ),
    Constraints(("nurse_id", "department_id"), "nurse_id", (_DEPARTMENT_FK,)),
)
DIAGNOSES = Table(
    "diagnoses",
    _build_schema(diagnoses_id=ID, date_of_diagnosis=TEXT, diagnosis_result=TEXT),
    Constraints(("diagnoses_id",), "diagnoses_id"),
)
MEDICATIONS = Table(
    "medications",
    _build_schema(medication_id=ID, medication_name=TEXT, dosage=INT),
    Constraints(("medication_id",), "medication_id"),
)
VISITS = Table(
    "visits",
    _build_schema(visit_id=ID, visit_date=TEXT, visit_duration=INT),
    Constraints(("visit_id",), "visit_id"),
)

NEW_VISITS = Table(
    "new_visits",
    _build_schema(patient_id=ID, visit_date=DATE, visit_duration=INT),
    Constraints(foreign_keys=(_PATIENT_FK,)),
)
# Refills can overflow a 32-bit balance. `entry_kind` and `entry_id` identify the source entry.
MEDICATION_CHANGES = Table(
    "medication_changes",
    _build_schema(
        medication_id=ID,
        name=TEXT,
        dosage_before=LONG,
        dosage_after=LONG,
        change_time=TIMESTAMP,
        entry_kind=TEXT,
        entry_id=ID,
    ),
    Constraints(foreign_keys=(_MEDICATION_FK,)),
)

PATIENT_LINKS = Table(
    "patient_links", _build_schema(patient_id=ID, link_kind=TEXT, target_id=ID)
)
PATIENT_INTAKE = Table(
    "patient_intake",
    _build_schema(intake_id=ID, batch_id=ID, **_PATIENT_COLUMNS),
    Constraints(required=PATIENTS.rules.required),
)
DOSAGE_REQUESTS = Table("dosage_requests", _build_schema(**_REQUEST_COLUMNS))
REQUEST_ARRIVALS = Table(
    "request_arrivals", _build_schema(arrival_id=ID, **_REQUEST_COLUMNS)
)
MEDICATION_UPDATES = Table(
    "medication_updates",
    _build_schema(**_UPDATE_COLUMNS),
    Constraints(foreign_keys=(_MEDICATION_FK,)),
)
UPDATE_ARRIVALS = Table(
    "update_arrivals", _build_schema(arrival_id=ID, **_UPDATE_COLUMNS)
)

BASE_TABLES = (PATIENTS, ROOMS, DEPARTMENTS, NURSES, DIAGNOSES, MEDICATIONS, VISITS)
LOG_TABLES = (NEW_VISITS, MEDICATION_CHANGES)
INPUT_TABLES = (
    *BASE_TABLES,
    NEW_VISITS,
    PATIENT_LINKS,
    PATIENT_INTAKE,
    DOSAGE_REQUESTS,
    MEDICATION_UPDATES,
    REQUEST_ARRIVALS,
    UPDATE_ARRIVALS,
)

# Columns that store a date as a string.
TEXT_DATE_COLUMNS = (
    (PATIENTS, "date_of_birth"),
    (DIAGNOSES, "date_of_diagnosis"),
    (VISITS, "visit_date"),
)

# A request with its outcome. Balances use a wider type than `dosage` because refills accumulate.
_OUTCOME_COLUMNS = {"status": TEXT, "dosage_before": LONG, "dosage_after": LONG}
LEDGER_SCHEMA = _build_schema(**_REQUEST_COLUMNS, **_OUTCOME_COLUMNS)
ARRIVAL_LEDGER_SCHEMA = _build_schema(
    **({"request_id": ID, "arrival_id": ID} | _REQUEST_COLUMNS),
    **_OUTCOME_COLUMNS,
    is_late=BOOLEAN,
)

# A request or update as stored in the stock ledger. `amount` is the requested amount,
# `medication_name` and `dosage` are an update's new values, and `name` is the name before it.
ENTRY_SCHEMA = _build_schema(
    entry_kind=TEXT,
    entry_id=ID,
    medication_id=ID,
    amount=INT,
    medication_name=TEXT,
    dosage=LONG,
    change_time=TIMESTAMP,
    arrival_id=ID,
    release_id=ID,
    is_late=BOOLEAN,
    name=TEXT,
    **_OUTCOME_COLUMNS,
)
# A medication's state after a ledger run, with the highest ids that the run applied to it.
BALANCE_SCHEMA = _build_schema(
    medication_id=ID,
    medication_name=TEXT,
    dosage=LONG,
    last_update_id=ID,
    last_request_id=ID,
)
# Reconciliation of a medication's opening and closing stock for one period.
STATEMENT_SCHEMA = _build_schema(
    period=INT,
    medication_id=ID,
    opening_dosage=LONG,
    units_issued=LONG,
    units_refilled=LONG,
    units_put_back=LONG,
    units_corrected=LONG,
    n_unlogged=LONG,
    closing_dosage=LONG,
    units_unexplained=LONG,
)

# Reorder buffer state: maximum event times and buffered entries. Times are in microseconds.
CLOCK_SCHEMA = _build_schema(entry_kind=TEXT, medication_id=ID, clock=LONG)
BUFFERED_ENTRY_SCHEMA = extend_schema(ENTRY_SCHEMA[:8], clock=LONG, due=LONG)

# Validation results for incoming rows and batches.
QUARANTINE_SCHEMA = extend_schema(PATIENT_INTAKE.schema, verdict=TEXT)
ROW_VERDICT_SCHEMA = _build_schema(
    intake_id=ID, patient_id=ID, room_id=ID, verdict=TEXT
)
BATCH_VERDICT_SCHEMA = _build_schema(
    batch_id=ID,
    n_rows=LONG,
    null_rows=LONG,
    duplicate_rows=LONG,
    orphan_rows=LONG,
    accepted=BOOLEAN,
)

# Audit records for merged patients and restored rows.
REPLACED_PATIENT_SCHEMA = _build_schema(patient_id=ID, kept_id=ID)
RESTORED_RECORD_SCHEMA = _build_schema(table_name=TEXT, row_id=ID)


def get_input_table(name: str) -> Table:
    """Look up an input table by name, ignoring case."""
    for table in INPUT_TABLES:
        if table.name == name.lower():
            return table
    raise ValueError(f"There is no table {name!r}.")
