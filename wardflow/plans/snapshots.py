"""The seven derived tables stored in the database: three link tables and four reports.

They follow the convention that a record belongs to the patient with the same id. The reports are
built from the link tables and omit the id columns.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wardflow.plans import links, reports


@dataclass(frozen=True)
class DerivedTable:
    """A table built by running `query` on the `inputs` tables and dropping the `hidden` columns."""

    name: str
    query: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    hidden: tuple[str, ...] = ()

    def derive(self, read_table: Callable[[str], DataFrame], **options) -> DataFrame:
        return self.query(*map(read_table, self.inputs), **options).drop(*self.hidden)


DIAGNOSIS_LINKS = DerivedTable(
    "patient_diagnosis_links",
    partial(links.by_equal_id, kind=links.DIAGNOSIS),
    ("patients", "diagnoses"),
)
MEDICATION_LINKS = DerivedTable(
    "patient_medication_links",
    partial(links.by_equal_id, kind=links.MEDICATION),
    ("patients", "medications"),
)
VISIT_LINKS = DerivedTable(
    "patient_visit_links",
    partial(
        links.by_equal_id,
        kind=links.VISIT,
        details=("last_name", "visit_date", "visit_duration"),
    ),
    ("patients", "visits"),
)

VISIT_REPORT = DerivedTable(
    "patient_visit_report",
    reports.visit_report,
    (VISIT_LINKS.name, "patients", "visits"),
    hidden=("patient_id", "visit_id"),
)
MEDICATION_REPORT = DerivedTable(
    "patient_medication_report",
    reports.medication_report,
    (MEDICATION_LINKS.name, "patients", "medications"),
    hidden=("patient_id", "medication_id"),
)
DIAGNOSIS_REPORT = DerivedTable(
    "patient_diagnosis_report",
    reports.single_diagnosis_report,
    (DIAGNOSIS_LINKS.name, "patients", "diagnoses"),
    hidden=("patient_id", "diagnoses_id"),
)
ROOM_NURSE_REPORT = DerivedTable(
    "room_nurse_report", reports.room_nurse_report, ("departments", "rooms", "nurses")
)

LINK_TABLES = (DIAGNOSIS_LINKS, MEDICATION_LINKS, VISIT_LINKS)
REPORTS = (VISIT_REPORT, MEDICATION_REPORT, DIAGNOSIS_REPORT, ROOM_NURSE_REPORT)
