"""Incrementally refresh a materialized copy of the patient view."""

from pyspark.sql import DataFrame

from wardflow.operators.changes import diff_by_key
from wardflow.plans import reports
from wardflow.schemas import TEXT, extend_schema
from wardflow.sources.catalog import Buckets, Namespace
from wardflow.sources.ledger import Ledger, Section
from wardflow.workspace import materialize

REPORT_NAME = "stored_patient_info"

_LATEST_ROWS_QUERY = """
SELECT patient_id, latest.* EXCEPT (patient_id, change_kind, run)
FROM (SELECT patient_id, max_by(struct(*), run) AS latest FROM {rows} GROUP BY patient_id)
WHERE latest.change_kind IS DISTINCT FROM 'removed'"""


class MaterializedPatientInfo:
    """The patient report, stored as an initial snapshot plus a ledger of subsequent row changes."""

    def __init__(
        self, home: Namespace, report: DataFrame, buckets: Buckets | None = None
    ) -> None:
        """Open the stored report in `home`, creating it from `report` with `buckets` if missing."""
        if not home.has(REPORT_NAME):
            home.store_table(REPORT_NAME, report, buckets)
        schema = extend_schema(report.schema, change_kind=TEXT)
        changes_section = Section(
            REPORT_NAME, schema, key="patient_id", query=_LATEST_ROWS_QUERY
        )
        self.ledger = Ledger(
            home, "report_ledger", [changes_section], buckets.count if buckets else 1
        )

    def rows(self) -> DataFrame:
        return self.ledger.select(REPORT_NAME, _LATEST_ROWS_QUERY)

    def refresh(
        self,
        changed_patients: DataFrame,
        rooms: DataFrame,
        departments: DataFrame,
        visits: DataFrame,
    ) -> DataFrame:
        """Merge `changed_patients` (one row per patient) into the report and return the diff.

        Only these patients' report rows are recomputed, and only rows that differ are written.
        """
        self.ledger.recover()
        changed_patients = materialize(changed_patients)
        old_rows = self.rows().join(changed_patients, "patient_id", "left_semi")
        matching_visits = visits.join(
            changed_patients,
            visits.visit_id == changed_patients.patient_id,
            "left_semi",
        )
        new_rows = reports.patient_info(
            changed_patients, rooms, departments, matching_visits
        )
        changes = materialize(diff_by_key(old_rows, new_rows, "patient_id"))
        if not changes.isEmpty():
            self.ledger.post({REPORT_NAME: changes})
        return changes
