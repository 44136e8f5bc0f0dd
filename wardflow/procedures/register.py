"""Load intake rows into the patient table by batch, row by row, or as upserts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import ConflictingJobsError
from wardflow.operators.admission import admit_batches
from wardflow.operators.changes import (
    diff_by_key,
    latest_per_key,
    find_new_rows,
    replace_by_key,
)
from wardflow.operators.joins import lookup_join, semi_join_by_key
from wardflow.plans import quality
from wardflow.schemas import PATIENTS, Constraints
from wardflow.sources.database import Database
from wardflow.sources.layout import (
    BATCH_VERDICTS,
    OVERTAKEN_UPSERTS,
    QUARANTINE,
    ROW_VERDICTS,
    TAKEN_UPSERTS,
    UNCHECKED_BATCH_VERDICTS,
)
from wardflow.workspace import materialize, short_lived_intermediates

# Each load mode stores its validation results in its own section, which also tracks processed input.
_LOAD_MODES = {
    BATCH_VERDICTS: "loading batches with checked rooms",
    UNCHECKED_BATCH_VERDICTS: "loading batches with unchecked rooms",
    ROW_VERDICTS: "loading single rows",
    TAKEN_UPSERTS: "upserting rows",
}


class PatientLoader:
    """Loads patients, committing rows, validation results and quarantine in one ledger run.

    Rejected rows are quarantined in full, with a `verdict`. A database can use only one load mode.
    Any other raises `ConflictingJobsError`, because it would revalidate the same rows under
    different rules.
    """

    def __init__(self, database: Database) -> None:
        self.ledger = database.record_ledger()

    def patients(self) -> DataFrame:
        """Return all patients with their source `batch_id`, which is null for the initial load."""
        return self.ledger.read(PATIENTS.name).drop("run")

    def batch_verdicts(self, check_foreign_keys: bool = True) -> DataFrame:
        return self.ledger.read(_batch_section(check_foreign_keys)).drop("run")

    def row_verdicts(self) -> DataFrame:
        return self.ledger.read(ROW_VERDICTS).drop("run")

    def load_batches(
        self,
        intake: DataFrame,
        parents: Mapping[str, DataFrame] | None = None,
        constraints: Constraints = PATIENTS.rules,
        check_foreign_keys: bool = True,
    ) -> None:
        """Append or reject each unprocessed batch as a whole, and record its validation result."""
        verdict_section = _batch_section(check_foreign_keys)
        with short_lived_intermediates(self.ledger.spark):
            if (pending := self._unseen(intake, "batch_id", verdict_section)) is None:
                return
            admission = admit_batches(
                self.patients(),
                pending,
                constraints,
                batch="batch_id",
                parents=parents,
                check_foreign_keys=check_foreign_keys,
            )
            rejected = admission.refused_rows.withColumn(
                "verdict", F.lit("refused_batch")
            )
            rows_by_section = {
                PATIENTS.name: admission.accepted_rows,
                QUARANTINE: rejected,
            }
            self.ledger.post({**rows_by_section, verdict_section: admission.verdicts})

    def load_rows(self, intake: DataFrame, rooms: DataFrame) -> None:
        """Append or quarantine each unprocessed row, regardless of its batch."""
        with short_lived_intermediates(self.ledger.spark):
            if (pending := self._unseen(intake, "intake_id", ROW_VERDICTS)) is None:
                return
            checked = materialize(quality.row_verdicts(pending, self.patients(), rooms))
            accepted, rejected = _split_by_verdict(checked)
            self.ledger.post(
                {PATIENTS.name: accepted, QUARANTINE: rejected, ROW_VERDICTS: checked}
            )

    def upsert(self, intake: DataFrame, rooms: DataFrame) -> DataFrame:
        """Upsert each patient's latest intake row that has an id and a room.

        A row that arrives after a newer one for the same patient goes to `overtaken_upserts`.
        Returns all patients, with `merge_action` set to `inserted`, `updated` or `unchanged`.
        """
        pending = self._unseen(intake, "intake_id", TAKEN_UPSERTS)
        existing = self.patients()
        if pending is None:
            return existing.select(
                *PATIENTS.columns, F.lit("unchanged").alias("merge_action")
            )
        checked = quality.upsert_verdicts(pending, rooms)
        valid, rejected = _split_by_verdict(checked)
        in_order, stale = self._sort_out(valid)
        latest = materialize(
            latest_per_key(in_order, "patient_id", "intake_id")[existing.columns]
        )
        self.ledger.post(
            {TAKEN_UPSERTS: checked, QUARANTINE: rejected, OVERTAKEN_UPSERTS: stale},
            replace={
                PATIENTS.name: replace_by_key(
                    existing, latest.select("patient_id"), latest
                )
            },
        )

        replaced = existing.join(latest, "patient_id", "left_semi").select(
            PATIENTS.columns
        )
        changes = diff_by_key(replaced, latest, "patient_id").select(
            "patient_id", "change_kind"
        )
        merge_action = (
            F.when(F.col("change_kind") == "added", "inserted")
            .when(F.col("change_kind") == "changed", "updated")
            .otherwise("unchanged")
        )
        patients_with_changes = self.patients().join(changes, "patient_id", "left")
        return patients_with_changes.select(
            *PATIENTS.columns, merge_action.alias("merge_action")
        )

    def _unseen(self, intake: DataFrame, key: str, load_mode: str) -> DataFrame | None:
        self.ledger.recover()
        used_modes = [section for section in _LOAD_MODES if self.ledger.runs(section)]
        if used_modes and used_modes != [load_mode]:
            raise ConflictingJobsError(
                f"The patients came by {_LOAD_MODES[used_modes[0]]}, and cannot also come by {_LOAD_MODES[load_mode]}."
            )
        return find_new_rows(
            self.ledger.read(load_mode) if used_modes else None, intake, key
        )

    def _sort_out(self, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `valid` into rows newer than their patient's last applied upsert and stale rows."""
        if not self.ledger.runs(TAKEN_UPSERTS):
            return valid, valid.limit(0)
        # Only files with higher intake ids need to be scanned, and usually there are none.
        is_later = F.col("intake_id") > F.lit(valid.agg(F.min("intake_id")).first()[0])
        applied, _ = _split_by_verdict(self.ledger.read(TAKEN_UPSERTS).filter(is_later))
        max_intake_ids = F.max("intake_id").alias("newest")
        max_intake_ids = (
            semi_join_by_key(applied, valid, "patient_id")
            .groupBy("patient_id")
            .agg(max_intake_ids)
        )
        joined = lookup_join(valid, materialize(max_intake_ids), "patient_id", "left")
        is_stale = (F.col("intake_id") < F.col("newest")).eqNullSafe(True)
        return joined.filter(~is_stale), joined.filter(is_stale)


def _batch_section(check_foreign_keys: bool) -> str:
    return BATCH_VERDICTS if check_foreign_keys else UNCHECKED_BATCH_VERDICTS


def _split_by_verdict(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_accepted = F.col("verdict") == quality.ACCEPTED
    return checked.filter(is_accepted), checked.filter(~is_accepted)
