"""Audit log, unaudited changes and version history for direct medication updates.

An update is the full row image after an edit. Updates are deduplicated and applied in ascending
`update_id` order, regardless of `changed_at`. The audit rule logs a change from one non-null dosage
to another, under the medication's previous name.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import timestamp_or_now
from wardflow.operators.changes import latest_per_key
from wardflow.operators.segments import Segments
from wardflow.operators.sets import union_by_name
from wardflow.schemas import MEDICATIONS

CHANGE_COLUMNS = (
    "medication_id",
    "name",
    "dosage_before",
    "dosage_after",
    "change_time",
)

_STATE_COLUMNS = ("medication_name", "dosage")


def apply_updates(medications: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `medications`, returning each latest state and its `last_update_id`.

    `medications` may already have a `last_update_id`. Updates that are not newer have no effect,
    so the operation is idempotent and order-independent.
    """
    states = union_by_name(
        [medications, updates.withColumnRenamed("update_id", "last_update_id")]
    )
    states = states.select(*MEDICATIONS.columns, "last_update_id")
    return latest_per_key(states, "medication_id", "last_update_id")


def net_changes(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    change_time: datetime | None = None,
) -> DataFrame:
    """Diff two snapshots into audit rows stamped with `change_time`, which defaults to now.

    Snapshots bucketed identically by `medication_id` are compared without a shuffle.
    """
    before = old_snapshot.select("medication_id", *_STATE_COLUMNS).toDF(
        "medication_id", "name", "dosage_before"
    )
    after = new_snapshot.select("medication_id", F.col("dosage").alias("dosage_after"))
    changed = before.join(after, "medication_id").filter(
        "dosage_before <> dosage_after"
    )
    return changed.withColumn("change_time", timestamp_or_now(change_time))


def get_update_transitions(medications: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each distinct update with its previous state in `old`, which is null for an insert."""
    return _build_state_transitions(
        medications, updates, _plan_update_segments(updates)
    ).dropna(subset="update_id")


def find_unaudited_updates(medications: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that change data but produce no audit row, with their `change_kind`."""
    dosage_before = F.col("old.dosage")
    dosage_after = F.col("dosage")
    is_renamed = ~F.col("old.medication_name").eqNullSafe(F.col("medication_name"))
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(dosage_before.isNotNull() & dosage_after.isNull(), "to_null")
        .when(dosage_before.isNull() & dosage_after.isNotNull(), "from_null")
        .when(dosage_before.eqNullSafe(dosage_after) & is_renamed, "rename")
    )
    return (
        get_update_transitions(medications, updates)
        .select(
            "update_id",
            "medication_id",
            change_kind.alias("change_kind"),
            F.col("old.medication_name").alias("name_before"),
            F.col("medication_name").alias("name_after"),
            dosage_before.alias("dosage_before"),
            dosage_after.alias("dosage_after"),
        )
        .dropna(subset="change_kind")
    )


def build_version_history(medications: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with the updates that open and close each medication version."""
    segments = _plan_update_segments(updates)
    transitions = _build_state_transitions(medications, updates, segments)
    versions = transitions.filter(
        ~F.col("old").eqNullSafe(F.struct(*_STATE_COLUMNS))
    ).drop("old")
    versions = segments.with_total_before(
        segments.reusable(versions), "earlier", F.lit(1)
    )
    versions = segments.with_next(
        segments.reusable(versions), "next", "update_id", "changed_at"
    )
    return versions.select(
        "medication_id",
        (F.col("earlier") + 1).alias("version_no"),
        *_STATE_COLUMNS,
        F.col("update_id").alias("from_update_id"),
        F.col("next.update_id").alias("to_update_id"),
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def _plan_update_segments(updates: DataFrame) -> Segments:
    return Segments.plan(updates, "medication_id", "update_id")


def _build_state_transitions(
    medications: DataFrame, updates: DataFrame, segments: Segments
) -> DataFrame:
    """Add each state's predecessor as `old`. The existing row (null `update_id`) sorts first."""
    states = segments.distribute(
        union_by_name([medications.select(MEDICATIONS.columns), updates])
    )
    return segments.with_previous(states.distinct(), "old", *_STATE_COLUMNS)
