"""Data quality checks for the clinic's tables. See `operators.integrity` for generic checks."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import date_problem
from wardflow.operators.admission import admit_batches
from wardflow.operators.integrity import has_null, group_by_prefix
from wardflow.operators.joins import lookup_join
from wardflow.plans import links
from wardflow.schemas import MEDICATIONS, PATIENTS, UniquePrefix
from wardflow.workspace import materialize

ACCEPTED = "accepted"


def find_invalid_dates(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return `row_id`, `date_text` and `problem` for rows where `column` is not a valid date."""
    return df.select(
        F.col(key).alias("row_id"),
        F.col(column).alias("date_text"),
        date_problem(F.col(column)).alias("problem"),
    ).dropna(subset="problem")


def find_invalid_links(
    patient_links: DataFrame,
    patients: DataFrame,
    target_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return duplicate or orphaned links. `target_tables` maps each link kind to its table."""
    not_missing = F.lit(False)
    targets = links.union_targets(target_tables).select(
        *links.TARGET_JOIN_KEYS, not_missing.alias("target_missing")
    )
    return (
        patient_links.groupBy(patient_links.columns)
        .agg(F.count("*").alias("n_rows"))
        .join(
            patients.select("patient_id", not_missing.alias("patient_missing")),
            "patient_id",
            "left",
        )
        .join(targets, links.TARGET_JOIN_KEYS, "left")
        .select(*patient_links.columns, "n_rows", "patient_missing", "target_missing")
        .fillna(True)
        .filter(
            (F.col("n_rows") > 1) | F.col("patient_missing") | F.col("target_missing")
        )
    )


def profile_prefix_collisions(
    df: DataFrame, column: str, lengths: Sequence[int]
) -> DataFrame:
    """Summarize violations of a unique constraint on `column` at each of the prefix `lengths`."""
    profile = (
        group_by_prefix(df, column, lengths)
        .groupBy("prefix_length")
        .agg(
            F.count("*").alias("n_prefixes"),
            F.count_if(F.col("n_rows") > 1).alias("colliding_prefixes"),
            F.max("n_rows").alias("largest_group"),
            F.sum(F.col("n_rows") - 1).alias("refused_rows"),
        )
    )
    prefix_length = F.explode(F.lit(sorted(set(lengths)))).alias("prefix_length")
    all_lengths = df.sparkSession.range(1).select(prefix_length)
    return all_lengths.join(profile, "prefix_length", "left").fillna(0)


def new_medication_verdicts(
    medications: DataFrame, updates: DataFrame, length: int
) -> DataFrame:
    """Return the first edit of each new medication and whether its insert would be `accepted`.

    Inserts are validated in order against a unique constraint on the first `length` characters of
    the medication name.
    """
    first_ids = updates.groupBy("medication_id").agg(
        F.min("update_id").alias("update_id")
    )
    first_ids = first_ids.join(medications, "medication_id", "left_anti").select(
        "update_id"
    )
    inserts = lookup_join(updates.drop("changed_at"), first_ids, "update_id").distinct()
    rules = replace(
        MEDICATIONS.rules, unique_prefixes=(UniquePrefix("medication_name", length),)
    )
    admission = admit_batches(
        medications, materialize(inserts), rules, batch="update_id"
    )
    accepted = admission.accepted_batches.withColumn("accepted", F.lit(True))
    return admission.offered.join(accepted, "update_id", "left").fillna(False)


def row_verdicts(intake: DataFrame, patients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add the `verdict` each `intake` row would get if inserted one at a time in arrival order.

    The verdict is the first that applies: `null_value`, `stored_key`, `unknown_room`,
    `repeated_key` (an earlier row with the same id was accepted), or `accepted`.
    """
    flagged = _with_has_room(intake, rooms)
    first_ids = (
        flagged.filter("has_room")
        .groupBy("patient_id")
        .agg(F.min("intake_id").alias("first"))
    )
    existing = patients.select("patient_id", F.lit(True).alias("is_stored"))
    verdict = (
        F.when(has_null(PATIENTS.rules.required), "null_value")
        .when(F.col("is_stored"), "stored_key")
        .when(F.col("has_room").isNull(), "unknown_room")
        .when(F.col("intake_id") > F.col("first"), "repeated_key")
        .otherwise(ACCEPTED)
    )
    joined = lookup_join(
        flagged, first_ids.join(existing, "patient_id", "full"), "patient_id", "left"
    )
    return joined.select(*intake.columns, verdict.alias("verdict"))


def upsert_verdicts(intake: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add the `verdict` each `intake` row would get in an upsert, which allows existing ids."""
    verdict = (
        F.when(has_null(PATIENTS.rules.required), "null_value")
        .when(F.col("has_room").isNull(), "unknown_room")
        .otherwise(ACCEPTED)
    )
    return _with_has_room(intake, rooms).select(
        *intake.columns, verdict.alias("verdict")
    )


def _with_has_room(intake: DataFrame, rooms: DataFrame) -> DataFrame:
    return intake.join(
        rooms.select("room_id", F.lit(True).alias("has_room")), "room_id", "left"
    )
