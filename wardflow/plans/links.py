"""Link tables that associate patients with their visits, diagnoses and medications.

A link table contains `patient_id` and the key of its target table. Links come from two sources:
the many-to-many `patient_links` table, and the legacy convention that a record belongs to the
patient with the same id.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.sets import union_by_name

VISIT = "visit"
DIAGNOSIS = "diagnosis"
MEDICATION = "medication"
TARGET_KEYS = {
    VISIT: "visit_id",
    DIAGNOSIS: "diagnoses_id",
    MEDICATION: "medication_id",
}
TARGET_JOIN_KEYS = ["link_kind", "target_id"]


def filter_by_kind(patient_links: DataFrame, kind: str) -> DataFrame:
    """Return the link table for one kind, keeping duplicates."""
    filtered = patient_links.filter(F.col("link_kind") == kind)
    return filtered.select("patient_id", F.col("target_id").alias(TARGET_KEYS[kind]))


def by_equal_id(
    patients: DataFrame, records: DataFrame, kind: str, details: Sequence[str] = ()
) -> DataFrame:
    """Link each patient to the record with the same id, including the `details` columns."""
    target_key = TARGET_KEYS[kind]
    joined = patients.join(records, F.col("patient_id") == F.col(target_key))
    return joined.select("patient_id", target_key, *details)


def union_targets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the target tables, keyed by `TARGET_JOIN_KEYS`, so that one join covers all kinds."""
    return union_by_name(
        df.withColumnRenamed(TARGET_KEYS[kind], "target_id").withColumn(
            "link_kind", F.lit(kind)
        )
        for kind, df in tables.items()
    )


def counts_by_kind() -> list[Column]:
    """Return aggregate expressions that count `patient_links` rows by kind."""
    aliases = {VISIT: "n_visits", DIAGNOSIS: "n_diagnoses", MEDICATION: "n_medications"}
    return [
        F.count_if(F.col("link_kind") == kind).alias(name)
        for kind, name in aliases.items()
    ]
