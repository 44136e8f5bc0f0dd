"""Queries over the nurse supervisor hierarchy.

A nurse without a supervisor is a root, at level 1. Nurses unreachable from any root, because of an
unknown supervisor or a cycle, are excluded everywhere except in `defects`, which reports the cause.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.forest import Forest


def levels(nurses: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Add each nurse's `level`. Raise `DepthLimitError` if there are over `max_depth` levels."""
    node_levels = (
        _build_supervisor_forest(nurses, max_depth)
        .rooted()
        .select("node", F.col("depth") + 1)
    )
    return nurses.join(node_levels.toDF("nurse_id", "level"), "nurse_id")


def chain_of_command(nurses: DataFrame) -> DataFrame:
    """Return each nurse-superior pair with its distance and whether the superior is the root."""
    return (
        _build_supervisor_forest(nurses)
        .ancestors()
        .toDF("nurse_id", "superior_id", "distance", "is_root")
    )


def span_of_control(nurses: DataFrame) -> DataFrame:
    """Count the direct reports, total reports, levels and departments in each nurse's subtree."""
    subtrees = _build_supervisor_forest(nurses).subtrees(
        _department_memberships(nurses)
    )
    return subtrees.toDF(
        "nurse_id", "direct_reports", "all_reports", "levels_below", "n_departments"
    )


def lowest_common_supervisors(nurses: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the lowest common ancestor of each department's nurses, which may be one of them."""
    members = _department_memberships(
        nurses.join(departments, "department_id", "left_semi")
    )
    ancestors = (
        _build_supervisor_forest(nurses)
        .common_ancestors(members)
        .withColumn("depth", F.col("depth") + 1)
    )
    return ancestors.toDF(
        "department_id", "n_nurses", "common_supervisor_id", "supervisor_level"
    )


def defects(nurses: DataFrame) -> DataFrame:
    """Return nurses unreachable from any root, with the dangling reference or cycle above them."""
    return (
        _build_supervisor_forest(nurses)
        .defects()
        .toDF("nurse_id", "defect", "origin_id", "distance")
    )


def _build_supervisor_forest(nurses: DataFrame, max_depth: int | None = None) -> Forest:
    return Forest.climb(nurses, "nurse_id", "supervisor_id", max_depth)


def _department_memberships(nurses: DataFrame) -> DataFrame:
    return nurses.select(
        F.col("nurse_id").alias("node"), F.col("department_id").alias("group")
    )
