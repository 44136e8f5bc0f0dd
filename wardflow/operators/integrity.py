"""Data integrity checks for table constraints. Every check aggregates before it shuffles."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.errors import IntegrityError
from wardflow.functions.text import collation_key, prefix
from wardflow.operators.joins import lookup_join, semi_join_by_key
from wardflow.operators.sets import union_by_name
from wardflow.schemas import ForeignKey, Constraints, Table, UniquePrefix


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def has_null(columns: Sequence[str]) -> Column:
    return any_of([F.col(name).isNull() for name in columns])


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `n_rows` and `null_rows` for each of `columns` in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
        )
        for name in columns
    ]
    return rows.agg(F.array(*column_stats).alias("counts")).select(F.inline("counts"))


def find_duplicate_keys(rows: DataFrame, key: str, *details: Column) -> DataFrame:
    """Return each duplicated non-null `key` with its `n_rows` and the aggregates in `details`."""
    key_counts = (
        rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("n_rows"), *details)
    )
    return key_counts.filter(F.col("n_rows") > 1)


def find_missing_parents(
    children: DataFrame, parents: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return each orphaned foreign key as `missing_id`, with its `n_rows`. Nulls are ignored."""
    return (
        children.dropna(subset=foreign_key.column)
        .groupBy(F.col(foreign_key.column).alias("missing_id"))
        .agg(F.count("*").alias("n_rows"))
        .join(
            parents.select(F.col(foreign_key.parent_key).alias("missing_id")),
            "missing_id",
            "left_anti",
        )
    )


def group_by_prefix(rows: DataFrame, column: str, lengths: Sequence[int]) -> DataFrame:
    """Group by prefix for each `prefix_length`, returning the minimum `prefix` and `n_rows`.

    Matching is case- and accent-insensitive. Exact matches are pre-aggregated so that the slower
    collation-aware comparison processes each distinct spelling only once.
    """
    return (
        rows.dropna(subset=column)
        .select(column, F.explode(F.lit(sorted(set(lengths)))).alias("prefix_length"))
        .groupBy(
            "prefix_length",
            prefix(F.col(column), F.col("prefix_length")).alias("spelling"),
        )
        .count()
        .groupBy("prefix_length", collation_key(F.col("spelling")))
        .agg(F.min("spelling").alias("prefix"), F.sum("count").alias("n_rows"))
        .select("prefix_length", "prefix", "n_rows")
    )


def colliding_prefixes(rows: DataFrame, constraint: UniquePrefix) -> DataFrame:
    """Return `prefix` and `n_rows` for each group that violates the unique prefix constraint."""
    prefix_counts = group_by_prefix(rows, constraint.column, [constraint.length])
    return prefix_counts.filter(F.col("n_rows") > 1).drop("prefix_length")


def require_valid_keys(rows: DataFrame, table: Table) -> None:
    """Raise `IntegrityError` on a null in a required column or a duplicate primary key."""
    required = table.rules.required
    key = table.rules.primary_key
    if not required and not key:
        return
    key_stats = rows.groupBy([key] if key else []).agg(
        F.count("*").alias("n_rows"), F.bool_or(has_null(required)).alias("has_null")
    )
    is_duplicate = F.col("n_rows") > 1 if key else F.lit(False)
    violation = key_stats.filter(is_duplicate | F.col("has_null")).first()
    if violation and violation.has_null:
        column = (
            count_nulls(rows, required)
            .filter(F.col("null_rows") > 0)
            .first()
            .column_name
        )
        raise IntegrityError(f"{table.name}.{column} is required but holds a null.")
    if violation:
        raise IntegrityError(
            f"{table.name}.{key} is the primary key but repeats {violation[key]}."
        )


def with_constraint_violations(
    incoming: DataFrame,
    existing: DataFrame,
    constraints: Constraints,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Validate `incoming` against `existing`, adding `reason` and `cause_id` (null if valid).

    Only the first violation is reported, in this order:

    - `not_null`: a required column is null.
    - `primary_key`: the key (`cause_id`) already exists or is duplicated in `incoming`.
    - `foreign_key`: the referenced key (`cause_id`) is missing from `parents`.
    - `unique_prefix`: an existing row, or an accepted row with a lower key, has the same prefix.
      `cause_id` is the key of that row.
    """
    key = constraints.primary_key
    if len(constraints.unique_prefixes) > bool(key):
        raise ValueError(
            "Single rows can be checked for one unique prefix, and only with a key."
        )
    df = incoming.withColumn(
        "_fault", F.when(has_null(constraints.required), _fault("not_null", None))
    )
    if key:
        conflicting_keys = (
            semi_join_by_key(existing, incoming, key)
            .select(key)
            .union(find_duplicate_keys(incoming, key)[[key]])
        )
        joined = lookup_join(
            df,
            conflicting_keys.distinct().withColumn("_match", F.col(key)),
            key,
            "left",
        )
        df = _flag_violation(
            joined, F.col("_match").isNotNull(), _fault("primary_key", key)
        )
    for constraint in constraints.foreign_keys:
        parent_keys = parents[constraint.parent].select(
            F.col(constraint.parent_key).alias("_match")
        )
        joined = df.join(
            parent_keys, F.col(constraint.column) == F.col("_match"), "left"
        )
        is_orphan = F.col(constraint.column).isNotNull() & F.col("_match").isNull()
        df = _flag_violation(
            joined, is_orphan, _fault("foreign_key", constraint.column)
        )
    for constraint in constraints.unique_prefixes:
        prefix_col = prefix(F.col(constraint.column), constraint.length).alias("_start")
        owners = _find_prefix_owners(
            existing, df.filter(F.col("_fault").isNull()), prefix_col, key
        )
        joined = lookup_join(df.select("*", prefix_col), owners, "_start", "left")
        df = _flag_violation(
            joined, F.col("_match") != F.col(key), _fault("unique_prefix", "_match")
        )
    return df.select(*incoming.columns, "_fault.*")


def _fault(reason: str, cause_column: str | None) -> Column:
    cause_id = (F.col(cause_column) if cause_column else F.lit(None)).cast("long")
    return F.struct(F.lit(reason).alias("reason"), cause_id.alias("cause_id"))


def _flag_violation(rows: DataFrame, condition: Column, violation: Column) -> DataFrame:
    return rows.withColumn(
        "_fault", F.coalesce("_fault", F.when(condition, violation))
    ).drop("_match")


def _find_prefix_owners(
    existing: DataFrame, incoming: DataFrame, prefix_col: Column, key: str
) -> DataFrame:
    """Map each prefix spelling to its owner's key, preferring existing rows, then lower keys."""
    candidates = [
        df.select(
            prefix_col, F.struct(F.lit(priority).alias("rank"), key).alias("claim")
        )
        for priority, df in enumerate((existing, incoming))
    ]
    spellings = (
        union_by_name(candidates)
        .dropna()
        .groupBy("_start")
        .agg(F.min("claim").alias("claim"))
    )
    spellings = spellings.withColumn("prefix", collation_key(F.col("_start")))
    owners = spellings.groupBy("prefix").agg(F.min("claim")[key].alias("_match"))
    return spellings.join(owners, "prefix").select("_start", "_match")
