"""Validate insert batches against table constraints, as if they were applied sequentially.

Each batch is accepted or rejected atomically, and a rejected batch reserves no unique values. Most
violations are independent of other batches and are detected for all batches at once. Order matters
only when otherwise valid batches claim the same unique value, so only those conflicts are resolved
sequentially.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import collation_key, prefix
from wardflow.operators.integrity import any_of, has_null
from wardflow.operators.joins import lookup_join, semi_join_by_key
from wardflow.operators.sets import union_by_name
from wardflow.schemas import ForeignKey, Constraints
from wardflow.workspace import materialize, materialize_measured

_KEY = "_key"
_OUTCOME_SCHEMA = pa.schema(
    {"batch": pa.int64(), "claim": pa.string(), "wins": pa.bool_()}
)
_OUTCOMES_PER_BATCH = 65_536


@dataclass(frozen=True)
class AdmissionResult:
    """The result of validating insert batches. `accepted_batches` holds the accepted batch ids."""

    offered: DataFrame
    accepted_batches: DataFrame
    verdicts: DataFrame

    @property
    def accepted_rows(self) -> DataFrame:
        return self._offered_rows("left_semi")

    @property
    def refused_rows(self) -> DataFrame:
        return self._offered_rows("left_anti")

    def _offered_rows(self, how: str) -> DataFrame:
        batches = self.accepted_batches
        return self.offered.join(batches, batches.columns, how).select(
            self.offered.columns
        )


def admit_batches(
    stored: DataFrame,
    incoming: DataFrame,
    rules: Constraints,
    *,
    batch: str,
    parents: Mapping[str, DataFrame] | None = None,
    check_foreign_keys: bool = True,
) -> AdmissionResult:
    """Validate `incoming` against `rules` and the `stored` rows, in ascending `batch` order.

    `parents` maps names to the tables that foreign keys reference. The verdicts have one row per
    batch: `n_rows`, `null_rows`, `duplicate_rows`, `orphan_rows` and `accepted`. A row is a
    duplicate if its primary key or unique prefix is already stored, is repeated within its batch,
    or appears in an earlier accepted batch.
    """
    unique_keys = _unique_key_columns(rules)
    rows = incoming.withColumns({**unique_keys, "_null": has_null(rules.required)})
    rows = rows.withColumns({"_orphan": F.lit(False), "_duplicate": F.lit(False)})
    for foreign_key in rules.foreign_keys if check_foreign_keys else ():
        rows = _flag_orphans(rows, foreign_key, parents or {})
    for key_name, key_expr in unique_keys.items():
        key_column = key_expr.alias(key_name)
        rows = _flag_duplicates(
            rows, stored.select(key_column), incoming.select(batch, key_column)
        )
    flags = ("_null", "_orphan", "_duplicate")
    rows = materialize(
        rows.select(F.col(batch).cast("long").alias("batch"), *unique_keys, *flags)
    )

    accepted_batches = materialize(_select_accepted_batches(rows, list(unique_keys)))
    verdicts = _build_batch_verdicts(rows, accepted_batches, list(unique_keys))
    return AdmissionResult(
        incoming,
        accepted_batches.toDF(batch),
        verdicts.withColumnRenamed("batch", batch),
    )


def _unique_key_columns(rules: Constraints) -> dict[str, Column]:
    """Return the key expression of each unique constraint, by internal column name."""
    unique_keys = {_KEY: F.col(rules.primary_key)} if rules.primary_key else {}
    for index, rule in enumerate(rules.unique_prefixes):
        unique_keys[f"_prefix_{index}"] = collation_key(
            prefix(F.col(rule.column), rule.length)
        )
    return unique_keys


def _flag_orphans(
    rows: DataFrame, foreign_key: ForeignKey, parents: Mapping[str, DataFrame]
) -> DataFrame:
    if foreign_key.parent not in parents:
        raise ValueError(
            f"Checking {foreign_key.column} needs the table {foreign_key.parent} among the parents."
        )
    parent_keys = (
        parents[foreign_key.parent]
        .select(foreign_key.parent_key, F.lit(True))
        .toDF(foreign_key.column, "_found")
    )
    is_orphan = F.col(foreign_key.column).isNotNull() & F.col("_found").isNull()
    joined = rows.join(parent_keys, foreign_key.column, "left")
    return joined.withColumn("_orphan", F.col("_orphan") | is_orphan).drop("_found")


def _flag_duplicates(
    rows: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Flag rows whose value for one unique key is already stored or repeated within their batch.

    `stored` has only the key column, and `incoming` has the batch and key columns.
    """
    [key_name] = stored.columns
    existing_keys = semi_join_by_key(stored, incoming, key_name).distinct()
    repeated_keys = (
        incoming.dropna()
        .groupBy(incoming.columns)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    for duplicate_keys in (existing_keys, repeated_keys):
        rows = lookup_join(
            rows,
            duplicate_keys.withColumn("_found", F.lit(True)),
            duplicate_keys.columns,
            "left",
        )
        rows = rows.withColumn("_duplicate", F.coalesce("_found", "_duplicate")).drop(
            "_found"
        )
    return rows


def _select_accepted_batches(rows: DataFrame, key_names: list[str]) -> DataFrame:
    has_violation = F.col("_null") | F.col("_orphan") | F.col("_duplicate")
    batch_flags = rows.groupBy("batch").agg(F.bool_or(has_violation).alias("is_faulty"))
    valid_batches = batch_flags.filter(~F.col("is_faulty")).select("batch")
    if not key_names:
        return valid_batches

    candidates = lookup_join(rows, valid_batches, "batch", "left_semi")
    claims = union_by_name(
        _find_conflicting_claims(candidates, key_name) for key_name in key_names
    )
    return valid_batches.join(_find_rejected_batches(claims), "batch", "left_anti")


def _find_conflicting_claims(candidates: DataFrame, key_name: str) -> DataFrame:
    """Return `batch`, `claim` and the earliest batch (`first`) for keys found in several batches.

    Equal key values share one `claim` id, which is deterministic across task retries.
    """
    canonical_key = F.min(F.hex(F.col(key_name).cast("string").cast("binary")))
    conflicting_keys = (
        candidates.dropna(subset=key_name)
        .groupBy(key_name)
        .agg(
            F.concat_ws(":", F.lit(key_name), canonical_key).alias("claim"),
            F.min("batch").alias("first"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") > 1)
    )
    return lookup_join(candidates, conflicting_keys, key_name).select(
        "batch", "claim", "first"
    )


def _find_rejected_batches(claims: DataFrame) -> DataFrame:
    """Return the batches that conflict with an earlier accepted batch.

    Claims are range-partitioned by batch, and each task resolves the batches that do not depend on
    an earlier partition. Batches that conflict with an accepted one are then rejected across all
    partitions, and the rest go to the next iteration. Each iteration resolves at least the entire
    first partition and every batch that is the earliest for all of its claims.
    """
    rejected_dfs = []
    while True:
        sorted_claims = claims.repartitionByRange("batch").sortWithinPartitions("batch")
        outcomes, metrics = materialize_measured(
            sorted_claims.mapInArrow(
                _resolve_claims_in_range, "batch long, claim string, wins boolean"
            ),
            undecided=F.count_if(F.col("wins").isNull()),
        )
        rejected_dfs.append(outcomes.filter(~F.col("wins")).select("batch"))
        if not metrics["undecided"]:
            return union_by_name(rejected_dfs)

        unresolved_claims = outcomes.filter(F.col("wins").isNull()).drop("wins")
        rejected_claims = unresolved_claims.join(
            outcomes.filter("wins").select("claim"), "claim", "left_semi"
        )
        rejected_dfs.append(materialize(rejected_claims.select("batch").distinct()))
        remaining_claims = unresolved_claims.join(
            rejected_dfs[-1], "batch", "left_anti"
        )
        first_batches = remaining_claims.groupBy("claim").agg(
            F.min("batch").alias("first")
        )
        claims = lookup_join(remaining_claims, first_batches, "claim").select(
            "batch", "claim", "first"
        )


def _resolve_claims_in_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each claim in a sorted partition with whether its batch `wins` (null if unresolved)."""
    rows = (
        row
        for record_batch in batches
        for row in zip(*(c.to_pylist() for c in record_batch.columns))
    )
    accepted_claims = set()
    unresolved_claims = set()
    outcomes = []
    range_start = None
    for batch, group in groupby(rows, itemgetter(0)):
        range_start = batch if range_start is None else range_start
        first_batch_by_claim = {claim: first_batch for _, claim, first_batch in group}
        if not accepted_claims.isdisjoint(first_batch_by_claim):
            is_accepted = False
        elif min(
            first_batch_by_claim.values()
        ) < range_start or not unresolved_claims.isdisjoint(first_batch_by_claim):
            is_accepted = None
            unresolved_claims.update(first_batch_by_claim)
        else:
            is_accepted = True
            accepted_claims.update(first_batch_by_claim)
        outcomes += ((batch, claim, is_accepted) for claim in first_batch_by_claim)
        if len(outcomes) >= _OUTCOMES_PER_BATCH:
            yield pa.record_batch([*zip(*outcomes)], _OUTCOME_SCHEMA)
            outcomes = []
    if outcomes:
        yield pa.record_batch([*zip(*outcomes)], _OUTCOME_SCHEMA)


def _build_batch_verdicts(
    rows: DataFrame, accepted_batches: DataFrame, key_names: list[str]
) -> DataFrame:
    accepted_rows = rows.join(accepted_batches, "batch", "left_semi")
    duplicate_conditions = [F.col("_duplicate")]
    for key_name in key_names:
        rows = rows.join(
            accepted_rows.select(key_name, F.col("batch").alias(f"{key_name}_owner")),
            key_name,
            "left",
        )
        duplicate_conditions.append(F.col(f"{key_name}_owner") < F.col("batch"))
    violations = {
        "null_rows": F.col("_null"),
        "duplicate_rows": any_of(duplicate_conditions),
        "orphan_rows": F.col("_orphan"),
    }
    batch_counts = rows.groupBy("batch").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(flag).alias(name) for name, flag in violations.items()),
    )
    return batch_counts.withColumn("accepted", F.greatest(*violations) == 0)
