"""Unsupervised probabilistic record linkage for patients, using the Fellegi-Sunter model.

Each field of a record pair is compared as equal, similar, different or missing. The u-probabilities
(agreement levels among non-matches) are estimated from random pairs. Equal values use the value's
term frequency instead, so a rare name carries more weight than a common one. The m-probabilities
(agreement levels among matches) are fitted by expectation-maximization on comparison pattern counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import birth_date
from wardflow.functions.text import bare_letters, fuzzy_blocking_keys
from wardflow.operators.blocks import link_to_first_in_block
from wardflow.operators.integrity import any_of
from wardflow.operators.joins import lookup_join, tiled_join
from wardflow.workspace import materialize, materialize_measured

MATCH_FIELDS = ("last_name", "first_name", "birth", "room", "gender")
AGREEMENT_LEVELS = ("missing", "different", "similar", "equal")
_MISSING, _DIFFERENT, _SIMILAR, _EQUAL = range(len(AGREEMENT_LEVELS))

# Sentinel values for a missing name.
_PLACEHOLDER_NAMES = ("unknown", "null", "none")
# Prior on the m-probabilities of different, similar and equal, as pseudo-counts totalling ten pairs.
_PRIOR_PAIR_COUNTS = np.array([0.5, 1.0, 8.5])
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class _MatchWeights:
    """Match weights. The log-odds are `base` + each field's weight in `levels` + `rarity`."""

    base: float
    levels: np.ndarray

    def probability(self) -> Column:
        log_odds = F.col("rarity") + round(self.base, 6)
        for field, weights in zip(MATCH_FIELDS, self.levels.round(6).tolist()):
            log_odds = log_odds + F.lit(weights)[F.col(field)]
        return 1 / (1 + F.exp(-log_odds))


def match_patients(patients: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return candidate pairs with per-field agreement levels, `match_probability` and `is_match`.

    Records share a block if they agree on any of:

    - birth date and one of last name, first name or room
    - both names and the year and month of birth
    - room and both names, one of which may be misspelled or truncated

    Exact duplicates are paired only with the earliest of their records. All other pairs within a
    block are scored. `patient_a` is the smaller id.
    """
    records, metrics = materialize_measured(_normalize(patients), records=F.count("*"))
    n_records = max(metrics["records"], 2)
    comparisons = _compare_pairs(_generate_candidate_pairs(records), records)
    comparisons = materialize(_with_rarity(comparisons, records, n_records))

    u_counts = _count_agreement_levels(
        _compare_pairs(_sample_random_pairs(records, n_records), records)
    )
    # Rounding rarity to integers keeps the collected patterns in the thousands for any table size.
    patterns = comparisons.groupBy(*MATCH_FIELDS, F.round("rarity")).count().collect()
    probability = _fit_weights(sorted(patterns), u_counts, n_records).probability()

    agreements = [
        F.lit(list(AGREEMENT_LEVELS))[F.col(field)].alias(f"{field}_agreement")
        for field in MATCH_FIELDS
    ]
    return comparisons.select(
        "patient_a",
        "patient_b",
        *agreements,
        probability.alias("match_probability"),
        (probability >= threshold).alias("is_match"),
    )


def _normalize(patients: DataFrame) -> DataFrame:
    """Normalize names to letters only and birth dates to `yyyy-MM-dd` (`yyyy-MM` without a day)."""
    raw_birth_date = F.col("date_of_birth")
    year_month = F.when(
        raw_birth_date.rlike(r"\A *[0-9]{4}-[0-9]{2} *\z"), F.trim(raw_birth_date)
    )
    normalized = patients.hint("rebalance").select(
        "patient_id",
        bare_letters(F.col("last_name")).alias("last_name"),
        bare_letters(F.col("first_name")).alias("first_name"),
        F.coalesce(birth_date(raw_birth_date).cast("string"), year_month).alias(
            "birth"
        ),
        F.col("room_id").alias("room"),
        F.substring(bare_letters(F.col("gender")), 1, 1).alias("gender"),
    )
    return normalized.replace(
        list(_PLACEHOLDER_NAMES), None, ["last_name", "first_name"]
    )


def _with_rarity(
    comparisons: DataFrame, records: DataFrame, n_records: int
) -> DataFrame:
    """Add `rarity`, the summed negative log relative frequency of the values a pair shares."""
    value_hashes = records.select(
        F.explode(
            F.array(*(_hash_field_value(field, F.col(field)) for field in MATCH_FIELDS))
        )
    )
    rarity = F.log(n_records / F.count("*")).alias("rarity")
    rarity_by_value = value_hashes.toDF("value").groupBy("value").agg(rarity)
    return (
        lookup_join(
            comparisons.withColumn("value", F.explode_outer("shared")),
            rarity_by_value,
            "value",
            "left",
        )
        .groupBy("patient_a", "patient_b", *MATCH_FIELDS)
        .agg(F.round(F.sum(F.coalesce("rarity", F.lit(0.0))), 6).alias("rarity"))
    )


def _hash_field_value(field: str, value: Column) -> Column:
    return F.xxhash64(F.lit(field), value)


def _blocking_keys() -> list[Sequence[Column]]:
    last_name, first_name, birth, room = map(F.col, MATCH_FIELDS[:4])
    birth_keys = [(birth, column) for column in (last_name, first_name, room)]
    fuzzy_keys = [
        (room, exact_name, name_key)
        for exact_name, fuzzy_name in ((last_name, first_name), (first_name, last_name))
        for name_key in (
            *fuzzy_blocking_keys(fuzzy_name),
            F.substring(fuzzy_name, 1, 3),
        )
    ]
    return [*birth_keys, (last_name, first_name, F.substring(birth, 1, 7)), *fuzzy_keys]


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    block_hashes = [
        F.when(
            ~any_of([column.isNull() for column in key_columns]),
            F.xxhash64(*key_columns),
        )
        for key_columns in _blocking_keys()
    ]
    blocked_records = records.withColumn(
        "blocks", F.array_distinct(F.array_compact(F.array(*block_hashes)))
    )
    duplicate_pairs = link_to_first_in_block(
        blocked_records.filter(F.size("blocks") > 0),
        "patient_id",
        [F.struct(*MATCH_FIELDS)],
    )
    duplicate_pairs = materialize(duplicate_pairs.toDF("patient_a", "patient_b"))

    deduplicated = blocked_records.join(
        duplicate_pairs, F.col("patient_id") == F.col("patient_b"), "left_anti"
    )
    block_members = deduplicated.select(
        F.explode("blocks").alias("block"), "patient_id"
    )
    multi_record_blocks = (
        block_members.groupBy("block").count().filter(F.col("count") > 1)
    )
    block_members = materialize(
        lookup_join(block_members, multi_record_blocks, "block", "left_semi")
    )
    pairs = tiled_join(
        *(
            block_members.toDF("block", id_column)
            for id_column in duplicate_pairs.columns
        ),
        "block",
    )
    return duplicate_pairs.union(
        pairs.filter("patient_a < patient_b").select(duplicate_pairs.columns).distinct()
    )


def _sample_random_pairs(records: DataFrame, n_records: int) -> DataFrame:
    """Sample pseudo-random record pairs by hash bucket, so that any agreement is coincidental."""
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(n_records // 2))
    pairs = records.groupBy(bucket).agg(
        F.min("patient_id").alias("patient_a"), F.max("patient_id").alias("patient_b")
    )
    return pairs.filter(F.col("patient_a") < F.col("patient_b")).select(
        "patient_a", "patient_b"
    )


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each pair's agreement level per field, with hashes of its equal values in `shared`."""
    for side in "ab":
        record_structs = records.select("patient_id", F.struct("*")).toDF(
            f"patient_{side}", side
        )
        pairs = pairs.join(record_structs, f"patient_{side}")
    levels, shared_hashes = [], []
    for field in MATCH_FIELDS:
        left = F.col(f"a.{field}")
        right = F.col(f"b.{field}")
        level = (
            F.when(left.isNull() | right.isNull(), _MISSING)
            .when(left == right, _EQUAL)
            .when(_is_similar(field, left, right), _SIMILAR)
            .otherwise(_DIFFERENT)
        )
        levels.append(level.alias(field))
        shared_hashes.append(F.when(left == right, _hash_field_value(field, left)))
    shared_column = F.array_compact(F.array(*shared_hashes)).alias("shared")
    return pairs.select("patient_a", "patient_b", *levels, shared_column)


def _is_similar(field: str, left: Column, right: Column) -> Column:
    """Check whether two unequal values differ only by one edit, a transposition or truncation."""
    if field in ("room", "gender"):
        return F.lit(False)
    edit_distance = F.levenshtein(left, right, 2)
    is_transposed = (edit_distance == 2) & (
        F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    )
    return (
        (edit_distance == 1)
        | is_transposed
        | left.startswith(right)
        | right.startswith(left)
    )


def _count_agreement_levels(comparisons: DataFrame) -> np.ndarray:
    """Count pairs by field and agreement level."""
    counts = np.zeros((len(MATCH_FIELDS), len(AGREEMENT_LEVELS)))
    for *levels, n_pairs in comparisons.groupBy(*MATCH_FIELDS).count().collect():
        counts[range(len(MATCH_FIELDS)), levels] += n_pairs
    return counts


def _fit_weights(patterns: list, u_counts: np.ndarray, n_records: int) -> _MatchWeights:
    """Fit match weights by EM. Each pattern is a row of agreement levels, rarity and pair count."""
    pattern_matrix = np.array(patterns, dtype=float).reshape(-1, len(MATCH_FIELDS) + 2)
    one_hot_levels = np.eye(len(AGREEMENT_LEVELS))[
        pattern_matrix[:, : len(MATCH_FIELDS)].astype(int)
    ]
    rarity = pattern_matrix[:, -2]
    n_pairs = pattern_matrix[:, -1]
    n_possible_pairs = n_records * (n_records - 1) / 2

    u_probabilities = _normalize_counts(u_counts[:, _DIFFERENT:] + 1)
    # The u-probability of equal values varies by pair and is already included in `rarity`.
    u_probabilities[:, -1] = 1.0
    level_weights = np.zeros_like(u_counts)
    # Initialize with pairs whose agreement would occur by chance for fewer than 1% of records.
    expected_matches = n_pairs * (rarity > np.log(100 * n_records))
    for _ in range(_EM_ITERATIONS):
        m_counts = np.einsum("p,pfl->fl", expected_matches, one_hot_levels)[
            :, _DIFFERENT:
        ]
        level_weights[:, _DIFFERENT:] = np.log(
            _normalize_counts(m_counts + _PRIOR_PAIR_COUNTS) / u_probabilities
        )
        log_prior = np.log((expected_matches.sum() + 1) / (n_possible_pairs + 1))
        log_odds = (
            log_prior + rarity + np.einsum("pfl,fl->p", one_hot_levels, level_weights)
        )
        expected_matches = n_pairs / (1 + np.exp(-log_odds))
    return _MatchWeights(float(log_prior), level_weights)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)
