"""Standardize condition names by mapping rare misspellings to their common spelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import label, fuzzy_blocking_keys
from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize


def condition_spelling() -> Column:
    """Extract the condition from `diagnosis_result` (`<condition>` or `<condition>: <notes>`)."""
    return label(F.substring_index("diagnosis_result", ":", 1))


def standardize_condition_names(diagnoses: DataFrame, ratio: float = 5.0) -> DataFrame:
    """Return each `spelling` with its `n_diagnoses` and standardized `condition_name`.

    A spelling maps to its most frequent neighbor if that is at least `ratio` times as frequent,
    and otherwise to itself. Ties go to the lexicographically smallest. Neighbors differ by one
    insertion, deletion, substitution or adjacent transposition.

    No pairwise comparison is needed: all spellings that match a wildcard pattern are neighbors, so
    a min aggregation finds the best one.
    """
    if ratio <= 1:
        raise ValueError(
            "Only a more common spelling can correct one, so the ratio must exceed 1."
        )
    spellings = diagnoses.select(condition_spelling().alias("spelling")).dropna()
    counts = spellings.groupBy("spelling").agg(F.count("*").alias("n_diagnoses"))
    counts = materialize(counts.withColumn("number", F.monotonically_increasing_id()))
    patterns = materialize(_wildcard_patterns(_filter_match_candidates(counts, ratio)))

    # Same-length spellings of a pattern differ only in `order`, so the text need not be shuffled.
    rank = F.struct((-F.col("n_diagnoses")).alias("rarity"), "order", "number")
    best_matches = patterns.groupBy("pattern", "length").agg(F.min(rank).alias("best"))
    candidates = lookup_join(patterns, best_matches.drop("length"), "pattern")
    candidates = candidates.filter(
        -F.col("best.rarity") >= ratio * F.col("n_diagnoses")
    )
    name_lookup = counts.select(
        F.col("number").alias("offered"), F.col("spelling").alias("name")
    )
    corrections = (
        candidates.select(
            "number", "best.rarity", F.col("best.number").alias("offered")
        )
        .distinct()
        .join(name_lookup, "offered")
        .groupBy("number")
        .agg(F.min(F.struct("rarity", "name"))["name"].alias("condition_name"))
    )
    corrected = counts.join(corrections, "number", "left").drop("number")
    return corrected.withColumn(
        "condition_name", F.coalesce("condition_name", "spelling")
    )


def _filter_match_candidates(counts: DataFrame, ratio: float) -> DataFrame:
    """Prune spellings by blocking key, since pattern generation is quadratic in string length."""
    count = F.col("n_diagnoses")
    members = counts.withColumn(
        "block", F.explode(F.array(*fuzzy_blocking_keys(F.col("spelling"))))
    )
    blocks = members.groupBy("block").agg(
        F.min(count).alias("least"), F.max(count).alias("most")
    )
    may_be_typo = F.col("most") >= ratio * count
    may_be_correction = count >= ratio * F.col("least")
    candidates = lookup_join(members, blocks, "block").filter(
        may_be_typo | may_be_correction
    )
    return candidates.select(counts.columns).distinct()


def _wildcard_patterns(counts: DataFrame) -> DataFrame:
    """Generate insertion, substitution and transposition patterns at each spelling position."""
    spelling = F.col("spelling")
    position = F.col("at")

    def build_pattern(n_replaced: int, middle: Column) -> Column:
        prefix = F.left(spelling, position)
        suffix = F.substr(spelling, position + n_replaced + 1)
        parts = {
            "head": F.xxhash64(prefix),
            "middle": middle,
            "tail": F.xxhash64(suffix),
        }
        pattern = F.struct(*(part.alias(name) for name, part in parts.items()))
        return F.when(position + n_replaced <= F.length(spelling), pattern)

    bigram = F.substring(spelling, position + 1, 2)
    wildcard = F.lit("")
    sorted_bigram = F.least(bigram, F.reverse(bigram))
    patterns = (
        build_pattern(0, wildcard),
        build_pattern(1, wildcard),
        build_pattern(2, sorted_bigram),
    )
    exploded = counts.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(spelling)))
    )
    return exploded.select(
        "number",
        "n_diagnoses",
        F.length(spelling).alias("length"),
        bigram.alias("order"),
        F.explode(F.array_compact(F.array(*patterns))).alias("pattern"),
    )
