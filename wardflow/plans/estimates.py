"""Approximate aggregates from mergeable sketches: one scan, with bounded shuffle size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_date_strict

# 2**14 HLL registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error of each count is below 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def column_statistics(df: DataFrame) -> DataFrame:
    """Return exact `table_rows` and `null_rows` and approximate `distinct_values` per column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("table_rows"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("statistics")).select(
        F.inline("statistics")
    )


def rolling_patient_counts(bookings: DataFrame, days: int = 30) -> DataFrame:
    """Count bookings and approximate distinct patients in the `days` ending on each booked date."""
    return (
        bookings.dropna(subset=["patient_id", "visit_date"])
        .groupBy("visit_date")
        .agg(
            F.count("*").alias("bookings"),
            _distinct_sketch("patient_id").alias("patients"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("visit_date", "age").alias("visit_date"))
        .agg(
            F.sum("bookings").alias("n_bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("n_patients"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def duration_quantiles(visits: DataFrame) -> DataFrame:
    """Return monthly counts and approximate duration quantiles of visits with a valid date."""
    quantiles = F.percentile_approx(
        "visit_duration", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        visits.filter(F.col("visit_duration").isNotNull())
        .filter(parse_date_strict(F.col("visit_date")).isNotNull())
        .groupBy(F.substring("visit_date", 1, 7).alias("visit_month"))
        .agg(
            F.count("*").alias("n_visits"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def frequent_medications(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return medications with at least `min_share` of all request rows, with `estimated_rows`.

    The threshold is set 10% below `min_share` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    k = int(1 / threshold) + 1
    max_tracked = max(_MAX_ITEMS_TRACKED, 50 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("medication_id"), F.lit(k), F.lit(max_tracked)
    )
    return (
        requests.filter(F.col("medication_id").isNotNull())
        .agg(top_k.alias("busiest"), F.count("*").alias("traffic"))
        .select(F.inline("busiest").alias("medication_id", "estimated_rows"), "traffic")
        .filter(F.col("estimated_rows") >= threshold * F.col("traffic"))
        .drop("traffic")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because HLL skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
