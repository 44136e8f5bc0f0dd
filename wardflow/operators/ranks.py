"""Exact ranks and order statistics, without sorting or holding a whole column in one task."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.operators.segments import Segments
from wardflow.workspace import materialize, materialize_measured, release

_BITS_PER_PASS = 13
# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive, zero-based global row numbers in `order_by` order. Ties are arbitrary.

    Each task numbers one sorted range partition, then a per-partition offset is applied. A
    materialized unique ID acts as a tiebreaker, so the sort can distribute even identical rows.
    """
    row_id = F.monotonically_increasing_id()
    df_with_ids = materialize(df.withColumn(output_col, row_id))
    sorted_df = materialize(
        df_with_ids.orderBy(*order_by, output_col).withColumn(output_col, row_id)
    )
    release(df_with_ids)
    sorted_df = sorted_df.withColumn("_task", F.shiftright(output_col, _ROW_BITS))
    partition_stats = sorted_df.groupBy("_task").agg(
        F.min(output_col).alias("first"), F.count("*").alias("n_rows")
    )
    preceding_rows = F.sum("n_rows").over(Window.orderBy("_task")) - F.col("n_rows")
    offsets = partition_stats.select(
        "_task", (preceding_rows - F.col("first")).alias("_shift")
    )
    joined = sorted_df.join(F.broadcast(offsets), "_task")
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_task", "_shift"
    )


def quantile_boundaries(df: DataFrame, column: str, n_quantiles: int) -> list[int]:
    """Return the exact, inclusive upper bound of each quantile of a non-null integer column.

    Of N rows, the k-th in ascending order (zero-based) belongs to quantile `n_quantiles * k // N`.
    An empty quantile repeats the previous boundary, and an empty table returns an empty list.

    Uses radix selection: each pass builds a histogram of the next bits and refines only the buckets
    that contain a boundary. A pass collects a few thousand counts per quantile, and five passes
    resolve any 64-bit value.
    """
    df, stats = materialize_measured(
        df.select(column),
        n_rows=F.count("*"),
        lowest=F.min(column),
        highest=F.max(column),
    )
    n_rows = stats["n_rows"]
    min_value = stats["lowest"]
    max_value = stats["highest"]
    if not n_rows:
        return []

    ranks = [-(-i * n_rows // n_quantiles) for i in range(1, n_quantiles)]
    buckets: list[int | None] = [None] * len(ranks)
    shift = max(1, (max_value - min_value).bit_length())
    while shift and ranks:
        prev_shift, shift = shift, max(0, shift - _BITS_PER_PASS)
        bucket = F.shiftright(F.col(column).cast("long"), shift)
        histogram = sorted(df.groupBy(bucket).count().collect())
        for i, parent in enumerate(buckets):
            child_buckets = (
                row
                for row in histogram
                if parent in (None, row[0] >> (prev_shift - shift))
            )
            buckets[i], ranks[i] = _find_rank(child_buckets, ranks[i])
        df = df.filter(bucket.isin(buckets))
    return [*buckets, max_value]


def quantile_bucket(column: str, boundaries: Sequence[int]) -> Column:
    """Return the zero-based index of the quantile that contains the value of `column`."""
    return sum(
        ((F.col(column) > boundary).cast("int") for boundary in boundaries[:-1]),
        F.lit(0),
    )


def _find_rank(histogram: Iterable[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the bucket that contains the one-based `rank`, and the rank within that bucket."""
    for bucket, count in histogram:
        if rank <= count:
            return bucket, rank
        rank -= count
    raise ValueError("The rank lies beyond the histogram.")


def exact_medians(df: DataFrame, segments: Segments) -> DataFrame:
    """Return the exact `median` of `segments.order` and `n_rows` for each `segments.key`.

    For an even count, the two middle values are averaged. Callers must filter out null values.
    """
    key, value_col = segments.key, segments.order
    histogram = segments.reusable(df.groupBy(key, value_col).count())
    totals = histogram.groupBy(key).agg(F.sum("count").alias("n_rows"))
    cumulative_counts = lookup_join(
        segments.with_total_before(histogram, "below", F.col("count")), totals, key
    )
    n_rows = F.col("n_rows")
    is_middle_value = n_rows.between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("count"))
    )
    return (
        cumulative_counts.filter(is_middle_value)
        .groupBy(key)
        .agg(F.avg(value_col).alias("median"), F.max(n_rows).alias("n_rows"))
    )
