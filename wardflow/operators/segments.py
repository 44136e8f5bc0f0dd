"""Skew-resistant window operations that stay parallel when a hot key dominates a table.

A window partitioned by key sends all rows of a key to one task. This module splits hot keys into
segments, which are ranges of the order column. Windows run within each segment, and state is
carried across boundaries by a summary table with one row per segment. Every other key forms a
single segment.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.session import get_shuffle_partitions, get_max_task_rows
from wardflow.workspace import materialize

SEGMENT_COLUMN = "_segment"

# Segments grow beyond `get_max_task_rows` rather than exceed this count. This bounds the number of
# hot keys, split points and per-key summary rows, regardless of table size.
MAX_SEGMENTS = 16_384
_SAMPLES_PER_SEGMENT = 200
# Below this row count, task startup overhead outweighs the processing time.
_MIN_TASK_ROWS = 10_000


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count targeting `get_max_task_rows`, or None if Spark's default suffices.

    Adaptive query execution sizes tasks by compressed bytes and never adds partitions. Narrow rows
    expand to ten times that size once they are sorted or hashed.
    """
    num_partitions = math.ceil(n_rows / max(get_max_task_rows(spark), _MIN_TASK_ROWS))
    default_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        min(num_partitions, max(MAX_SEGMENTS, get_shuffle_partitions(spark)))
        if num_partitions > default_partitions
        else None
    )


def spread(df: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition `df` by `keys`, using a partition count from `choose_num_partitions`."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


@dataclass(frozen=True)
class Segments:
    """A range partitioning plan for a table processed per `key` in ascending `order`.

    The split points (`cuts`) come from a sample and affect only load balancing, never the result.
    They can be planned on a materialized table, which is cheap to sample, and applied to DataFrames
    derived from it. `width` is the partition count, chosen from the size of that table.
    """

    key: str
    order: str
    hot_keys: tuple = ()
    cuts: tuple[float, ...] = ()
    heavy_copies: bool = False
    width: int | None = None

    @classmethod
    def plan(cls, df: DataFrame, key: str, order: str) -> "Segments":
        """Detect keys that exceed the per-task row limit and choose balanced split points."""
        n_rows = df.count()
        segments = cls._cut(df, n_rows, key, order)
        return replace(segments, width=choose_num_partitions(df.sparkSession, n_rows))

    @classmethod
    def _cut(cls, df: DataFrame, n_rows: int, key: str, order: str) -> "Segments":
        rows_per_segment = max(
            get_max_task_rows(df.sparkSession), math.ceil(n_rows / MAX_SEGMENTS)
        )
        if n_rows <= rows_per_segment:
            return cls(key, order)

        fraction = min(1.0, _SAMPLES_PER_SEGMENT / rows_per_segment)
        sample = materialize(
            df.select(key, order).sample(fraction, seed=0).hint("rebalance")
        )
        samples_per_segment = rows_per_segment * fraction
        hot_key_counts = dict(
            sample.groupBy(key)
            .count()
            .filter(F.col("count") > samples_per_segment)
            .collect()
        )
        if not hot_key_counts:
            return cls(key, order)

        n_segments = math.ceil(sum(hot_key_counts.values()) / samples_per_segment)
        probabilities = [i / n_segments for i in range(1, n_segments)]
        hot_sample = sample.filter(cls(key, order, tuple(hot_key_counts)).is_hot)
        splits = hot_sample.approxQuantile(order, probabilities, 0.1 / n_segments)
        distinct_splits = tuple(sorted(set(splits)))
        if not distinct_splits:
            return cls(key, order)
        return cls(
            key,
            order,
            tuple(hot_key_counts),
            distinct_splits,
            len(distinct_splits) < len(splits),
        )

    @cached_property
    def is_hot(self) -> Column:
        key = F.col(self.key)
        in_hot_keys = key.isin([value for value in self.hot_keys if value is not None])
        return in_hot_keys | key.isNull() if None in self.hot_keys else in_hot_keys

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the segment column if it is missing. Null order values go to the first segment."""
        if SEGMENT_COLUMN in df.columns:
            return df
        if not self.hot_keys:
            return df.withColumn(SEGMENT_COLUMN, F.lit(0))
        order_value = F.coalesce(
            F.when(self.is_hot, F.col(self.order).cast("double")), F.lit(-math.inf)
        )
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_place", outputCol=SEGMENT_COLUMN
        )
        bucketed = bucketizer.transform(df.withColumn("_place", order_value))
        segment = F.col(SEGMENT_COLUMN).cast("int").alias(SEGMENT_COLUMN, metadata={})
        return bucketed.select(*df.columns, segment)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that the rows of each segment are colocated.

        Split points cannot separate identical rows, so `df` is deduplicated first if duplicates
        would fill a partition.
        """
        df = df.distinct() if self.heavy_copies else df
        return spread(self.assign(df), self.width, *self._group)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if hot keys make the next step read it twice."""
        return materialize(df) if self.hot_keys else df

    def with_previous(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of `columns` from the key's previous row (lag), null on its first row."""
        return self._with_neighbor(df, output_col, F.struct(*columns), step=-1)

    def with_next(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of `columns` from the key's next row (lead), null on its last row."""
        return self._with_neighbor(df, output_col, F.struct(*columns), step=1)

    def with_total_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of `value` over the key's preceding rows, 0 on its first row."""

        def sum_preceding(column: Column, window: WindowSpec) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum(column).over(frame), F.lit(0))

        windowed = self._gathered(df).withColumn(
            output_col, sum_preceding(value, self._within)
        )
        if not self.hot_keys:
            return windowed
        joined = self._with_carry(
            windowed, df, F.sum(value), sum_preceding(F.col("_own"), self._across)
        )
        total = F.col(output_col) + F.coalesce("_carry", F.lit(0))
        return joined.withColumn(output_col, total).drop("_carry")

    def with_highest_so_far(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of `value` per key, including the current row and its ties."""
        return self.with_highest_of_each(df, {output_col: value})

    def with_highest_of_each(
        self, df: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Apply `with_highest_so_far` to several named `values` in one pass."""
        return self._with_highest(df, values, self._within)

    def with_highest_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum of `value` over the key's preceding rows, null on its first row."""
        preceding_rows = self._within.rowsBetween(Window.unboundedPreceding, -1)
        return self._with_highest(df, {output_col: value}, preceding_rows)

    def _with_highest(
        self, df: DataFrame, values: Mapping[str, Column], frame: WindowSpec
    ) -> DataFrame:
        running_max = {name: F.max(value).over(frame) for name, value in values.items()}
        windowed = self._gathered(df).withColumns(running_max)
        if not self.hot_keys:
            return windowed
        preceding_segments = self._across.rowsBetween(Window.unboundedPreceding, -1)
        segment_max = F.struct(
            *(F.max(value).alias(name) for name, value in values.items())
        )
        carry = F.struct(
            *(
                F.max(F.col("_own")[name]).over(preceding_segments).alias(name)
                for name in values
            )
        )
        combined_max = {
            name: F.greatest(name, F.col("_carry")[name]) for name in values
        }
        return (
            self._with_carry(windowed, df, segment_max, carry)
            .withColumns(combined_max)
            .drop("_carry")
        )

    def _with_neighbor(
        self, df: DataFrame, output_col: str, value: Column, step: int
    ) -> DataFrame:
        windowed = self._gathered(df).withColumn(
            output_col, F.lead(value, step).over(self._within)
        )
        if not self.hot_keys:
            return windowed
        boundary_value = (F.min_by if step > 0 else F.max_by)(
            value, F.struct(self.order)
        )
        joined = self._with_carry(
            windowed, df, boundary_value, F.lead("_own", step).over(self._across)
        )
        return joined.withColumn(output_col, F.coalesce(output_col, "_carry")).drop(
            "_carry"
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for windowing. A segment column implies it is already partitioned."""
        if self.width is None or SEGMENT_COLUMN in df.columns:
            return self.assign(df)
        return spread(self.assign(df), self.width, *self._group)

    def _with_carry(
        self, windowed: DataFrame, df: DataFrame, segment_agg: Column, carry: Column
    ) -> DataFrame:
        """Aggregate each hot segment as `_own`, derive `_carry` and join it to `windowed`."""
        carries = (
            self.assign(df)
            .filter(self.is_hot)
            .groupBy(self.key, SEGMENT_COLUMN)
            .agg(segment_agg.alias("_own"))
            .select(self.key, SEGMENT_COLUMN, carry)
            .toDF("_carry_key", "_carry_segment", "_carry")
        )
        same_key = F.col(self.key) == F.col("_carry_key")
        if None in self.hot_keys:
            same_key = F.col(self.key).eqNullSafe(F.col("_carry_key"))
        joined = windowed.join(
            carries,
            same_key & (F.col(SEGMENT_COLUMN) == F.col("_carry_segment")),
            "left",
        )
        return joined.drop("_carry_key", "_carry_segment")

    @property
    def _group(self) -> list[str]:
        return [self.key, SEGMENT_COLUMN] if self.hot_keys else [self.key]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(SEGMENT_COLUMN)
