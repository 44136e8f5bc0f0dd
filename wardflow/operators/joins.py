"""Skew-resistant joins that stay parallel when a hot key dominates a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.sets import union_by_name
from wardflow.session import get_shuffle_partitions

TILE_ROWS = 512
BLOOM_FILTER_WORDS = 2**20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` many-to-one to a lookup that was just aggregated or joined on the same key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. The rebalance hint stops Spark from reusing the lookup's existing partitioning.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def semi_join_by_key(large_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `large_df` to the rows whose `key` occurs in `keys_df`.

    An outer join from a small table to a large one shuffles the entire large table, because the
    preserved side cannot be broadcast. Here Spark can broadcast the keys and only scan `large_df`.
    """
    return large_df.join(keys_df.select(key).distinct(), key, "left_semi")


def bloom_filter_by_key(wide_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `wide_df` with a Bloom filter of the keys in `keys_df`, without shuffling it.

    All matching rows are kept, along with a few false positives. The broadcast is capped at
    `BLOOM_FILTER_WORDS` words regardless of the key count, so the false positive rate climbs
    beyond roughly ten million keys.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return wide_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread hot keys across tasks.

    The cross product of a hot key is split into tiles of about `tile_rows` by `tile_rows` distinct
    rows, which are joined independently. Other keys fit in one tile and are not replicated.
    """

    def count_salt_buckets(side: str) -> Column:
        return F.greatest(F.ceil(F.count(side) / tile_rows), F.lit(1)).alias(
            f"{side}_strips"
        )

    tagged_keys = [
        left.select(key, F.lit(1).alias("_left")),
        right.select(key, F.lit(1).alias("_right")),
    ]
    hot_keys = (
        union_by_name(tagged_keys)
        .groupBy(key)
        .agg(count_salt_buckets("_left"), count_salt_buckets("_right"))
        .filter((F.col("_left_strips") > 1) | (F.col("_right_strips") > 1))
    )
    join_keys = [key, "_left", "_right"]

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"{side}_strips", F.lit(1)) for side in (this_side, other_side)
        )
        salted = lookup_join(df, hot_keys, key, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), n_salts).alias(this_side),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(other_side),
        )
        # Use a fixed partition count, since AQE sizes tasks by their input, not their output.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


def as_of_join(
    df: DataFrame, history: DataFrame, *, key: str, day: str, value: str, name: str
) -> DataFrame:
    """Add `name`, a struct of the key's latest `day` and `value` in `history` as of the row's day.

    Same-day ties resolve to the highest value, and the struct is null if there is no match. The
    window runs over one row per key and calendar day, so it is unaffected by key skew.
    """
    history_record = F.when(F.col(value).isNotNull(), F.struct(day, value))
    running_window = (
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = (
        union_by_name([history.select(key, day, value), df.select(key, day)])
        .groupBy(key, day)
        .agg(F.max(value).alias(value))
        .select(
            key,
            day,
            F.last(history_record, ignorenulls=True).over(running_window).alias(name),
        )
    )
    return df.join(timeline, [key, day], "left")
