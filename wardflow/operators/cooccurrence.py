"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Generating all pairs in a basket is quadratic, and one basket may contain most items. This module
uses the prefix filter from set-similarity joins instead (Chaudhuri, Ganti and Kaushik, 2006). With
a minimum support of s, an item's s - 1 largest baskets form its suffix and the rest its prefix. Two
items that share s baskets must share one that is in both prefixes, so candidates are generated from
the prefixes only, and the largest baskets generate none. The suffix baskets are then verified by
lookup for each candidate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join, tiled_join
from wardflow.workspace import materialize


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, is_first: Column | None = None
) -> DataFrame:
    """Return `item_a`, `item_b`, `n_both`, `n_a` and `n_b` from distinct (`basket`, `item`) rows.

    By default `item_a` is the smaller item. If `is_first`, a predicate on `item`, is given, only
    pairs where `item_a` satisfies it and `item_b` does not are counted. `basket_items` is read
    several times, so it should be materialized.
    """
    items = materialize(_frequent_items(basket_items, min_baskets))
    is_in_suffix = F.array_contains(F.col("largest.basket"), F.col("basket"))
    prefix_df = materialize(
        basket_items.join(items, "item").filter(~is_in_suffix).select("basket", "item")
    )

    candidates = (
        _generate_basket_pairs(prefix_df, is_first)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("n_kept"))
        .join(items.toDF("item_a", "n_a", "largest_a"), "item_a")
        .join(items.toDF("item_b", "n_b", "largest_b"), "item_b")
    )

    # Probe with the item whose suffix starts at the smaller basket. Every shared basket below that
    # point is already counted, and all other shared baskets are in that item's suffix.
    use_suffix_a = F.array_min("largest_a") <= F.array_min("largest_b")
    suffix_baskets = F.when(use_suffix_a, F.col("largest_a.basket")).otherwise(
        F.col("largest_b.basket")
    )
    pair_columns = ["item_a", "item_b", "n_a", "n_b", "n_kept"]
    probes = candidates.select(
        *pair_columns,
        F.explode_outer(suffix_baskets).alias("basket"),
        F.when(use_suffix_a, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
    )
    return (
        probes.join(
            basket_items.withColumn("is_shared", F.lit(True)),
            ["basket", "item"],
            "left",
        )
        .filter(F.col("is_shared") | (F.col("n_kept") >= min_baskets))
        .groupBy(*pair_columns)
        .agg((F.col("n_kept") + F.count("is_shared")).alias("n_both"))
        .filter(F.col("n_both") >= min_baskets)
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )


def _generate_basket_pairs(prefix_df: DataFrame, is_first: Column | None) -> DataFrame:
    def join_on_basket(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        sides = left_df.toDF("basket", "item_a"), right_df.toDF("basket", "item_b")
        return tiled_join(*sides, "basket")

    if is_first is None:
        return join_on_basket(prefix_df, prefix_df).filter(
            F.col("item_a") < F.col("item_b")
        )
    return join_on_basket(prefix_df.filter(is_first), prefix_df.filter(~is_first))


def _frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each `item` that meets `min_baskets`, with its basket count and suffix (`largest`)."""
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    # Spark also applies this limit before the shuffle, so a popular item shuffles few rows.
    largest_baskets = (
        lookup_join(basket_items, basket_sizes, "basket")
        .withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") < min_baskets)
        .groupBy("item")
        .agg(F.collect_list(F.struct("size", "basket")).alias("largest"))
    )
    return (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .join(largest_baskets, "item", "left")
        .withColumn("largest", F.coalesce("largest", F.array()))
    )
