"""Tests for the smaller operators against brute-force reference results."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.awkward import LONG_MAX, LONG_MIN
from tests.support import (
    row_multiset,
    create_df,
    get_physical_plan,
    create_session_with_conf,
)
from wardflow.operators import changes, cooccurrence, joins, ranks
from wardflow.operators.components import connected_components
from wardflow.operators.filters import where_equal
from wardflow.operators.segments import Segments
from wardflow.session import SKEW_JOIN_SETTINGS


def test_connected_components_handles_paths_stars_cliques_and_self_loops(
    either_session,
):
    nodes = random.Random(4).sample(range(-500, 500), 160)
    groups = [nodes[:100], [LONG_MAX, *nodes[100:150]], [LONG_MIN, *nodes[150:]]]
    edges = list(zip(groups[0], groups[0][1:]))
    edges += [(groups[1][0], node) for node in groups[1]]
    edges += list(combinations(groups[2], 2)) * 2
    result_df = connected_components(
        create_df(either_session, "one long, other long", [*edges, (900, 900)])
    )
    assert row_multiset(result_df) == row_multiset(
        [(node, min(group), len(group)) for group in groups for node in group]
    )


@pytest.mark.parametrize(
    ("min_baskets", "by_parity"), [(1, False), (3, False), (4, True)]
)
def test_frequent_pairs(spark, min_baskets, by_parity):
    rng = random.Random(min_baskets)
    baskets = {
        basket_id: rng.sample(range(30), rng.choice([1, 2, 3, 5, 20]))
        for basket_id in range(40)
    }
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        (a, b)
        for items in baskets.values()
        for a in items
        for b in items
        if (a % 2 == 0 and b % 2 == 1 if by_parity else a < b)
    )
    basket_items = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ]
    is_first = F.col("item") % 2 == 0 if by_parity else None
    result_df = cooccurrence.frequent_pairs(
        create_df(spark, "basket long, item long", basket_items), min_baskets, is_first
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_frequent_pairs_counts_large_baskets_without_enumerating_all_pairs(spark):
    items_df = spark.range(200_000).withColumnRenamed("id", "item")
    basket_ids = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("item") / 2))
    result_df = cooccurrence.frequent_pairs(
        items_df.withColumn("basket", F.explode(basket_ids)), 3
    )
    summary_df = result_df.groupBy(F.col("item_b") - F.col("item_a"), "n_both").count()
    assert row_multiset(summary_df) == row_multiset([(1, 3, 100_000)])


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = create_df(
        spark,
        "key long, a long",
        [(1, n) for n in range(60)] + [(2, 0), (2, 0), (3, 0), (None, 0)],
    )
    right_df = create_df(
        spark,
        "key long, b long",
        [(1, n) for n in range(45)] + [(2, 5), (4, 0), (None, 0)],
    )
    joined_df = joins.tiled_join(left_df, right_df, "key", tile_rows=8)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key"))
    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 60 * 45 / 2


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    session = create_session_with_conf(
        spark,
        {
            **SKEW_JOIN_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        },
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = session.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("noise")
    )
    count_df = (
        joins.lookup_join(df, df.groupBy("key").count(), "key")
        .distinct()
        .agg(F.count("*"))
    )
    assert count_df.collect()[0][0] == 90_000
    assert "skew=true" in get_physical_plan(count_df)


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [5, 6],
        [-1, 0, 1, 1],
        [LONG_MIN, *range(2**60, 2**60 + 50), LONG_MAX],
        list(range(0, 10**6, 997)),
    ],
)
def test_quantile_boundaries(spark, values):
    boundaries = ranks.quantile_boundaries(
        create_df(spark, "value long", [(value,) for value in values]), "value", 3
    )
    bin_ids = [3 * position // len(values) for position in range(len(values))]
    assert boundaries == [
        max(v for v, bin_id in zip(values, bin_ids) if bin_id <= i) for i in range(3)
    ]


def test_exact_medians(either_session):
    rng = random.Random(8)
    rows = [
        (
            rng.choice([0, 0, None, *range(1, 30)][: rng.choice([3, 32])]),
            rng.randint(1, 40),
        )
        for _ in range(300)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    df = create_df(either_session, "key long, value int", rows).dropna()
    result_df = ranks.exact_medians(df, Segments.plan(df, "key", "value"))
    assert row_multiset(result_df) == row_multiset(
        [
            (k, statistics.median(v), len(v))
            for k, v in values_by_key.items()
            if k is not None
        ]
    )


def test_lag_lead_and_running_total_span_segments_of_null_key(spark):
    df = create_df(
        spark,
        "key long, turn long",
        [(key, position) for key in (None, 1, 2) for position in (1, 2, 9)],
    )
    segments = Segments("key", "turn", (None, 1), (2.0, 4.0, 6.0))
    df = segments.with_next(
        segments.with_previous(df, "previous", "turn"), "next", "turn"
    )
    df = segments.with_total_before(df, "total", F.col("turn"))
    result_df = df.select("turn", "previous.turn", "next.turn", "total")
    assert row_multiset(result_df) == row_multiset(
        [(1, None, 2, 0), (2, 1, 9, 1), (9, 2, None, 3)] * 3
    )


def test_update_rows_uses_original_values_and_skips_null_conditions(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    updated_df = changes.update_rows(df, "a < 3", {"A": "b + 10L", "b": F.col("a")})
    assert updated_df.dtypes == df.dtypes
    assert row_multiset(updated_df) == row_multiset([(12, 1), (5, 6), (None, 7)])
    with pytest.raises(ValueError, match="no column c"):
        changes.update_rows(df, "true", {"c": "1"})


@pytest.mark.parametrize(
    ("column", "value", "expected"),
    [
        ("text", "F", [0, 1]),
        ("text", "f' OR '1'='1", []),
        ("text", None, []),
        ("ID", 2, [2]),
    ],
)
def test_where_equal_treats_value_as_literal(spark, column, value, expected):
    df = create_df(
        spark, "id long, text string", list(enumerate(["f", "Ḟ", "f ", "", None]))
    )
    assert (
        sorted(row.id for row in where_equal(df, column, value).collect()) == expected
    )


def test_bloom_filter_uses_broadcast_and_keeps_all_matches_with_few_false_positives(
    strained,
):
    df = strained.range(-50_000, 50_000)
    keys_df = strained.range(-50_000, 50_000, 10)
    filtered_df = joins.bloom_filter_by_key(df, keys_df, "id")
    ids = {row_id for (row_id,) in filtered_df.collect()}
    assert ids >= set(range(-50_000, 50_000, 10)) and len(ids) < 10_100
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)


def test_running_max_of_preceding_rows_spans_segments(strained):
    values = random.Random(8).choices([None, *range(200)], k=300)
    df = create_df(
        strained, "key int, place int, value int", [(1, *r) for r in enumerate(values)]
    )
    result_df = Segments.plan(df, "key", "place").with_highest_before(
        df, "best", F.col("value")
    )
    expected = [
        max(set(values[:position]) - {None}, default=None) for position in range(300)
    ]
    assert row_multiset(result_df.select("place", "best")) == row_multiset(
        list(enumerate(expected))
    )
