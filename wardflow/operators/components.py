"""Connected components by randomized contraction.

Each iteration merges every node into the lowest-ranked of itself and its neighbors, ranked by hash.
This removes a constant fraction of the nodes regardless of the graph's shape, so long chains and
large stars both converge in few iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize, materialize_measured, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` and the component's `size`.

    `edges` has two id columns. A component is identified by its smallest node id.
    """
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its component's representative node as `label`."""
    edges, n_edges = _deduplicate_edges(edges)
    if not n_edges:
        return edges.toDF("node", "label")

    label_maps = []
    while n_edges:
        label_maps.append(materialize(_choose_labels(edges, seed=len(label_maps))))
        relabelled = edges.join(label_maps[-1].toDF("low", "one"), "low")
        relabelled = relabelled.join(label_maps[-1].toDF("high", "other"), "high")
        contracted, n_edges = _deduplicate_edges(relabelled.select("one", "other"))
        release(edges)
        edges = contracted
    release(edges)

    *earlier_maps, labels = label_maps
    if not earlier_maps:
        return labels
    for label_map in reversed(earlier_maps):
        joined_df = lookup_join(
            label_map, labels.toDF("label", "final"), "label", "left"
        )
        labels = joined_df.select("node", F.coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    release(*label_maps)
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    normalized_edges = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    distinct_edges = normalized_edges.filter(F.col("low") < F.col("high")).distinct()
    materialized_df, metrics = materialize_measured(distinct_edges, edges=F.count("*"))
    return materialized_df, metrics["edges"]


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with the `label` it merges into.

    The first iteration ranks by id, which collapses a star centered on its smallest id in one step.
    """
    ranked_endpoints = [
        F.struct(
            (F.xxhash64(F.lit(seed), endpoint) if seed else endpoint).alias("rank"),
            endpoint.alias("id"),
        )
        for endpoint in (F.col("low"), F.col("high"))
    ]
    return (
        edges.select(F.explode(F.array("low", "high")).alias("node"), "*")
        .groupBy("node")
        .agg(F.min(F.least(*ranked_endpoints)).getField("id").alias("label"))
    )
