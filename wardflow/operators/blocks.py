"""Link rows that share a blocking key without generating all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import collation_key
from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize


def link_to_first_in_block(
    df: DataFrame, id_column: str, blocking_keys: Sequence[Column]
) -> DataFrame:
    """Return distinct (`first_id`, `other_id`) edges linking each row to its blocks' smallest ids.

    `blocking_keys` are expressions of one type; rows with the same non-null value share a block. A
    block of n rows produces n - 1 edges, which give the same connectivity as all of its pairs.
    """
    members = df.select(id_column, F.explode(F.array(*blocking_keys))).toDF(
        "other_id", "block"
    )
    members = members.filter(F.col("block").isNotNull())
    shared_blocks = (
        members.groupBy("block")
        .agg(F.min("other_id").alias("first_id"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges = lookup_join(members, shared_blocks, "block").select("first_id", "other_id")
    return edges.filter(F.col("first_id") < F.col("other_id")).distinct()


def canonicalize_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map strings in `columns` that differ only in case or accents to one canonical spelling.

    Collation-aware comparison is many times slower than binary comparison, so it is done here once
    per distinct spelling instead of for every row in every downstream join.
    """
    spellings = (
        df.select(F.explode(F.array(*columns)).alias("spelling")).dropna().distinct()
    )
    spellings = spellings.withColumn("text", collation_key(F.col("spelling")))
    canonical_spellings = (
        spellings.groupBy("text")
        .agg(F.min("spelling").alias("standard"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    variants = lookup_join(spellings, canonical_spellings, "text").select(
        "spelling", "standard"
    )
    variants = materialize(variants.filter(F.col("spelling") != F.col("standard")))
    for name in columns:
        df = df.join(variants.toDF(name, "_standard"), name, "left")
        df = df.withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return df
