"""Helpers for unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, keeping duplicates. Missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Prepend literal columns to `df`, typically to tag its source before a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in constants.items()), "*"
    )
