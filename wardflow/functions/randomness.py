"""Deterministic pseudorandom values that are stable across repartitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_integer(
    row_id: Column, low: int, high: int, *, seed: int, draw: str
) -> Column:
    """Return a pseudorandom integer from `low` to `high` inclusive, based on a hash of `row_id`.

    Different `draw` names or seeds give independent values. `rand(seed)` is unsuitable because its
    output changes with the number of partitions.
    """
    if high < low:
        raise ValueError(f"There is no number from {low} to {high}.")
    return (
        F.pmod(F.xxhash64(F.lit(f"{seed}:{draw}"), row_id), F.lit(high - low + 1)) + low
    )
