"""Deterministic holdout splits and bounded samples of labelled rows for training small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5
_RESOLUTION = 1 << 52


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, which no model may be trained on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % N_FOLDS == 0


def lot(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(_RESOLUTION)) / _RESOLUTION


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows, taking those whose `keys` have the lowest hash values.

    Rows are prefiltered by hash so that the total task output does not grow with the task count.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(lot(*keys) < fraction)
        .orderBy(lot(*keys), *df.columns)
        .limit(max_rows)
    )
