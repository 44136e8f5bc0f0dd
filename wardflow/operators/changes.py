"""Update, deduplicate and upsert rows, and detect changes between two snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.integrity import any_of
from wardflow.operators.joins import semi_join_by_key
from wardflow.workspace import materialize

_RANGE_BITS = 5


def update_rows(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]
) -> DataFrame:
    """Apply `UPDATE ... SET assignments WHERE condition` to `df`; strings are SQL expressions.

    The condition and all assignments are evaluated against the old values. A null condition leaves
    the row unchanged, and every column keeps its type.
    """
    fields = {field.name.lower(): field for field in df.schema}
    if unknown_columns := [name for name in assignments if name.lower() not in fields]:
        raise ValueError(f"There is no column {', '.join(unknown_columns)} to update.")
    updates = {}
    for name, value in assignments.items():
        field = fields[name.lower()]
        new_value = _to_column(value).cast(field.dataType)
        updates[field.name] = F.when(_to_column(condition), new_value).otherwise(
            df[field.name]
        )
    return df.withColumns(updates)


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` value per key; null counts as the oldest.

    Spark keeps only the top row per key before the shuffle, so a hot key sends one row per task.
    """
    return _first_per_key(df, key, F.desc(order_by))


def earliest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Like `latest_per_key`, but return the row with the lowest `order_by` value."""
    return _first_per_key(df, key, F.asc(order_by))


def deduplicate_wide_rows(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Like `earliest_per_key`, but optimized for wide rows with few duplicate keys.

    Only the key column is shuffled to find the duplicate keys. They are materialized so that Spark
    knows how few there are and avoids shuffling the remaining rows.
    """
    duplicate_keys = (
        df.groupBy(F.col(key).alias("_repeated")).count().filter(F.col("count") > 1)
    )
    duplicate_keys = materialize(duplicate_keys.select("_repeated"))
    non_null_df = df.dropna(subset=key)
    is_duplicate = F.col(key) == F.col("_repeated")
    duplicates_df = non_null_df.join(duplicate_keys, is_duplicate, "left_semi").union(
        df.filter(F.isnull(key))
    )
    return non_null_df.join(duplicate_keys, is_duplicate, "left_anti").union(
        earliest_per_key(duplicates_df, key, order_by)
    )


def replace_by_key(
    df: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop the rows of `df` whose key is in `keys`, then append `replacements`."""
    return (
        df.join(keys, keys.columns, "left_anti")
        .select(df.columns)
        .unionByName(replacements)
    )


def find_new_rows(
    log_df: DataFrame | None, df: DataFrame, key: str
) -> DataFrame | None:
    """Return the rows of `df` whose integer `key` is not in the much larger `log_df`, or None if empty.

    Only log files near the incoming keys are read. The keys are summarized as a few ranges, so one
    old duplicate among new rows does not force a scan of everything in between. The matching keys
    are materialized so that Spark knows how few there are and avoids shuffling `df` in the anti join.
    """
    if log_df is None:
        return None if df.isEmpty() else df
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return None
    if log_df.filter(F.col(key).between(min_key, max_key)).isEmpty():
        return df
    key_bucket = F.shiftright(
        key, max((max_key - min_key).bit_length() - _RANGE_BITS, 0)
    )
    key_ranges = (
        df.dropna(subset=key).groupBy(key_bucket).agg(F.min(key), F.max(key)).collect()
    )
    candidate_keys = log_df.select(key).filter(
        any_of([F.col(key).between(*bounds) for _, *bounds in key_ranges])
    )
    new_df = df.join(
        materialize(semi_join_by_key(candidate_keys, df, key)), key, "left_anti"
    )
    return None if new_df.isEmpty() else new_df.select(df.columns)


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the `added` and `changed` new rows and the `removed` old rows, tagged by `change_kind`.

    `key` must be unique. The columns of `old_df` are compared exactly, using null-safe equality.
    """
    row_struct = F.struct(*old_df.columns)
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.select(key, row_struct.alias("old"))
        .join(new_df.select(key, row_struct.alias("new")), key, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.coalesce("new", "old").alias("row"), change_kind.alias("change_kind"))
        .select("row.*", "change_kind")
    )


def _first_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    ranked_df = df.withColumn("_place", row_number)
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value
