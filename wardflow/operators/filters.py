"""Parameterized row filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardflow.functions.text import collation_key, quote_identifier


def where_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value`, which is a literal and never parsed as SQL.

    String comparison is case- and accent-insensitive. None matches no rows.
    """
    column_expr = F.col(quote_identifier(column))
    if isinstance(df.select(column_expr).schema[0].dataType, StringType):
        return df.filter(collation_key(column_expr) == F.lit(value).cast("string"))
    return df.filter(column_expr == F.lit(value))
