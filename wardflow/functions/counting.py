"""A SQL function that counts the rows whose column value is at or above a threshold."""

from pyspark.sql import SparkSession

from wardflow.functions.text import quote_identifier

_BYTE_SHIFTS = (0, 8, 16, 24)
_UNSIGNED_OFFSET = 2**31


def create_count_function(
    spark: SparkSession, function_name: str, table: str, column: str
) -> None:
    """Create `function_name(threshold INT)`, which counts `table` rows with `column >= threshold`.

    The function returns 0 if no rows match. `function_name` and `table` are interpolated as raw SQL
    identifiers. Each statement that calls the function re-reads the table.

    With a plain `count(*) WHERE column >= threshold`, passing a column as the argument would need a
    non-equi join that compares every argument with every row. However, a value exceeds a threshold
    exactly when their higher bytes are equal and the value's next byte is larger. The count is
    therefore a sum of four lookups, one per byte, against tables derived from the value histogram,
    which Spark executes as equi-joins.
    """
    histogram_sql = f"""
        SELECT coalesce({quote_identifier(column)} + {_UNSIGNED_OFFSET}, 0) AS value,
               count({quote_identifier(column)}) AS n
        FROM {table} GROUP BY 1"""
    count_sql = " + ".join(
        _build_lookup_sql(histogram_sql, shift) for shift in _BYTE_SHIFTS
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {function_name}(threshold INT) RETURNS BIGINT RETURN {count_sql}"
    )


def _build_lookup_sql(histogram_sql: str, shift: int) -> str:
    """Build SQL that counts the values that first exceed the threshold in the byte at `shift`.

    The lookup for the lowest byte also counts values equal to the threshold.
    """
    return f"""
        coalesce((
            SELECT sum(n)
            FROM (
                SELECT explode(sequence(head & -256, head)) AS passed, head, n
                FROM (SELECT shiftright(value, {shift}) AS head, sum(n) AS n
                      FROM ({histogram_sql}) GROUP BY 1)
            )
            WHERE passed {"<" if shift else "<="} head
              AND passed = shiftright(threshold + {_UNSIGNED_OFFSET}, {shift})
        ), 0)"""
