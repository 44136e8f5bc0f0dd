"""Column expression helpers for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x09-\x0D\x20]+"
WHITE_SPACE_CHARS = "\t\n\v\f\r "


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside lambdas, conditional branches or filters.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split `text` on ASCII whitespace. A null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), WHITE_SPACE), "")


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the characters in `text` that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles at each step (Hillis-Steele), because a fold that appends to an array would
    take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, scan_step)

    return let(values, scan)
