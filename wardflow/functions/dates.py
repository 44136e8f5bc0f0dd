"""Date string parsing, and current date and timestamp expressions that callers can override."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_FIRST_PATTERN = r"\A\s*([0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2})(?![0-9])"
_DAY_FIRST_PATTERN = r"\A\s*([0-9]{1,2})\.\s*([0-9]{1,2})\.\s*([0-9]{4})"

# Valid dates that clerks enter as sentinel values when the actual date is unknown.
PLACEHOLDER_DATES = (date(1900, 1, 1), date(9999, 12, 31))


def parse_date_strict(text: Column) -> Column:
    """Parse `text` as exactly `yyyy-MM-dd` in the years 1 to 9999; return null otherwise."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def date_problem(text: Column) -> Column:
    """Return the reason `parse_date_strict` rejects `text`, or null if it is valid.

    The reason is one of `missing`, `bad_format` or `no_such_day`.
    """
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(_ISO_DATE_PATTERN), "bad_format")
        .when(text.startswith("0000") | text.try_cast("date").isNull(), "no_such_day")
    )


def parse_date_lenient(text: Column) -> Column:
    """Parse `text` as a date; return null if it is invalid or ambiguous.

    Accepts padding, a trailing time, missing leading zeros, `yyyy/MM/dd` and `dd.MM.yyyy`.
    """
    year_first = F.regexp_extract(
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"), _YEAR_FIRST_PATTERN, 1
    )
    parsed_date = F.translate(year_first, "/.", "--").try_cast("date")
    return F.when(~year_first.startswith("0000"), parsed_date)


def birth_date(text: Column) -> Column:
    """Parse `text` with `parse_date_lenient`, mapping placeholder dates to null."""
    parsed_date = parse_date_lenient(text)
    return F.when(
        ~parsed_date.isin(
            [date_literal(placeholder) for placeholder in PLACEHOLDER_DATES]
        ),
        parsed_date,
    )


def date_literal(value: date) -> Column:
    """Return `value` as a date literal, independent of the system and session time zones."""
    return F.lit(value.isoformat()).cast("date")


def date_or_today(value: date | None) -> Column:
    return F.current_date() if value is None else date_literal(value)


def timestamp_or_now(value: datetime | None) -> Column:
    """Return `value` as `timestamp_ntz`, defaulting to the session's local time in whole seconds."""
    if value is None:
        return F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")
