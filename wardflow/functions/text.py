"""String comparison and normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase Latin, Greek and Cyrillic letters that decompose into a base letter and combining marks.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)


def collation_key(text: Column) -> Column:
    """Return `text` as a case- and accent-insensitive key for comparisons, joins and grouping.

    Uses the primary level of the default Unicode collation. Whitespace remains significant.
    """
    return F.collate(text, "UNICODE_CI_AI")


def prefix(text: Column, length: int | Column) -> Column:
    """Return the first `length` code points of `text`, or the whole string if it is shorter."""
    return F.substring(text, 1, length)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces from `text`; return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def label(text: Column) -> Column:
    """Trim and lowercase a category name; return null if it is blank."""
    return F.lower(trim_to_null(text))


def bare_letters(text: Column) -> Column:
    """Lowercase `text` and strip accents and non-alphanumerics; return null if nothing remains."""
    unaccented = F.translate(F.lower(text), _ACCENTED_LETTERS, _UNACCENTED_LETTERS)
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), F.lit(""))


def fuzzy_blocking_keys(text: Column) -> list[Column]:
    """Return four hashed blocking keys for fuzzy matching.

    Strings within one edit or adjacent transposition share at least one key, because such an edit
    leaves the first or last half of the shorter string unchanged, regardless of its length.
    """
    blocking_keys = []
    for length in (F.length(text), F.length(text) - 1):
        half_length = F.greatest(F.shiftright(length - 1, 1), F.lit(0))
        blocking_keys += [
            F.xxhash64(length, F.left(text, half_length)),
            F.xxhash64(-length, F.right(text, half_length)),
        ]
    return [F.when(text.isNotNull(), key) for key in blocking_keys]


def quote_identifier(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote `text` as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
