"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable


def parse_date_strict(expr: str) -> str:
    """Build SQL that parses `expr` as exactly `yyyy-MM-dd` in the years 1 to 9999, else null."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def collation_key(expr: str) -> str:
    """Build SQL for the primary-level Unicode sort key of `expr`, which ignores case and accents."""
    return f"regexp_extract(icu_sort_key({expr}, 'en'), '^((?:..)*?)01', 1)"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)
