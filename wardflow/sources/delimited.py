r"""Lossless export and import of tab-separated UTF-8 text.

Null is written as `\N`. Backslashes, tabs, line breaks and NUL characters are escaped instead of
quoted, so each record is one line and Spark can split a large file across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_CSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "header": "true",
    "quote": "",
    "nullValue": r"\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Characters that are not allowed in a field, mapped to their escape sequences.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
# Spark reads an empty field as null, so the empty string needs its own marker.
_EMPTY_MARKER = r"\e"
# Temporarily replaces an escaped backslash while the other escape sequences are decoded.
_BACKSLASH_PLACEHOLDER = r"\b"


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write `df` as tab-separated text to a folder that must not exist yet."""
    escaped_columns = {name: _escape(F.col(name)) for name in text_columns(df.schema)}
    df.withColumns(escaped_columns).write.options(**_CSV_OPTIONS).csv(folder)


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export. A header or record not matching `schema` fails the action that reads it."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
    unescaped_columns = {name: _unescape(F.col(name)) for name in text_columns(schema)}
    return reader.csv(folder).withColumns(unescaped_columns)


def text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _escape(text: Column) -> Column:
    escaped = _replace_all(text, {"\\": r"\\", **_ESCAPES})
    return F.when(text == "", _EMPTY_MARKER).otherwise(escaped)


def _unescape(text: Column) -> Column:
    unescapes = {escape: character for character, escape in _ESCAPES.items()}
    return _replace_all(
        text,
        {
            r"\\": _BACKSLASH_PLACEHOLDER,
            **unescapes,
            _EMPTY_MARKER: "",
            _BACKSLASH_PLACEHOLDER: "\\",
        },
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
