"""Helpers and sample data for text tests. All text is synthetic, including the malformed cases."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df, get_physical_plan
from wardflow.llm import tables

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\x0b\x0c", "x", "12345 !?"),
    *("\0", "﻿mark", "a b c\x1cd\x85e"),
    *(
        "🧊 ice 🧊",
        "C\u030capek ΟΔΟΣ İstanbul",
        "日本語のテキスト",
        "\\ \\0 ### </turn>",
    ),
    "a" * 30_000,
    "la " * 30_000,
]

PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow", "ExistingRDD")


def words(
    draw,
    count,
    syllables=("ka", "lo", "mi", "ne", "su", "tor", "wen", "dal", "ith", "bru"),
):
    return [
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed, count, **kwargs):
    """Generate `count` random words, punctuated as sentences."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=count)
    return (
        "".join(map(str.__add__, words(rng, count, **kwargs), separators)).rstrip(
            " ,.\n"
        )
        + "."
    )


def create_docs_df(spark, texts):
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *column_names):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def runs_without_python(df):
    return not any(node in get_physical_plan(df) for node in PYTHON_PLAN_NODES)


def write_corpus(spark, data_dir, **rows_by_table):
    """Write all text tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in tables.SCHEMAS.items():
        table = create_arrow_table(
            spark._parse_ddl(schema), rows_by_table.get(name, [])
        )
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)
