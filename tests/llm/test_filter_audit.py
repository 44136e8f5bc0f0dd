"""Test the filter audit against sequential filtering in every order. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables
from wardflow.llm.filter_audit import (
    audit_filters,
    positional_popcounts,
    evaluate_standard_filters,
)


def get_failed_filters(doc_id, text, docs):
    words = text.encode().split()
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            None not in (n, doc_id) and n < doc_id and (t or "") == text
            for n, t, _ in docs
        ),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def reference_filter_audit(rows, filter_ids, n_labels):
    """Compute the expected audit from rows of (partition, failed filters, *label flags)."""
    expected = []
    for partition in {row[0] for row in rows}:
        partition_rows, steps, shapley = (
            [row for row in rows if row[0] == partition],
            [],
            Counter(),
        )
        for order in permutations(filter_ids):
            remaining = partition_rows
            for step, filter_id in enumerate(order, 1):
                removed = [row for row in remaining if filter_id in row[1]]
                remaining = [row for row in remaining if filter_id not in row[1]]
                n_redundant = sum(filter_id in row[1] for row in partition_rows) - len(
                    removed
                )
                n_unique = sum(row[1] == {filter_id} for row in partition_rows)
                removed_per_label = [
                    sum(bool(row[2 + n]) for row in removed) for n in range(n_labels)
                ]
                shapley[filter_id] += len(removed)
                metrics = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *removed_per_label,
                )
                steps.append((filter_id, partition, "".join(order), step, *metrics))
        expected += [(*step, shapley[filter_id]) for filter_id, *step in steps]
    return expected


def expected_audit_for_folder(spark, data_dir):
    docs = (
        tables.read(spark, data_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    labels = tables.read(spark, data_dir, "labels").dropna(subset="doc_id").collect()
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} for column in (1, 2)
    )
    rows = [
        (
            source or "",
            get_failed_filters(n, text or "", docs),
            n in good_ids,
            n in toxic_ids,
        )
        for n, text, source in docs
    ]
    return reference_filter_audit(rows, "ABCDE", 2)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.just(2**32 - 1), max_size=70),
        max_size=6,
    )
)
def test_carry_save_popcounts_match_naive_bit_counts(groups):
    words = np.array([word for group in groups for word in group], np.uint32)
    counts = positional_popcounts(words, np.array([*map(len, groups)], int))
    expected = [
        [sum(word >> bit & 1 for word in group) for bit in range(32)]
        for group in groups
    ]
    assert counts.tolist() == expected


def test_job_matches_sequential_filtering_in_every_order(spark, small_tables):
    audit_df = jobs.audit_filter_orders(spark, small_tables)
    assert row_multiset(audit_df) == row_multiset(
        expected_audit_for_folder(spark, small_tables)
    )
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


def test_edge_case_rows_and_threshold_boundaries_match_reference(strained, tmp_path):
    rng = random.Random(1)
    distinct_words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A" + "b" * 49,
        "A" + "b" * 48,
        "É" * 9,
        "a|b",
        generate_prose(1, 400).upper(),
    ]
    texts += [
        " ".join(words)
        for words in (distinct_words, distinct_words[1:], distinct_words[:100] * 2)
    ]
    texts.append(" ".join(distinct_words[:100] * 2 + ["w0"]))
    docs = [
        (
            rng.choice([n, n, n, -n, 3, None]),
            text,
            None,
            rng.choice(["s", "s", "", None]),
            None,
        )
        for n, text in enumerate(texts * 3)
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for n in [*range(50), 3, None]
    ]
    data_dir = write_corpus(
        strained, tmp_path, documents=docs + docs[:5], labels=labels
    )
    assert row_multiset(jobs.audit_filter_orders(strained, data_dir)) == row_multiset(
        expected_audit_for_folder(strained, data_dir)
    )


def test_supports_custom_filters_and_conflicting_column_names(spark):
    values = [
        (True, None, "p"),
        (True, True, "p"),
        (False, True, None),
        (None, None, "p"),
    ]
    df = create_df(spark, "x boolean, y boolean, s string", values)
    df = with_conflicting_columns(df, "part", "word")
    audit_df = audit_filters(df, {"x": F.col("x"), "y": F.col("y")}, "s")
    failed_filters = [("p", {"x"}), ("p", {"x", "y"}), ("", {"y"}), ("p", set())]
    assert row_multiset(audit_df) == row_multiset(
        reference_filter_audit(failed_filters, "xy", 0)
    )
    with pytest.raises(ValueError, match="single letter"):
        audit_filters(df, dict.fromkeys("abcdef", F.col("x")), "s")

    docs = create_df(
        spark,
        "doc_id long, text string, source string",
        [(1, "a", None), (2, "a", "s")],
    )
    failures = evaluate_standard_filters(
        with_conflicting_columns(docs, "part", "digest", "A", "E")
    )
    assert row_multiset(failures.select("doc_id", "part", "E")) == row_multiset(
        [(1, "", False), (2, "s", True)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.audit_filter_orders(spark, write_corpus(spark, tmp_path)).isEmpty()
