"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    runs_without_python,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from wardflow.llm.chat import Template, format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHATML_TEMPLATE = Template("<|im_start|>", "\n", "<|im_end|>", train_turn_end=True)


def test_formats_segments_with_loss_mask(spark):
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "Hi </turn>"), (1, 0, "user", "a\\b")]
    )
    formatted = format_conversations(
        with_conflicting_columns(turns, "part", "segments", "state")
    )
    [row] = formatted.collect()
    assert row.text == "### user: a\\0b</turn>\n### assistant: Hi \\2</turn>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["Hi \\2"]
    assert row.is_valid and runs_without_python(formatted)

    [row] = format_conversations(turns, CHATML_TEMPLATE).collect()
    assert [text for text, loss in row.segments if loss] == ["Hi </turn>", "<|im_end|>"]


@pytest.mark.parametrize("template", [Template(), CHATML_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "3",
        "#",
        "###",
        " ",
        ":",
        "\n",
        "</turn>",
        "</tu",
        "<|im_end|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)),
    ]
    rows = [(1, n, rng.choice(texts), text) for n, text in enumerate(texts)]
    formatted = format_conversations(create_df(spark, TURNS_SCHEMA, rows), template)
    [parsed] = formatted.select(template.parse(F.col("text"))).first()
    assert [tuple(turn) for turn in parsed] == [
        (role or "", text or "") for *_, role, text in rows
    ]


def test_role_state_machine_matches_reference_across_parts(strained):
    rng = random.Random(2)
    template = Template()
    rows = []
    expected = []
    for conv_id in [None, *range(150)]:
        allowed_roles = template.first_roles
        first_fault = None
        turn = -2000
        for position in range(rng.randint(1, 8)):
            role = rng.choice(
                allowed_roles
                if rng.random() < 0.9 and allowed_roles
                else ["user", None, "x"]
            )
            if role not in allowed_roles and first_fault is None:
                first_fault = position
            turn += rng.choice([1, 1, 1500])
            rows.append((conv_id, turn, role, ""))
            allowed_roles = template.next_roles.get(role, ())
        expected.append(
            (conv_id, first_fault, first_fault is None and role == "assistant")
        )
    formatted = format_conversations(create_df(strained, TURNS_SCHEMA, rows))
    assert row_multiset(
        formatted.select("conv_id", "first_fault", "is_valid").distinct()
    ) == row_multiset(expected)


def test_ties_duplicates_and_null_turn_numbers_sort_deterministically(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "x"),
        (1, 0, "a", "z"),
        *[(1, 0, "a", None)] * 2,
    ]
    parts = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), Template("<", "=", ">", "")
    )
    full_text = "".join(row.text for row in parts.orderBy("part").collect())
    assert full_text == "<a=><a=><a=z><b=x><a=last>"


def test_long_conversation_is_split_into_multiple_rows(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    turns = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "'x' AS text"
    )
    parts = format_conversations(turns).select(
        F.size("segments") / 4, "n_parts", "is_valid"
    )
    assert row_multiset(parts) == row_multiset([*[(1024, 5, True)] * 4, (904, 5, True)])


@pytest.mark.parametrize("turn", [7, None])
def test_many_tied_turns_are_split_into_parts(either_session, turn):
    tied_messages = [
        *[("a", "same")] * 2500,
        *(("ab"[n % 2], str(n)) for n in range(2500)),
    ]
    rows = [
        (1, 0, "user", "hi"),
        *((1, turn, *message) for message in tied_messages),
        (2, turn, "a", "other"),
    ]
    turns = create_df(either_session, TURNS_SCHEMA, rows)
    formatted = format_conversations(turns, Template("<", "=", ">", ""))
    *parts, other_conversation = formatted.orderBy("conv_id", "part").collect()
    assert max(len(part.segments) for part in parts) <= 4 * 1024
    expected = "".join(
        f"<{role}={text}>" for role, text in [("user", "hi"), *sorted(tied_messages)]
    )
    assert "".join(part.text for part in parts) == expected
    assert [(p.part, p.n_parts, p.first_fault) for p in parts] == [
        (i, len(parts), 1) for i in range(len(parts))
    ]
    assert (other_conversation.text, other_conversation.n_parts) == ("<a=other>", 1)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [{"turn_end": ""}, {"turn_end": "||"}, {"turn_end": " end"}, {"role_end": "\\"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        Template(**markers)
