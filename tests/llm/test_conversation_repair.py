"""Test conversation repair against a brute-force edit search. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables
from wardflow.llm.conversation_repair import repair_conversations, summarize_repairs
from wardflow.llm.repair_paths import START, Costs, PathWeights, find_boundary_states

TURNS_SCHEMA = tables.SCHEMAS["conversations"]
HIGH_DELETE_COSTS = Costs(rerole=3, delete=7, insert=2, truncated=4)
IN_ORDER = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")


def find_optimal_repair(rows, costs=Costs()):
    """Return the cost, audit string and turns of the cheapest repair of (role, text, fault) rows.

    Edit sequences are expanded breadth-first. Among candidates with the same role sequence and
    audit length, only the best is kept.
    """

    def expand(repairs, edits):
        best = {}
        for (cost, audit, turns), (op_code, edit_cost, added_turns) in product(
            repairs, edits
        ):
            repair = cost + edit_cost, audit + op_code, turns + added_turns
            key = "".join(role[:1] or "?" for role, _ in repair[2]), len(repair[1])
            if BEGINNING.fullmatch(key[0]):
                best[key] = min(best.get(key, repair), repair)
        return list(best.values())

    def expand_with_inserts(repairs):
        inserts = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        for _ in range(3):
            repairs = expand(repairs, [("", 0, []), *inserts])
        min_cost = min(repairs)[0]
        return [
            repair for repair in repairs if repair[0] <= min_cost + 4 * costs.insert
        ]

    repairs = expand_with_inserts([(0, "", [])])
    for role, text, fault in rows:
        edits, penalty = [("D", costs.delete, [])], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            edits.append(("K", costs.keep + penalty, [(role, text)]))
            edits += [
                ("R", costs.rerole + penalty, [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        repairs = expand_with_inserts(expand(repairs, edits))
    return min(
        repair
        for repair in repairs
        if IN_ORDER.fullmatch("".join(r[0] for r, _ in repair[2]))
    )


def expected_summaries(rows, costs=Costs(), conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages, faults = [row[2:] for row in sorted(conv_rows)], []
        for i, (role, text) in enumerate(messages):
            last_byte = text.encode().strip()[-1:]
            fault = "duplicate" if (role, text) in messages[:i] else None
            fault = fault or (None if last_byte in b".!?" else "truncated")
            faults.append(fault if last_byte else "blank")
        turn_numbers = {turn for is_numbered, turn, *_ in conv_rows if is_numbered}
        transitions = [prev[0][:1] + curr[0][:1] for prev, curr in pairwise(messages)]
        cost, audit, turns = find_optimal_repair(
            [(*row, fault) for row, fault in zip(messages, faults)], costs
        )
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(transition not in ("su", "ua", "au") for transition in transitions),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
        )


def generate_random_turns(seed, n_conversations):
    rng = random.Random(seed)
    roles = [
        *["user", "assistant"] * 5,
        "system",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS, *["Hi.", "Why? \n", "No!\x0b", "Yes. "] * 3]
    rows = []
    for conv_id in [None, *range(n_conversations)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 14])):
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            turn_number = rng.choice([turn, turn, turn, 3 * turn - 5, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("costs", [Costs(), HIGH_DELETE_COSTS, Costs(1, 1, 1, 1, 0)])
def test_all_short_conversations_match_brute_force_with_and_without_splitting(costs):
    turn_types = [
        *product("suat", [None]),
        *product("sua", ["truncated"]),
        ("u", "blank"),
    ]
    for turns in (
        sequence
        for length in range(4)
        for sequence in product(turn_types, repeat=length)
    ):
        expected = find_optimal_repair(
            [(role_code, "", fault) for role_code, fault in turns], costs
        )[:2]
        path_weights = PathWeights(turns, costs)
        weight = path_weights.lightest(None)[START]
        assert (path_weights.cost(weight), path_weights.audit(weight)) == expected

        parts = [PathWeights([turn], costs) for turn in turns]
        states = pairwise(
            [*find_boundary_states([part.summary() for part in parts], costs), None]
        )
        audits = (
            part.audit(part.lightest(end)[start])
            for part, (start, end) in zip(parts, states)
        )
        assert "".join(audits) == expected[1]


@pytest.mark.parametrize(
    ("costs", "part_rows"), [(Costs(), 1024), (Costs(), 3), (HIGH_DELETE_COSTS, 4)]
)
def test_edge_case_conversations_match_brute_force(strained, costs, part_rows):
    rows = generate_random_turns(part_rows, 80)
    turns = with_conflicting_columns(
        create_df(strained, TURNS_SCHEMA, rows), "conversation", "part", "count"
    )
    parts = repair_conversations(turns, costs, part_rows=part_rows)
    assert row_multiset(summarize_repairs(parts)) == row_multiset(
        list(expected_summaries(rows, costs))
    )


def test_skewed_conversation_is_split_into_parts(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(5000)]
    rows += [(1, 4999, "assistant", "Turn 4999.")] * 2000 + [(1, 5002, "user", "Bye.")]
    parts = repair_conversations(create_df(spark, TURNS_SCHEMA, rows))
    assert max(len(row.audit) for row in parts.select("audit").collect()) == 1024
    digest = hashlib.sha256(
        "\n".join(":".join(row[2:]) for row in rows[:5000]).encode()
    )
    expected = 1, 2, 0, 2000, 0, 2000, 4002, "K" * 5000 + "D" * 2001, digest.hexdigest()
    assert row_multiset(summarize_repairs(parts)) == row_multiset([expected])


def test_handles_empty_conversations_and_gap_count_overflow(spark):
    conv_ids_df = create_df(spark, "conv_id long", [(1,), (1,), (None,)])
    empty_repairs = repair_conversations(create_df(spark, TURNS_SCHEMA, []))
    assert summarize_repairs(empty_repairs).isEmpty()
    assert row_multiset(summarize_repairs(empty_repairs, conv_ids_df)) == row_multiset(
        list(expected_summaries([], conv_ids=[1, None]))
    )
    overflow_rows = [
        (1, -(2**63), "user", "Hi."),
        (1, 2**63 - 1, "assistant", "Hello."),
    ]
    [row] = summarize_repairs(
        repair_conversations(create_df(spark, TURNS_SCHEMA, overflow_rows))
    ).collect()
    assert (row.gaps, row.audit) == (None, "KK")


def test_job_returns_repaired_turns(spark, tmp_path):
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", " "), (1, 2, "user", "Hello.")]
    [row] = jobs.repair_chats(
        spark, write_corpus(spark, tmp_path, conversations=turns)
    ).collect()
    assert tuple(row) == (1, 0, [("user", "Hi."), ("assistant", "Hello.")], "KDR", 3)
