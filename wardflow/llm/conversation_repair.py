"""Detect defects in conversations and repair their role order at minimum edit cost.

A conversation is valid if it is empty, or consists of user/assistant turn pairs after an optional
system turn. `repair_paths` computes the edits; only role initials and defects are sent to Python.

A typical conversation becomes one row, and its text is shuffled once. Long conversations are split
into parts that are solved in parallel. Each part first computes its shortest-path weights between
all pairs of states. Only those 16 values per part are collected in one task, which determines each
part's start state on the optimal path.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.expressions import WHITE_SPACE_CHARS, null_to_empty
from wardflow.llm.repair_paths import (
    BLANK,
    DUPLICATE,
    START,
    TRUNCATED,
    Costs,
    PathWeights,
    replay_edits,
    find_boundary_states,
)
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranks import with_row_numbers
from wardflow.workspace import materialize, materialize_measured

PART_ROWS = 1024

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_DEFECT_TYPES = (BLANK, DUPLICATE, TRUNCATED)
_ADDITIVE_COLUMNS = ("n_numbers", *_DEFECT_TYPES, "illegal", "cost")
_NEIGHBOR_SCHEMA = "struct<turn: bigint, initial: string>"
_PLAN_SCHEMA = (
    "struct<cost: long, audit: string, sources: array<int>, roles: array<string>>"
)


def repair_conversations(
    turns: DataFrame, costs: Costs = Costs(), *, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return one row per `conv_id` and ascending `part`, with `repaired` turns, `audit` and `cost`.

    The audit has one letter per edit: Keep, Rerole, Delete, or Insert a turn without text. Cost ties
    are broken by the audit's ASCII order. The other columns are inputs to `summarize_repairs`.
    `is_whole` marks a part that contains its entire conversation. `part_rows` limits the rows per
    task and does not affect the repair.

    Each turn is assigned the first matching defect: `blank` if it has no words, `duplicate` if an
    earlier turn has the same role and text, or `truncated` if it does not end in one of `.!?`. Blank
    and duplicate turns are always deleted. Role order is checked on the first letter only.

    `turns` are ordered by `turn` with nulls first, then by `role` and `text`, which are read in full
    with nulls treated as empty strings. Repeated rows count as duplicates, rows with a null
    `conv_id` form one conversation, and other columns are ignored. Empty input returns no rows.
    """
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    long_conversations = (
        rows.groupBy("conversation").count().filter(F.col("count") > part_rows)
    )
    long_conversations, metrics = materialize_measured(
        long_conversations, conversations=F.count("*")
    )
    if not metrics["conversations"]:
        return _repair_parts(_group_as_single_parts(rows), costs)
    short_df, long_df = (
        rows.join(long_conversations, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    return _repair_parts(
        _group_as_single_parts(short_df).unionByName(
            _split_into_parts(long_df, part_rows, costs)
        ),
        costs,
    )


def summarize_repairs(
    parts: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Aggregate repaired `parts` to one row per conversation.

    If `conversations` is given, return one row per distinct `conv_id` in it instead.

    `gaps` counts the missing turn numbers between the minimum and maximum, and is null on 64-bit
    overflow. `blank`, `duplicate` and `truncated` count defects, and `illegal` counts invalid role
    transitions. `repaired_sha256` is the hash of the repaired `role:text` lines. A conversation with
    no turns has zero counts, an empty audit and the hash of the empty string.
    """
    lines = F.transform(
        "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    text_df = parts.withColumn("repaired", F.array_join(lines, "\n"))
    single_part_df = text_df.filter("is_whole").withColumn(
        "repaired", F.sha2("repaired", 256)
    )
    multi_part_df = text_df.filter("NOT is_whole").repartition("conv_id")
    multi_part_df = multi_part_df.sortWithinPartitions("conv_id", "part")
    merged_df = single_part_df.union(
        multi_part_df.mapInArrow(_merge_parts, single_part_df.schema.simpleString())
    )
    if conversations is not None:
        requested_ids = conversations.select(
            F.col("conv_id").alias("wanted")
        ).distinct()
        merged_df = requested_ids.join(
            merged_df, F.col("wanted").eqNullSafe(F.col("conv_id")), "left"
        )
        merged_df = merged_df.withColumn("conv_id", F.col("wanted"))

    turn_span = F.col("last_turn").cast("decimal(20)") - F.col("first_turn") + 1
    return merged_df.select(
        "conv_id",
        F.coalesce(turn_span - F.col("n_numbers"), F.lit(0))
        .try_cast("long")
        .alias("gaps"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _ADDITIVE_COLUMNS[1:]),
        null_to_empty("audit").alias("audit"),
        F.coalesce("repaired", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _group_as_single_parts(rows: DataFrame) -> DataFrame:
    def flag_duplicate(row: Column, index: Column) -> Column:
        is_duplicate = F.array_position("said", F.col("said")[index]) <= index
        return row.withField("is_repeat", is_duplicate)

    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "rows"
    )
    return (
        rows.groupBy("conversation")
        .agg(sorted_rows)
        .withColumn("said", F.arrays_zip("rows.role", "rows.text"))
        .select(
            "conversation",
            F.lit(0).cast("long").alias("part"),
            F.transform("rows", flag_duplicate).alias("rows"),
            F.lit(START).alias("enters"),
            F.lit(None).cast("int").alias("leaves"),
            F.lit(None).cast(_NEIGHBOR_SCHEMA).alias("previous"),
            F.lit(True).alias("is_whole"),
        )
    )


def _split_into_parts(rows: DataFrame, part_rows: int, costs: Costs) -> DataFrame:
    """Split into parts, each with its `previous` turn and start/end states (`enters`, `leaves`)."""
    numbered_df = with_row_numbers(rows, "number", *rows.columns)
    numbered_df = numbered_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences = numbered_df.groupBy(dedup_keys).agg(
        F.min("number").alias("number")
    )
    flagged_df = numbered_df.join(
        first_occurrences.select("number", F.lit(True).alias("is_first")),
        "number",
        "left",
    )
    row = F.struct("turn", "role", "text", F.isnull("is_first").alias("is_repeat"))
    part = F.expr(f"number div {part_rows:d}").alias("part")
    sorted_rows = F.sort_array(F.collect_list(row)).alias("rows")
    parts = materialize(flagged_df.groupBy("conversation", part).agg(sorted_rows))

    @F.arrow_udf("array<array<long>>")
    def summarize_paths(initials: pa.Array, defects: pa.Array) -> pa.Array:
        sequences = map(zip, initials.to_pylist(), defects.to_pylist())
        summaries = (
            PathWeights(list(sequence), costs).summary() for sequence in sequences
        )
        return pa.array(summaries, pa.list_(pa.list_(pa.int64())))

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        states = find_boundary_states(summaries["summary"].to_pylist(), costs)
        previous_turns = summaries["last"].take(
            pa.array([None, *range(len(states) - 1)], pa.int64())
        )
        boundaries = summaries.select(["conversation", "part"]).append_column(
            "previous", previous_turns
        )
        boundaries = boundaries.append_column("enters", pa.array(states, pa.int32()))
        return boundaries.append_column(
            "leaves", pa.array([*states[1:], None], pa.int32())
        )

    last_turn = _to_neighbor_struct(F.element_at("rows", -1)).alias("last")
    summaries = parts.select(
        "conversation",
        "part",
        last_turn,
        summarize_paths(*_role_and_defect_columns()).alias("summary"),
    )
    key_type = rows.schema["conversation"].dataType.simpleString()
    schema = f"conversation {key_type}, part long, previous {_NEIGHBOR_SCHEMA}, enters int, leaves int"
    boundaries_df = summaries.groupBy("conversation").applyInArrow(
        resolve_boundaries, schema
    )
    return lookup_join(parts, boundaries_df, ["conversation", "part"]).withColumn(
        "is_whole", F.lit(False)
    )


def _repair_parts(parts: DataFrame, costs: Costs) -> DataFrame:
    @F.arrow_udf(_PLAN_SCHEMA)
    def plan_repairs(
        initials: pa.Array,
        defects: pa.Array,
        start_states: pa.Array,
        end_states: pa.Array,
    ) -> pa.Array:
        return _compute_repair_plans(
            *(
                values.to_pylist()
                for values in (initials, defects, start_states, end_states)
            ),
            costs,
        )

    def build_repaired_turn(source_index: Column, new_role: Column) -> Column:
        row = F.get("rows", source_index)
        role = F.coalesce(new_role, row["role"])
        text = null_to_empty(row["text"])
        return F.struct(role.alias("role"), text.alias("text"))

    def count_matches(array_col: str, predicate: Callable[..., Column]) -> Column:
        return F.size(F.filter(array_col, predicate)).cast("long")

    def get_previous_turn(index: Column) -> Column:
        return F.when(
            index > 0, _to_neighbor_struct(F.get("rows", index - 1))
        ).otherwise(F.col("previous"))

    def is_invalid_transition(row: Column, index: Column) -> Column:
        return ~F.concat(
            get_previous_turn(index)["initial"], _to_neighbor_struct(row)["initial"]
        ).isin(*_VALID_ROLE_TRANSITIONS)

    def has_new_turn_number(row: Column, index: Column) -> Column:
        return row["turn"].isNotNull() & ~row["turn"].eqNullSafe(
            get_previous_turn(index)["turn"]
        )

    initials, defects = _role_and_defect_columns()
    planned_df = parts.withColumn("faults", defects)
    planned_df = planned_df.withColumn(
        "plan", plan_repairs(initials, "faults", "enters", "leaves")
    )
    return planned_df.select(
        "conversation.conv_id",
        "part",
        "is_whole",
        F.zip_with("plan.sources", "plan.roles", build_repaired_turn).alias("repaired"),
        "plan.audit",
        "plan.cost",
        *(
            count_matches("faults", lambda defect: defect == name).alias(name)
            for name in _DEFECT_TYPES
        ),
        count_matches("rows", is_invalid_transition).alias("illegal"),
        count_matches("rows", has_new_turn_number).alias("n_numbers"),
        F.array_min("rows.turn").alias("first_turn"),
        F.array_max("rows.turn").alias("last_turn"),
    )


def _role_and_defect_columns() -> tuple[Column, Column]:
    """Return array columns with the role initial and defect type of each of a part's `rows`."""

    def classify_defect(row: Column) -> Column:
        last_char = F.right(F.rtrim(row["text"], F.lit(WHITE_SPACE_CHARS)), F.lit(1))
        defect = F.when(last_char == "", BLANK).when(row["is_repeat"], DUPLICATE)
        return defect.when(~last_char.isin(*".!?"), TRUNCATED)

    return F.transform(
        "rows", lambda row: _to_neighbor_struct(row)["initial"]
    ), F.transform("rows", classify_defect)


def _to_neighbor_struct(row: Column) -> Column:
    return F.struct(
        row["turn"].alias("turn"), F.left(row["role"], F.lit(1)).alias("initial")
    )


def _compute_repair_plans(
    initials: list, defects: list, start_states: list, end_states: list, costs: Costs
) -> pa.Array:
    # Cache the plans, since many conversations share the same sequence of roles and defects.
    @lru_cache(4096)
    def solve(
        initials: tuple, defects: tuple, start_state: int, end_state: int | None
    ) -> tuple:
        paths = PathWeights(list(zip(initials, defects)), costs)
        min_weight = paths.lightest(end_state)[start_state]
        audit = paths.audit(min_weight)
        repaired = list(replay_edits(audit, initials, start_state))
        return (
            paths.cost(min_weight),
            audit,
            [turn[0] for turn in repaired],
            [turn[1] for turn in repaired],
        )

    fields = {"cost": pa.int64(), "audit": pa.string()}
    fields |= {"sources": pa.list_(pa.int32()), "roles": pa.list_(pa.string())}
    plans = map(
        solve, map(tuple, initials), map(tuple, defects), start_states, end_states
    )
    return pa.array(plans, pa.struct(fields))


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted parts per conversation, streaming the text since SHA-256 is not mergeable."""
    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for _, conversation_rows in groupby(rows, lambda row: row["conv_id"].to_pylist()):
        hasher = hashlib.sha256()
        separator = ""
        totals = Counter()
        audits = []
        turn_range = {}
        for row in conversation_rows:
            [part] = row.to_pylist()
            if part["repaired"]:
                hasher.update((separator + part["repaired"]).encode())
                separator = "\n"
            if part["first_turn"] is not None:
                turn_range.setdefault("first_turn", part["first_turn"])
                turn_range["last_turn"] = part["last_turn"]
            totals.update({name: part[name] for name in _ADDITIVE_COLUMNS})
            audits.append(part["audit"])
        merged = {**part, **totals, **turn_range}
        merged |= {"audit": "".join(audits), "repaired": hasher.hexdigest()}
        yield pa.RecordBatch.from_pylist([merged], row.schema)
