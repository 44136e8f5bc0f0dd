"""Format conversations for training, with a loss mask flag on every text segment.

A template defines the turn delimiters, the roles to train on, and the allowed role transitions.
Transitions are validated by a finite-state machine whose state is the previous turn's role.

A typical conversation becomes one row, and its text is shuffled once. Very long conversations are
split into parts of up to 1,024 turns. Only one small summary row per part is shuffled to a common
task, to propagate the state between parts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.expressions import null_to_empty
from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize, materialize_measured, release

PART_BITS = 10

_ESCAPE = "\\"
_MAX_BLOCK_ID = 2**63 - 1

# A block is a range of turn numbers. It has one piece unless duplicate numbers make it oversized.
_BLOCK_KEYS = ["conversation", "block"]
_PART_KEYS = [*_BLOCK_KEYS, "piece"]


@dataclass(frozen=True)
class Template:
    """Chat template that renders `turn_start`, role, `role_end`, text, `turn_end` and `separator`.

    Backslashes and delimiters inside texts and roles are escaped as a backslash followed by a digit.
    This prevents text from injecting another turn and keeps the formatting reversible.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            not marker or marker[0].isdigit() or _ESCAPE in marker
            for marker in self._controls[1:]
        ):
            raise ValueError(
                "A marker may not be blank, start with a digit or hold a backslash."
            )
        other_markers = filter(None, (self.turn_start, self.role_end, self.separator))
        if (
            _has_suffix_prefix_overlap(self.role_end, self.role_end)
            or _has_suffix_prefix_overlap(self.turn_end, self.turn_end)
            or any(_can_overlap(self.turn_end, marker) for marker in other_markers)
        ):
            raise ValueError(
                "The ends of roles and turns must not overlap themselves or others."
            )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether `role` is a valid transition from `state` (null before the first turn)."""
        map_args = (
            F.lit(arg)
            for source, targets in self.next_roles.items()
            for arg in (source, list(targets))
        )
        transitions = F.create_map(*map_args).cast("map<string, array<string>>")
        allowed_roles = F.when(state.isNull(), F.lit(list(self.first_roles))).otherwise(
            transitions[state]
        )
        return F.coalesce(F.array_contains(allowed_roles, role), F.lit(False))

    def segments(self, turn: Column) -> Column:
        """Render a struct of `role` and `text` as segments, each with a `text` and `loss` flag."""
        is_trained = turn["role"].isin(*self.trained_roles)
        role = _escape(turn["role"], self._controls)
        segments = (
            (
                F.concat(F.lit(self.turn_start), role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (_escape(turn["text"], self._controls[:-1]), is_trained),
            (F.lit(self.turn_end), is_trained & self.train_turn_end),
            (F.lit(self.separator), F.lit(False)),
        )
        return F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        )

    def unescape(self, text: Column) -> Column:
        for code, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(control))
        return text

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text back into an array of turns with `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role = F.substring_index(body, self.role_end, 1)
            text = F.substr(body, F.length(role) + len(self.role_end) + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted_text, rf"\Q{self.turn_end}{self.separator}\E")
        return F.transform(F.array_remove(turns, ""), lambda turn: parse_turn(turn))

    @property
    def _controls(self) -> tuple[str, ...]:
        """Control sequences to escape in roles. The last one does not need escaping in texts."""
        return _ESCAPE, self.turn_start.strip(), self.turn_end, self.role_end


def format_conversations(
    turns: DataFrame, template: Template | None = None
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with its `segments` and their concatenated `text`.

    A conversation has `n_parts` parts, numbered from 0; turns 0 to 1,023 fit in a single row.
    Invalid conversations are formatted too, and every row includes the validation result:
    `first_fault` is the zero-based index of the first out-of-order turn, or null if there is none,
    and `is_valid` also requires the conversation to end with one of the template's `last_roles`.

    `turns` are ordered by `turn` with nulls last, then by `role` and `text`, where nulls are treated
    as empty strings. Duplicate rows are kept as separate turns, rows with a null `conv_id` form one
    conversation, and other columns are ignored. Empty input returns no rows.
    """
    template = template or Template()
    block_id = F.coalesce(
        F.shiftright(F.col("turn").cast("long"), PART_BITS), F.lit(_MAX_BLOCK_ID)
    )
    turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        block_id.alias("block"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    block_counts = turns.groupBy(*_BLOCK_KEYS).count().groupBy("conversation")
    is_long = ((F.count("*") > 1) | (F.max("count") > 1 << PART_BITS)).alias("is_long")
    long_conversations, metrics = materialize_measured(
        block_counts.agg(is_long).filter("is_long"), n=F.count("*")
    )
    if not metrics["n"]:
        parts = _format_single_part(turns, template)
    else:
        short_df, long_df = (
            turns.join(long_conversations, "conversation", how)
            for how in ("anti", "semi")
        )
        parts = _format_single_part(short_df, template).unionByName(
            _format_multi_part(long_df, template)
        )
    segments = F.flatten(F.transform("turns", lambda turn: template.segments(turn)))
    return parts.withColumn("segments", segments).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        "first_fault",
        "is_valid",
    )


def _format_single_part(turns: DataFrame, template: Template) -> DataFrame:
    """Group and validate single-part conversations without shuffling their `turns` again."""
    parts = turns.groupBy("conversation").agg(
        F.min("block").alias("block"),
        F.lit(0).alias("piece"),
        _collect_sorted_turns("role", "text").alias("turns"),
    )
    return _run_state_machine(
        parts.withColumn("roles", F.col("turns.role")), template, "turns"
    )


def _format_multi_part(turns: DataFrame, template: Template) -> DataFrame:
    """Split conversations too long for one task into parts and join their validation results."""
    parts = _split_oversized_blocks(turns).groupBy(*_PART_KEYS)
    validation_df = _run_state_machine(
        parts.agg(_collect_sorted_turns("role")["role"].alias("roles")), template
    )
    return lookup_join(
        parts.agg(_collect_sorted_turns("role", "text").alias("turns")),
        validation_df,
        _PART_KEYS,
    )


def _collect_sorted_turns(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", *columns)))


def _split_oversized_blocks(turns: DataFrame) -> DataFrame:
    """Add a `piece` column that splits each oversized block into ordered chunks of bounded size."""
    oversized_blocks = (
        turns.groupBy(*_BLOCK_KEYS).count().filter(F.col("count") > 1 << PART_BITS)
    )
    oversized_blocks, metrics = materialize_measured(
        oversized_blocks, blocks=F.count("*")
    )
    unsplit_df = turns.withColumn("piece", F.lit(0))
    if not metrics["blocks"]:
        release(oversized_blocks)
        return unsplit_df

    # A materialized row id acts as a tiebreaker, so the sort can spread identical rows across tasks.
    row_id = F.monotonically_increasing_id()
    oversized_turns = materialize(
        turns.join(oversized_blocks, _BLOCK_KEYS, "left_semi").withColumn(
            "piece", row_id
        )
    )
    sorted_df = oversized_turns.orderBy(*_BLOCK_KEYS, "turn", "role", "text", "piece")
    split_df = materialize(
        sorted_df.withColumn("piece", F.shiftright(row_id, PART_BITS))
    )
    release(oversized_turns)
    return unsplit_df.join(oversized_blocks, _BLOCK_KEYS, "left_anti").unionByName(
        split_df
    )


def _run_state_machine(
    parts: DataFrame, template: Template, *passthrough_cols: str
) -> DataFrame:
    """Validate the `roles` of each part, starting from the final state of the previous part."""
    roles = F.col("roles")
    transition_checks = F.transform(
        roles, lambda role, i: (i == 0) | template.allows(F.get(roles, i - 1), role)
    )
    summaries = parts.select(
        *_PART_KEYS,
        *passthrough_cols,
        F.size(roles).alias("n_turns"),
        roles[0].alias("first_role"),
        F.element_at(roles, -1).alias("state"),
        (F.nullif(F.array_position(transition_checks, False), F.lit(0)) - 1).alias(
            "inner_fault"
        ),
    )

    running_window = Window.partitionBy("conversation").orderBy("block", "piece")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_valid_start = template.allows(
        F.lag("state").over(running_window), F.col("first_role")
    )
    turn_offset = F.sum("n_turns").over(running_window) - F.col("n_turns")
    fault_index = turn_offset + F.when(has_valid_start, F.col("inner_fault")).otherwise(
        0
    )
    first_fault = F.min("fault").over(full_window)
    has_valid_end = F.last("state").over(full_window).isin(*template.last_roles)
    return summaries.withColumn("fault", fault_index).select(
        *_PART_KEYS,
        *passthrough_cols,
        (F.count("*").over(running_window) - 1).alias("part"),
        F.count("*").over(full_window).alias("n_parts"),
        first_fault.alias("first_fault"),
        (first_fault.isNull() & has_valid_end).alias("is_valid"),
    )


def _escape(text: Column, controls: tuple[str, ...]) -> Column:
    for code, control in enumerate(controls):
        text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{code}"))
    return text


def _has_suffix_prefix_overlap(left: str, right: str) -> bool:
    return any(left.endswith(right[:length]) for length in range(1, len(right)))


def _can_overlap(left: str, right: str) -> bool:
    return (
        left in right
        or right in left
        or _has_suffix_prefix_overlap(left, right)
        or _has_suffix_prefix_overlap(right, left)
    )
