"""Audit how document filters interact by measuring what each removes in every filter order.

Five filters have 32 subsets. Each document is encoded as a 32-bit *survival bitmask*, where bit S
is set if it passes every filter in subset S. A positional popcount per part and label gives the
number of survivors of each subset, and the metrics for all 120 permutations are differences of
those counts. The corpus is therefore scanned once, regardless of the number of permutations.

Each task computes popcounts with carry-save adders (Klarqvist, Muła and Lemire, "Efficient
computation of positional population counts using SIMD instructions", 2021). Only these partial
counts are shuffled, so a part that contains most of the corpus does not become a hot key.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.expressions import (
    let,
    count_matching_chars,
    null_to_empty,
    split_words,
)
from wardflow.llm.words import expand_ranges, offsets, run_starts
from wardflow.workspace import materialize

MAX_FILTERS = 5
N_SUBSETS = 1 << MAX_FILTERS
MAX_LABELS = 16

# Truth table: for each filter, a bitmask of the subsets that exclude it.
_SUBSETS_WITHOUT_FILTER = (0x55555555, 0x33333333, 0x0F0F0F0F, 0x00FF00FF, 0x0000FFFF)
_STEPS_SCHEMA = (
    "array<struct<filter_order: string, step: int, earlier: int, filter: int>>"
)


def evaluate_standard_filters(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` (as `part`) and failure flags for five standard filters.

    - `A`: it has fewer than 200 words.
    - `B`: fewer than half of its words are distinct.
    - `C`: more than 2% of its code points are uppercase ASCII letters.
    - `D`: it contains any of `#$%&*|`.
    - `E`: it is an exact duplicate (by SHA-256) of a document with a smaller id, whether or not
      that document fails a filter.

    A null text or source is treated as empty. Rows with equal or null ids are not duplicates of
    each other. Texts are never truncated or shuffled, and other columns are ignored.
    """
    text = null_to_empty("text")

    def evaluate_word_filters(words: Column) -> Column:
        is_repetitive = 2 * F.size(F.array_distinct(words)) < F.size(words)
        return F.struct((F.size(words) < 200).alias("A"), is_repetitive.alias("B"))

    flags = docs.select(
        "doc_id",
        null_to_empty("source").alias("part"),
        let(split_words(text), evaluate_word_filters).alias("words"),
        (count_matching_chars(text, "[A-Z]").cast("long") * 50 > F.length(text)).alias(
            "C"
        ),
        text.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    flags = materialize(flags)
    originals = flags.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Include the id in the join key so that a heavily duplicated text does not cause skew.
    joined = flags.join(
        originals.withColumn("is_first", F.lit(True)), originals.columns, "left"
    )
    is_duplicate = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return joined.select("doc_id", "part", "words.*", "C", "D", is_duplicate.alias("E"))


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | str,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return metrics per (`part`, `filter_order`, `step`) for up to five single-letter filters.

    All counts are within a part:

    - `kept`: rows remaining after the step.
    - `removed`: rows removed by the step.
    - `redundant`: rows that fail the step's filter but were removed by an earlier step.
    - `unique_fails`: rows that fail the step's filter and no other.
    - `<label>_lost`: removed rows that have the label, for each of `labels`.
    - `shapley`: the filter's `removed` count, summed over all filter orders.

    A null failure flag counts as a pass, a null label as absent, and a null part as the empty
    string. Rows are not deduplicated. Empty input has no parts and yields an empty result.
    """
    labels = labels or {}
    if not 0 < len(failures) <= MAX_FILTERS or any(len(name) != 1 for name in failures):
        raise ValueError(f"Name 1 to {MAX_FILTERS} filters, each by a single letter.")
    if len(labels) > MAX_LABELS:
        raise ValueError(f"At most {MAX_LABELS} labels can be followed at once.")
    survivors = count_subset_survivors(
        df, list(failures.values()), part, list(labels.values())
    )
    return _compute_permutation_metrics(survivors, list(failures), list(labels))


def survival_bitmask(failures: Sequence[Column]) -> Column:
    """Return a 32-bit mask where bit S is set if the row passes every filter in bitset S."""
    all_ones = F.lit((1 << N_SUBSETS) - 1)
    masks = (
        F.when(fails, mask).otherwise(all_ones)
        for fails, mask in zip(failures, _SUBSETS_WITHOUT_FILTER)
    )
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks, all_ones)


def count_subset_survivors(
    df: DataFrame,
    failures: Sequence[Column],
    part: Column | str,
    labels: Sequence[Column],
) -> DataFrame:
    """Count the `survivors` of each filter subset per `part`: for all rows, then for each label."""
    bits = (
        F.when(has_label, 1 << bit).otherwise(0) for bit, has_label in enumerate(labels)
    )
    bitmasks = df.select(
        null_to_empty(part), sum(bits, F.lit(0)), survival_bitmask(failures)
    )
    partial_counts = bitmasks.toDF("part", "labels", "word").mapInArrow(
        _count_batches, "part string, labels int, counts array<long>"
    )
    totals = F.array(*(F.sum(F.col("counts")[subset]) for subset in range(N_SUBSETS)))
    by_labels = partial_counts.groupBy("part", "labels").agg(totals.alias("counts"))

    def sum_counts(label_mask: int) -> Column:
        def add_if_matching(acc: Column, x: Column) -> Column:
            summed = F.zip_with(acc, x["counts"], lambda left, right: left + right)
            return F.when(
                x["labels"].bitwiseAND(label_mask) == label_mask, summed
            ).otherwise(acc)

        return F.aggregate(
            "sets", F.array_repeat(F.lit(0).cast("long"), N_SUBSETS), add_if_matching
        )

    label_sets = F.collect_list(F.struct("labels", "counts"))
    by_part = by_labels.groupBy("part").agg(label_sets.alias("sets"))
    label_masks = [0, *(1 << bit for bit in range(len(labels)))]
    return by_part.select(
        "part", F.array(*map(sum_counts, label_masks)).alias("survivors")
    )


def positional_popcounts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each group of `sizes` consecutive 32-bit words.

    A carry-save adder reduces three words to a sum of the same weight and a carry of twice that
    weight. Once a group has a single word left at a weight, that word holds one binary digit of
    each of the group's 32 counts.
    """
    counts = np.zeros((len(sizes), N_SUBSETS), np.int64)
    weight = 1
    groups = np.repeat(np.arange(len(sizes)), sizes)
    while len(words):
        carries, carry_groups = [words[:0]], [groups[:0]]
        while len(starts := run_starts(groups)) < len(words):
            (a, b, c), groups = _group_adder_inputs(words, groups, starts)
            words, carry = a ^ b ^ c, (a & b) | ((a ^ b) & c)
            carries.append(carry[carry != 0])
            carry_groups.append(groups[carry != 0])
        counts[groups] += weight * (words[:, None] >> np.arange(N_SUBSETS) & 1)
        groups = np.concatenate(carry_groups)
        order = groups.argsort(kind="stable")
        words = np.concatenate(carries)[order]
        groups = groups[order]
        weight = 2 * weight
    return counts


def _group_adder_inputs(
    words: np.ndarray, groups: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three adder input arrays, zero-padded per group, and each adder's group id."""
    sizes = np.diff(starts, append=len(words))
    n_adders = -(-sizes // 3)
    inputs = np.zeros(3 * n_adders.sum(), np.uint32)
    inputs[expand_ranges(3 * offsets(n_adders)[:-1], sizes)] = words
    return inputs.reshape(-1, 3).T, np.repeat(groups[starts], n_adders)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        part_ids = batch["part"].dictionary_encode().indices.to_numpy().astype(np.int64)
        keys = part_ids << MAX_LABELS | batch["labels"].to_numpy()
        order = keys.argsort(kind="stable")
        starts = run_starts(keys[order])
        bitmasks = batch["word"].to_numpy().astype(np.uint32)
        counts = positional_popcounts(
            bitmasks[order], np.diff(starts, append=len(keys))
        )
        groups = batch.select(["part", "labels"]).take(order[starts])
        yield groups.append_column("counts", pa.array(list(counts)))


def _compute_permutation_metrics(
    survivors: DataFrame, filter_names: list[str], labels: list[str]
) -> DataFrame:
    n_filters = len(filter_names)
    pass_counts = F.col("survivors")[0]
    full_mask = (1 << n_filters) - 1

    def compute_shapley(filter_bit: int) -> Column:
        """Sum the rows that a filter removes over all permutations.

        A subset of k other filters precedes it in k! (n - 1 - k)! of the permutations.
        """
        return sum(
            factorial(subset.bit_count())
            * factorial(n_filters - 1 - subset.bit_count())
            * (pass_counts[subset] - pass_counts[subset | filter_bit])
            for subset in range(full_mask + 1)
            if not subset & filter_bit
        )

    steps = [
        {
            "filter_order": "".join(filter_names[i] for i in order),
            "step": position + 1,
            "earlier": sum(1 << i for i in order[:position]),
            "filter": order[position],
        }
        for order in permutations(range(n_filters))
        for position in range(n_filters)
    ]
    shapley_values = F.array(*(compute_shapley(1 << i) for i in range(n_filters)))
    prior_mask = F.col("earlier")
    filter_bit = F.expr("shiftleft(1, filter)")

    def count_removed(counts: Column) -> Column:
        return counts[prior_mask] - counts[prior_mask + filter_bit]

    by_label = {label: F.col("survivors")[i] for i, label in enumerate(labels, 1)}
    lost_cols = (
        count_removed(counts).alias(f"{label}_lost")
        for label, counts in by_label.items()
    )
    return (
        survivors.withColumn("shares", shapley_values)
        .select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)))
        .select(
            "part",
            "filter_order",
            "step",
            pass_counts[prior_mask + filter_bit].alias("kept"),
            count_removed(pass_counts).alias("removed"),
            (
                pass_counts[0] - pass_counts[filter_bit] - count_removed(pass_counts)
            ).alias("redundant"),
            (pass_counts[full_mask - filter_bit] - pass_counts[full_mask]).alias(
                "unique_fails"
            ),
            *lost_cols,
            F.col("shares")[F.col("filter")].alias("shapley"),
        )
    )
