"""Heuristic quality filtering with thresholds on text length, symbols, stop words and lines.

The rules compile to a single column expression of built-in functions, so they run as part of the
scan with no shuffle or Python UDF. Most default thresholds come from Rae et al., "Scaling language
models: methods, analysis and insights from training Gopher" (2021).
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.expressions import (
    WHITE_SPACE_CHARS,
    let,
    count_matching_chars,
    null_to_empty,
    split_words,
)

REPEAT_NGRAM_SIZE = 3

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as be by for have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se una y
    """.split())

COUNT_FIELDS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_non_letters", "n_capitals", "n_stop_words"),
    *("n_lines", "n_finished_lines", "n_bullet_lines", "n_ellipsis_lines"),
)


@dataclass(frozen=True)
class ThresholdRule:
    """Requires `count`, or the ratio `count / per`, to be between `low` and `high` inclusive.

    `count` and `per` name `COUNT_FIELDS`. The comparison is exact, and a ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if not {self.count, self.per or self.count} <= set(COUNT_FIELDS):
            raise ValueError(
                f"{self.name} must be made of these counts: {', '.join(COUNT_FIELDS)}."
            )

    def is_broken(self, counts: Column) -> Column:
        denominator = counts[self.per] if self.per else F.lit(1).cast("long")

        def compare_to(threshold: float) -> Column:
            fraction = Fraction(threshold).limit_denominator()
            return (
                counts[self.count] * fraction.denominator
                - denominator * fraction.numerator
            )

        is_too_low = F.lit(False) if self.low is None else compare_to(self.low) < 0
        return (
            is_too_low
            if self.high is None
            else is_too_low | (compare_to(self.high) > 0)
        )


BASE_RULES = (
    ThresholdRule("length", "n_words", low=50),
    ThresholdRule("repeated_words", "n_repeat_words", per="n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    ThresholdRule("word_length", "word_chars", per="n_words", low=3, high=10),
    ThresholdRule("symbols", "n_symbols", per="n_words", high=0.1),
    ThresholdRule("non_letters", "n_non_letters", per="word_chars", high=0.3),
    ThresholdRule("capitals", "n_capitals", per="word_chars", high=0.2),
    ThresholdRule("stop_words", "n_stop_words", per="n_words", low=0.05),
    ThresholdRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.3),
    ThresholdRule("finished_lines", "n_finished_lines", per="n_lines", low=0.12),
    ThresholdRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    ThresholdRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def verdict(
    text: Column | str,
    rules: Sequence[ThresholdRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the full text's `COUNT_FIELDS`, `failed_rules` names and `kept` flag.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered
    by a trigram that occurs more than once. Null text is treated as empty, so all its counts are 0.
    """

    def build_verdict(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        count_cols = (counts[name].alias(name) for name in COUNT_FIELDS)
        return F.struct(
            *count_cols,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return let(_compute_text_counts(null_to_empty(text), stop_words), build_verdict)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[ThresholdRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace the `verdict` column, computed on each row's `text` without truncation.

    Other columns and duplicate rows are preserved. Empty input produces empty output.
    """
    return docs.withColumn("verdict", verdict("text", rules, stop_words))


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[ThresholdRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to rows whose `text` passes every rule. Null text fails the default length rule."""
    return docs.filter(verdict("text", rules, stop_words)["kept"])


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]

        def count_matching_lines(pattern: str) -> Column:
            return F.size(
                F.filter(lines, lambda line: _extract_line_ends(line).rlike(pattern))
            )

        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matching_chars(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_non_letters": count_matching_chars(
                text, r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
            ),
            "n_capitals": count_matching_chars(text, r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_finished_lines": count_matching_lines(r"[.!?\"'”»。]\z"),
            "n_bullet_lines": count_matching_lines(r"\A[-*•‣◦]"),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\z"),
        }
        return F.struct(
            *(values[name].cast("long").alias(name) for name in COUNT_FIELDS)
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _extract_line_ends(line: Column) -> Column:
    """Return the trimmed line's first and last three characters, to avoid full-line regex scans."""
    trimmed = F.trim(line, F.lit(WHITE_SPACE_CHARS))
    return F.concat_ws(" ", F.left(trimmed, F.lit(1)), F.right(trimmed, F.lit(3)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using sorting to find them in O(n log n).

    Integers sort much faster than strings, so the first pass sorts n-gram hashes, with the position
    packed into the low 32 bits. Only n-grams with duplicate hashes are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def pack_key(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), pack_key
    )
    candidates = _filter_duplicates_by_key(keys, lambda key: F.shiftright(key, 32))
    starts = _filter_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["run"]
    )["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_NGRAM_SIZE - 1))
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > REPEAT_NGRAM_SIZE, n_covered).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the `values` whose `key` occurs more than once. They must sort primarily by `key`."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)
