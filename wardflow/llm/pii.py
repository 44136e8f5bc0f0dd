"""PII detection and redaction with boosted trees over high-recall candidate spans.

Well-formed addresses, card numbers and international phone numbers are marked `certain`. The trees
score every other candidate on its format and context. The raw score is calibrated to a probability
on a held-out set, which is also used to select a decision threshold for each kind of PII.

The fitted model compiles to one SQL expression, so texts are never shuffled and stay in the JVM.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.expressions import let, null_to_empty, prefix_scan
from wardflow.llm.pii_candidates import PII_KINDS, find_candidates
from wardflow.llm.pii_examples import generate_synthetic_examples
from wardflow.llm.sampling import bounded_sample, lot
from wardflow.llm.trees import Tree, fit_boosted_trees, sigmoid

MAX_TEXTS = 6000

_CALIBRATION_FRACTION = 0.3
# Assumed cost of a missed span, relative to one unnecessary redaction.
_FALSE_NEGATIVE_COST = 2


@dataclass(frozen=True)
class PiiModel:
    """Boosted `trees`, their Platt scaling parameters, and a decision threshold per PII kind."""

    trees: tuple[Tree, ...]
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(cls, annotated_df: DataFrame, *, max_texts: int = MAX_TEXTS) -> "PiiModel":
        """Train on at most `max_texts` rows, each a short `text` and all its ground-truth `spans`.

        A candidate is labelled positive if its `kind`, `start` and `end` match a ground-truth span.
        """
        sample_df = bounded_sample(
            annotated_df.select("text", "spans"), max_texts, "text"
        )
        candidates_df = sample_df.select(
            "text", "spans", F.inline(find_candidates(null_to_empty("text")))
        )

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == F.col("start")) & (
                span["end"] == F.col("end")
            )
            return same_offsets & (span["kind"] == F.col("kind"))

        is_positive = F.coalesce(
            F.exists("spans", matches_candidate), F.lit(False)
        ).cast("double")
        rows = candidates_df.filter(~F.col("certain"))
        rows = rows.select(
            "kind", "features", is_positive, lot(F.lit(1), "text")
        ).collect()
        if not rows:
            raise ValueError(
                "The annotated texts hold no uncertain candidate to learn from."
            )
        kinds, features, labels, split_keys = map(np.array, zip(*rows))

        holdout = split_keys < _CALIBRATION_FRACTION
        trees = fit_boosted_trees(
            features[~holdout].T.copy(), labels[~holdout], n_trees=30, depth=5, rate=0.5
        )
        raw_scores = sum(
            (tree.predict(features[holdout].T) for tree in trees),
            np.zeros(holdout.sum()),
        )
        slope, offset = _calibrate(raw_scores, labels[holdout])
        probs, kinds, labels = (
            sigmoid(slope * raw_scores + offset),
            kinds[holdout],
            labels[holdout],
        )
        thresholds = {
            k: _threshold(probs[kinds == k], labels[kinds == k]) for k in PII_KINDS
        }
        return cls(tuple(trees), slope, offset, thresholds)

    @classmethod
    def from_made_up_examples(cls, spark: SparkSession) -> "PiiModel":
        return cls.fit(generate_synthetic_examples(spark, MAX_TEXTS))

    @classmethod
    def from_fields(
        cls,
        trees: list[dict],
        slope: float,
        offset: float,
        thresholds: dict[str, float],
    ) -> "PiiModel":
        """Rebuild a model from its JSON-deserialized fields."""
        return cls(
            tuple(Tree.from_fields(**tree) for tree in trees), slope, offset, thresholds
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace `spans`: the PII detected in each row's full `text`, sorted by position.

        Each span has a `kind`, a `start` and an exclusive `end` in code points, a `certain` flag
        and a `probability`. Certain spans are always kept, even if they overlap; any other span is
        dropped if it is nested in a retained one. Spans with the same start follow the order of
        `PII_KINDS`. A null text has no spans. Other columns and duplicate rows are preserved.
        """
        return self._with_spans(docs, "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in `text` with a placeholder like `[EMAIL]`, changing nothing else.

        Overlapping spans are merged into the first span's placeholder. A null text stays null.
        """
        spans_col = "spans" + "_" * max(map(len, docs.columns))
        spans_df = self._with_spans(docs, spans_col)
        return spans_df.withColumn(
            "text", _redact_spans(F.col("text"), F.col(spans_col))
        ).drop(spans_col)

    def _with_spans(self, docs: DataFrame, output_col: str) -> DataFrame:
        raw_score_sql = " + ".join(
            tree.sql("candidate.features") for tree in self.trees
        )
        log_odds_sql = f"{self.slope!r}D * ({raw_score_sql}) + {self.offset!r}D"
        scored_spans = F.expr(
            f"""transform({output_col}, candidate -> struct(
                candidate.kind, candidate.start, candidate.end, candidate.certain,
                IF(candidate.certain, 1D, 1 / (1 + exp(-({log_odds_sql})))) AS probability))"""
        )
        threshold_map = F.create_map(
            *(F.lit(value) for entry in self.thresholds.items() for value in entry)
        )
        accepted_spans = F.filter(
            scored_spans,
            lambda span: span["probability"] >= threshold_map[span["kind"]],
        )
        candidates_df = docs.withColumn(
            output_col, find_candidates(null_to_empty("text"))
        )
        return candidates_df.withColumn(
            output_col, _sort_spans_by_position(_drop_nested_spans(accepted_spans))
        )


def _sort_spans_by(
    spans: Column, key: Callable[[Column], tuple[Column, ...]]
) -> Column:
    keyed = F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    return F.sort_array(keyed)["span"]


def _sort_spans_by_position(spans: Column) -> Column:
    kinds = F.lit(list(PII_KINDS))
    return _sort_spans_by(
        spans, lambda span: (span["start"], F.array_position(kinds, span["kind"]))
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are contained in another span, unless they are marked `certain`."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["certain"] | (
                span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return F.filter(sorted_spans, should_keep)

    sorted_spans = _sort_spans_by(
        spans, lambda s: (s["start"], -s["end"], ~s["certain"], -s["probability"])
    )
    return let(
        sorted_spans,
        lambda arr: let(
            prefix_scan(arr["end"], F.greatest), lambda ends: filter_spans(arr, ends)
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def placeholder_and_gap(span: Column, i: Column) -> Column:
            is_first = span["start"] >= F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.when(is_first, F.format_string("[%S]", span["kind"]))
            gap_end = F.coalesce(4 * F.get(spans, i + 1)["start"], F.length(encoded))
            gap = F.substring(encoded, 4 * max_ends[i] + 1, gap_end - 4 * max_ends[i])
            # The decoder strips a leading byte order mark, so prepend one to preserve the text's own.
            gap_with_bom = F.concat(F.unhex(F.lit("0000FEFF")), gap)
            return F.concat_ws("", placeholder, F.decode(gap_with_bom, "UTF-32"))

        return F.array_join(F.transform(spans, placeholder_and_gap), "")

    max_ends = prefix_scan(spans["end"], F.greatest)
    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    tail = let(
        utf32, lambda encoded: let(max_ends, lambda ends: replace_spans(encoded, ends))
    )
    head = F.left(text, spans[0]["start"])
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(head, tail))


def _calibrate(raw_scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: return the slope and offset of a logistic fit to smoothed labels."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([raw_scores, np.ones_like(raw_scores)])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(coefficients @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probs >= thresholds[:, None]
    costs = predictions @ (1 - labels) + _FALSE_NEGATIVE_COST * (~predictions @ labels)
    return float(
        thresholds[
            np.argmin(costs + np.abs(thresholds - 1 / (1 + _FALSE_NEGATIVE_COST)))
        ]
    )
