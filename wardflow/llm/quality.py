"""Text quality scoring with a sparse rule ensemble (RuleFit) over text statistics.

Shallow boosted trees are trained on a bounded sample, and the path to each node becomes a rule.
L1-regularized (lasso) logistic regression then selects a small subset of the rules (Friedman and
Popescu, "Predictive learning via rule ensembles", 2008). The model is interpretable and compiles
to a single column expression, so scoring runs as part of the scan.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.expressions import (
    let,
    count_matching_chars,
    null_to_empty,
    split_words,
)
from wardflow.llm.sampling import bounded_sample
from wardflow.llm.trees import (
    Condition,
    fit_boosted_trees,
    prior_log_odds,
    sigmoid,
    sigmoid_column,
)

MIN_ACCEPTABLE_SCORE = 0.3

STATISTICS = (
    "n_words",
    "chars_per_word",
    "words_per_line",
    "word_variety",
    "short_word_share",
    "distinct_line_share",
    "finished_line_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
)

Rule = tuple[Condition, ...]

_SYMBOL_PATTERN = r"[^\x20a-z\p{L}\p{M}\p{N}\s.,'’]"
_MAX_SWEEPS = 60


def statistics(text: Column) -> Column:
    """Compute a struct of `STATISTICS` over the full text. Null or empty text yields all zeros."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def compute_statistics(parsed: Column) -> Column:
        text = parsed["text"]
        words = parsed["words"]
        lines = parsed["lines"]
        n_chars = parsed["n_chars"]
        n_words = F.size(words)
        n_lines = F.size(lines)
        short_words = F.filter(words, lambda word: F.octet_length(word) <= 3)
        punctuated_lines = F.filter(
            lines, lambda line: F.right(F.rtrim(line), F.lit(1)).isin(*'.?!"。')
        )
        values = {
            "n_words": n_words.cast("double"),
            "chars_per_word": safe_divide(n_chars, n_words),
            "words_per_line": safe_divide(n_words, n_lines),
            # Use logs because the raw type-token ratio drops with length, penalizing long texts.
            "word_variety": safe_divide(
                F.log1p(F.size(F.array_distinct(words))), F.log1p(n_words)
            ),
            "short_word_share": safe_divide(F.size(short_words), n_words),
            "distinct_line_share": safe_divide(
                F.size(F.array_distinct(lines)), n_lines
            ),
            "finished_line_share": safe_divide(F.size(punctuated_lines), n_lines),
            "upper_case_share": safe_divide(
                count_matching_chars(text, r"\p{Lu}"), n_chars
            ),
            "digit_share": safe_divide(count_matching_chars(text, "[0-9]"), n_chars),
            "symbol_share": safe_divide(
                count_matching_chars(text, _SYMBOL_PATTERN), n_chars
            ),
            "sentence_ends_per_word": safe_divide(
                F.size(F.split(text, r"\.")) - 1, n_words
            ),
        }
        return F.struct(*(values[name].alias(name) for name in STATISTICS))

    text = null_to_empty(text)
    parsed = F.struct(
        text.alias("text"),
        F.length(text).alias("n_chars"),
        split_words(text).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    return let(parsed, compute_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Rule ensemble whose log-odds of good quality are `intercept` plus matching rules' weights."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 10_000,
        penalty: float = 5e-4,
    ) -> "QualityModel":
        """Train on the `text` of at most `max_rows` documents whose `doc_id` has a `quality` label.

        A `quality` of 1 means good. Null labels and labels without a matching document are dropped
        before sampling. Rows are deduplicated by `doc_id`, keeping the highest label. With no
        training examples, every text scores 0.5.
        """
        valid_labels = (
            labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).dropna()
        )
        valid_labels = valid_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = bounded_sample(valid_labels, max_rows, "doc_id")
        example = F.struct("quality", statistics(F.col("text")))
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id")
            .agg(F.max(example))
        )
        sample = [example for _, example in sorted(examples.collect())]
        features = (
            np.array([values for _, values in sample]).reshape(-1, len(STATISTICS)).T
        )
        is_good = np.array([quality == 1 for quality, _ in sample], float)

        rules = _generate_candidate_rules(features, is_good)
        intercept, weights = _fit_lasso(
            [_evaluate_rule(rule, features) for rule in rules], is_good, penalty
        )
        return cls(intercept, tuple((rule, w) for rule, w in zip(rules, weights) if w))

    @classmethod
    def from_fields(cls, intercept: float, rules: list) -> "QualityModel":
        """Rebuild a model from its JSON-decoded fields."""
        weighted_rules = (
            (tuple(Condition(*fields) for fields in rule), weight)
            for rule, weight in rules
        )
        return cls(intercept, tuple(weighted_rules))

    def score_of(self, text: Column) -> Column:
        """Return the probability that a text is good quality. Null is scored as empty text."""

        def compute_log_odds(stats: Column) -> Column:
            features = [stats[name] for name in STATISTICS]
            terms = (
                _evaluate_rule(rule, features).cast("int") * weight
                for rule, weight in self.rules
            )
            return sum(terms, F.lit(self.intercept))

        return sigmoid_column(let(statistics(text), compute_log_odds))

    def score(
        self, docs: DataFrame, min_score: float = MIN_ACCEPTABLE_SCORE
    ) -> DataFrame:
        """Add or replace the `score` and `predicted` (1 if `score >= min_score`, else 0) columns.

        Other columns and duplicate rows are preserved.
        """
        scored = docs.withColumn("score", self.score_of(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))

    def keep_acceptable(
        self, docs: DataFrame, min_score: float = MIN_ACCEPTABLE_SCORE
    ) -> DataFrame:
        """Filter to rows whose `text` scores at least `min_score`, leaving columns unchanged."""
        return docs.filter(self.score_of(F.col("text")) >= min_score)

    def describe(self) -> str:
        """Format the model as one weighted rule per line, sorted by descending absolute weight."""

        def format_condition(cond: Condition) -> str:
            return f"{STATISTICS[cond.feature]} {'>' if cond.above else '<='} {cond.threshold:.4g}"

        sorted_rules = sorted(self.rules, key=lambda entry: -abs(entry[1]))
        lines = (
            f"{w:+.3f} if {' and '.join(map(format_condition, rule))}"
            for rule, w in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def _evaluate_rule(
    rule: Rule, features: list[Column] | np.ndarray
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _generate_candidate_rules(features: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Extract rules from boosted tree paths, keeping the shortest per set of matched examples."""
    trees = fit_boosted_trees(
        features, labels, n_trees=40, depth=3, rate=0.15, feature_share=0.5
    )
    rules_by_mask: dict[bytes, Rule] = {}
    for path in sorted((path for tree in trees for path in tree.paths()), key=len):
        rules_by_mask.setdefault(_evaluate_rule(path, features).tobytes(), path)
    return list(rules_by_mask.values())


def _fit_lasso(
    rules: list[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, list[float]]:
    """Minimize the mean logistic loss plus `penalty` times the L1 norm of the rule weights.

    Uses coordinate descent, with a soft-thresholded and clipped Newton step for each weight.
    """
    row_indices = [np.arange(len(labels)), *map(np.flatnonzero, rules)]
    l1_penalties = [0.0, *[penalty * len(labels)] * len(rules)]
    weights = np.zeros(len(row_indices))
    weights[0] = prior_log_odds(labels)
    log_odds = np.full(len(labels), weights[0])
    for sweep in range(_MAX_SWEEPS if rules else 0):
        # Most sweeps update only the active set (nonzero weights).
        for index in np.flatnonzero(weights) if sweep % 6 else range(len(row_indices)):
            rows = row_indices[index]
            probs = sigmoid(log_odds[rows])
            hessian = probs @ (1 - probs) + 1e-6
            newton_estimate = weights[index] + (labels[rows] - probs).sum() / hessian
            thresholded = np.sign(newton_estimate) * max(
                abs(newton_estimate) - l1_penalties[index] / hessian, 0
            )
            step = np.clip(thresholded - weights[index], -1, 1)
            weights[index] += step
            log_odds[rows] += step
    return float(weights[0]), weights[1:].tolist()
