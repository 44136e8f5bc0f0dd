"""Gradient-boosted binary classification trees, fitted in memory and scored as SQL expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


class Condition(NamedTuple):
    """A split condition on a feature index: `> threshold` if `above`, otherwise `<= threshold`."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: Sequence[Column] | np.ndarray) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Tree:
    """A leaf with a `value`, or a split node whose `test` routes rows to `passed` or `failed`."""

    value: float
    test: Condition | None = None
    passed: "Tree | None" = None
    failed: "Tree | None" = None

    @classmethod
    def from_fields(
        cls, value: float, test: list | None, passed: dict | None, failed: dict | None
    ) -> "Tree":
        """Deserialize a tree from its JSON fields."""
        if test is None:
            return cls(value)
        return cls(
            value,
            Condition(*test),
            cls.from_fields(**passed),
            cls.from_fields(**failed),
        )

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        if self.test is None:
            return self.value
        branches = self.passed.predict(features), self.failed.predict(features)
        return np.where(self.test.holds(features), *branches)

    def sql(self, features: str) -> str:
        """Render the tree as a SQL expression, given the SQL expression for its feature array."""
        if self.test is None:
            return f"{self.value!r}D"
        predicate = f"{features}[{self.test.feature}] > {self.test.threshold!r}D"
        return (
            f"IF({predicate}, {self.passed.sql(features)}, {self.failed.sql(features)})"
        )

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the conditions along the path from the root to each non-root node."""
        if self.test is None:
            return
        negated = self.test._replace(above=not self.test.above)
        for condition, branch in ((self.test, self.passed), (negated, self.failed)):
            yield (condition,)
            yield from ((condition, *subpath) for subpath in branch.paths())


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int,
    depth: int,
    rate: float,
    feature_share: float = 1.0,
    min_leaf_rows: int = 2,
    seed: int = 0,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1, using Newton steps on logistic loss.

    `features` has shape (n_features, n_samples). The first tree returned is the prior.
    """
    rng = np.random.default_rng(seed)
    features_per_tree = max(1, round(feature_share * len(features)))
    sorted_indices = np.argsort(features, axis=1, kind="stable")

    def build_tree(
        row_mask: np.ndarray, remaining_depth: int, feature_subset: np.ndarray
    ) -> Tree:
        residual_sum = residuals[row_mask].sum()
        hessian_sum = hessians[row_mask].sum()
        best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_SPLIT_GAIN
        condition = None
        for feature in feature_subset if remaining_depth else ():
            order = sorted_indices[feature][row_mask[sorted_indices[feature]]]
            values = features[feature, order]
            splits = np.flatnonzero(values[1:] > values[:-1])
            splits = splits[
                (splits + 1 >= min_leaf_rows) & (splits + min_leaf_rows < len(order))
            ]
            left_residual = residuals[order].cumsum()[splits]
            left_hessian = hessians[order].cumsum()[splits]
            gains = left_residual**2 / (left_hessian + _L2_PENALTY)
            gains += (residual_sum - left_residual) ** 2 / (
                hessian_sum - left_hessian + _L2_PENALTY
            )
            if len(gains) and gains.max() > best_gain:
                best_gain = gains.max()
                split = splits[gains.argmax()]
                condition = Condition(
                    int(feature), True, float(values[split : split + 2].mean())
                )
        value = float(rate * residual_sum / (hessian_sum + _L2_PENALTY))
        if condition is None:
            return Tree(value)
        is_above = condition.holds(features)
        branches = (
            build_tree(row_mask & mask, remaining_depth - 1, feature_subset)
            for mask in (is_above, ~is_above)
        )
        return Tree(value, condition, *branches)

    trees = [Tree(prior_log_odds(labels))]
    log_odds = np.full(len(labels), trees[0].value)
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(len(features))[:features_per_tree]
        trees.append(build_tree(np.ones(len(labels), bool), depth, feature_subset))
        log_odds = log_odds + trees[-1].predict(features)
    return trees


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
