"""Gradient-boosted trees for binary classification (Friedman, 2001), fitted on a sample and evaluated in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.training import sigmoid


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that routes rows whose ``feature`` is at most ``threshold`` to ``low``."""

    value: float = 0.0
    feature: int | None = None
    threshold: int = 0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.value)
        return np.where(
            x[:, self.feature] <= self.threshold,
            self.low.predict(x),
            self.high.predict(x),
        )

    def as_sql(self, features: str) -> str:
        """Compile the tree to SQL. ``features`` is a SQL expression for the feature array."""
        if self.feature is None:
            return f"{self.value!r}D"
        branches = self.low.as_sql(features), self.high.as_sql(features)
        return f"if({features}[{self.feature}] <= {self.threshold}, {branches[0]}, {branches[1]})"


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    lr: float = 0.4,
) -> list[Tree]:
    """Fit trees whose outputs sum to log-odds, using Newton steps on the logistic loss.

    Features must be small non-negative integers. ``lr`` is the learning rate.
    """
    trees, margins = [], np.zeros(len(x))
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        trees.append(
            _grow_tree(
                x, y - probabilities, probabilities * (1 - probabilities), max_depth, lr
            )
        )
        margins += trees[-1].predict(x)
    return trees


def predict_margins(trees: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Return each row's margin (log-odds), the sum of the tree predictions."""
    return sum((tree.predict(x) for tree in trees), np.zeros(len(x)))


def _grow_tree(
    x: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    lr: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + 1) + 0.5
    best_split = None
    for feature in range(x.shape[1] if max_depth and len(x) else 0):
        low_residual, low_hessian = (
            np.cumsum(np.bincount(x[:, feature], values))
            for values in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + 1) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + 1)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return Tree(value=float(lr * residual_sum / (hessian_sum + 1)))
    low_mask = x[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(x[mask], residuals[mask], hessians[mask], max_depth - 1, lr)
        for mask in (low_mask, ~low_mask)
    )
    return Tree(feature=best_split[0], threshold=best_split[1], low=low, high=high)
