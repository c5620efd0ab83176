"""A decision tree classifier for small datasets, trained with Gini impurity and compiled to a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    at_most: Tree
    above: Tree


Tree = Split | bool


def fit_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Tree:
    """Fit a tree to boolean ``labels``. Tied splits use the lowest feature index, and tied leaves predict True."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = [
        (*best_split, index)
        for index, values in enumerate(features.T)
        if (best_split := _find_best_threshold(values, labels))
    ]
    if not splits:
        return majority_label
    _, threshold, feature = min(splits, key=lambda split: round(split[0], 9))
    left_mask = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(feature, threshold, left, right)


def tree_to_sql(tree: Tree, feature_exprs: Sequence[str]) -> str:
    """Compile ``tree`` to a SQL expression, given a SQL expression for each feature."""
    if isinstance(tree, bool):
        return str(tree)
    branches = f"{tree_to_sql(tree.at_most, feature_exprs)}, {tree_to_sql(tree.above, feature_exprs)}"
    return f"IF({feature_exprs[tree.feature]} <= {tree.threshold!r}D, {branches})"


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the best split of ``values``, or None if no split is possible."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return None
    left_counts, left_positives = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (None, labels)
    )
    child_stats = (left_counts, left_positives), (
        len(labels) - left_counts,
        labels.sum() - left_positives,
    )
    impurity = sum(
        positives * (size - positives) / size for size, positives in child_stats
    )
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        unique_values[best_index : best_index + 2].mean()
    )
