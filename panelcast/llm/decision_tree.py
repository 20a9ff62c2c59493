"""A small classification tree that is fitted in memory and applied as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows with ``feature <= threshold`` go to ``low``. Leaves are boolean class labels."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_gain: float,
) -> Split | bool:
    """Fit a binary classification tree, choosing the split with the lowest Gini impurity at each node.

    A split must reduce impurity by at least ``min_gain``, roughly the number of misclassified rows it must correct.
    Ties are broken by feature order and then by lower threshold, so the result is independent of row order.
    """
    majority = bool(2 * labels.sum() > len(labels))
    if not max_depth or (labels == majority).all():
        return majority
    splits = {
        name: split
        for name, values in features.items()
        if (split := _find_best_split(values, labels))
    }
    if not splits:
        return majority
    name = min(splits, key=lambda feature: splits[feature][0])
    impurity, threshold = splits[name]
    if labels.sum() * (1 - labels.mean()) - impurity < min_gain:
        return majority
    low, high = (
        fit_tree(
            {feature: values[mask] for feature, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_gain,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return low if low == high else Split(name, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the best split on one feature, or ``None`` if the feature is constant."""
    levels, level_indices = np.unique(values, return_inverse=True)
    n_low, n_pos_low = (
        np.cumsum(np.bincount(level_indices, weights))[:-1]
        for weights in (None, labels)
    )
    n_high = len(labels) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    if not len(impurity):
        return None
    best = impurity.argmin()
    return float(impurity[best]), float(levels[best : best + 2].mean())


def classify(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested ``CASE`` expressions."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, classify(tree.low, features)).otherwise(
        classify(tree.high, features)
    )
