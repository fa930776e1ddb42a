"""A small classification tree (Breiman et al., 1984) that Spark evaluates as a column expression.

Unlike a ``pyspark.ml`` tree, it can run inside a higher-order array function, which avoids
exploding and regrouping the array.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An internal node that routes rows with ``feature <= threshold`` to ``low``. Leaves are boolean predictions."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf_size: int,
) -> Tree:
    """Fit a tree using Gini impurity. Ties go to the earlier feature, and balanced or empty leaves predict ``True``."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    splits = [
        (*split, name)
        for name, values in features.items()
        if (split := _find_best_split(values, labels, min_leaf_size))
    ]
    if max_depth == 0 or not splits or labels.all() or not labels.any():
        return majority_label
    _, threshold, feature = min(splits, key=lambda split: split[0])
    low, high = (
        fit_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf_size,
        )
        for mask in (features[feature] <= threshold, features[feature] > threshold)
    )
    return low if low == high else Split(feature, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float] | None:
    """Return (impurity, threshold) for a feature's lowest-impurity split, or ``None`` if no split is valid."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    low_count = np.bincount(inverse).cumsum()[:-1]
    low_positives = np.bincount(inverse, labels).cumsum()[:-1]
    high_count = len(labels) - low_count
    high_positives = labels.sum() - low_positives
    candidates = np.flatnonzero(np.minimum(low_count, high_count) >= min_leaf_size)
    if not len(candidates):
        return None
    impurity = low_positives * (1 - low_positives / low_count) + high_positives * (
        1 - high_positives / high_count
    )
    best_index = candidates[impurity[candidates].argmin()]
    return float(impurity[best_index]), float(
        unique_values[best_index : best_index + 2].mean()
    )


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a boolean column expression."""
    if isinstance(tree, bool):
        return F.lit(tree)
    condition = features[tree.feature] <= tree.threshold
    return F.when(condition, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
