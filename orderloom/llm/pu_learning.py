"""Linear positive-unlabelled (PU) classifier using the non-negative risk estimator of Kiryo et al. (2017)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_TRAINING_STEPS = 500
_LEARNING_RATE = 0.1
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_INITIAL_WEIGHT = 2.0


class Examples(NamedTuple):
    """A sparse count matrix with a size and a normalised sample weight (``shares``) for each row."""

    rows: np.ndarray
    features: np.ndarray
    sizes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Examples:
        """Build from a table of distinct (``features`` list, ``size``) pairs and their ``count``."""
        feature_lists = table["features"].combine_chunks()
        counts = table["count"].to_numpy()
        rows = feature_lists.value_parent_indices().to_numpy()
        features = feature_lists.flatten().to_numpy()
        return cls(rows, features, table["size"].to_numpy(), counts / counts.sum())

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid score and its gradient."""
        size_weight, bias = parameters[-2:]
        logits = (
            np.bincount(self.rows, parameters[self.features], len(self.shares))
            - size_weight * self.sizes
            + bias
        )
        scores = (1 + np.tanh(logits / 2)) / 2
        logit_grads = self.shares * scores * (1 - scores)
        feature_grads = np.bincount(
            self.features, logit_grads[self.rows], len(parameters) - 2
        )
        return float((self.shares * scores).sum()), np.append(
            feature_grads, [-(logit_grads * self.sizes).sum(), logit_grads.sum()]
        )


def log_odds(probability: float) -> float:
    """Return the logit of ``probability``, smoothed to stay finite at 0 and 1."""
    return math.log((probability + 1e-9) / (1 - probability + 1e-9))


def fit(
    positive: Examples,
    unlabelled: Examples,
    feature_count: int,
    prior: float,
    l2_penalty: float,
) -> np.ndarray:
    """Fit non-negative feature weights, a non-negative size penalty weight and a bias, using Adam with sigmoid loss.

    The negative-class risk is the unlabelled risk minus the positives' contribution, weighted by ``prior``.
    It is clamped at zero, since it can only become negative through overfitting.
    """
    parameters = np.append(
        np.full(feature_count, _INITIAL_WEIGHT), [0, log_odds(prior)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        positive_score, positive_grad = positive.mean_score(parameters)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(parameters)
        gradient = np.append(l2_penalty * parameters[:-1], 0) - prior * positive_grad
        if unlabelled_score - prior * positive_score >= 0:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        parameters -= (
            _LEARNING_RATE * first_moment / (1 - _MEAN_DECAY**step) / denominator
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters
