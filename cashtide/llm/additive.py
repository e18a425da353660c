"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Follows Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013). Features are binned, then shallow trees are fitted to each feature in round-robin
order with a low learning rate and summed into one lookup table per feature. The feature pairs that
best explain the residuals are then boosted in the same way, giving one two-dimensional table each.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cashtide.llm.arrays import sigmoid

_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``bins`` is per feature; ``cycles`` is per phase (main effects, then interactions)."""

    bins: int = 64
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.15


@dataclass(frozen=True)
class AdditiveModel:
    """A model that computes log odds as ``intercept`` plus one entry from each lookup table.

    ``edges`` holds each feature's bin edges. ``tables`` is keyed by tuples of one or two feature indices.
    """

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return sigmoid(logits)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no training rows, it predicts 0.5 for every input."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(values, params.bins) for values in features.T],
        {},
    )
    bins = model.bins(features)
    logits = np.full(len(labels), intercept)

    def build_histogram(
        term: tuple[int, ...], predictions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's flat index into the term's table, and the gradient and Hessian sums per cell."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cells = (
            bins[term[0]]
            if len(term) == 1
            else bins[term[0]] * shape[1] + bins[term[1]]
        )
        derivatives = (labels - predictions, predictions * (1 - predictions))
        return cells, np.array(
            [
                np.bincount(cells, values, np.prod(shape)).reshape(shape)
                for values in derivatives
            ]
        )

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * params.cycles:
            cells, sums = build_histogram(term, sigmoid(logits))
            tree = (
                _fit_univariate_tree(sums, depth=2)
                if len(term) == 1
                else _fit_interaction_tree(sums)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + params.learning_rate * tree
            logits[:] += params.learning_rate * tree.ravel()[cells]

    splittable_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in splittable_features])
    predictions = sigmoid(logits)
    gains = {
        pair: _fit_interaction_tree(build_histogram(pair, predictions)[1])[0]
        for pair in combinations(splittable_features, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[: params.pairs])
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(values)
    lower_indices = np.arange(len(distinct))
    if len(distinct) > max_bins:
        lower_indices = np.unique(
            np.searchsorted(
                distinct,
                np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower"),
            )
        )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute a single Newton step for the leaf and repeat it across its cells."""
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _RIDGE))


def _fit_univariate_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return its value for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return _leaf_value(sums)
    left = sums.cumsum(axis=1)
    split = 1 + (_gain(left) + _gain(left[:, -1:] - left))[:-1].argmax()
    return np.concatenate(
        [
            _fit_univariate_tree(child, depth - 1)
            for child in (sums[:, :split], sums[:, split:])
        ]
    )


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree with one split on each of two features."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gains = sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )[:-1, :-1]
    row, column = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    halves = (sums[:, :row], sums[:, row:])
    return gains.max(), np.block(
        [
            [_leaf_value(half[:, :, :column]), _leaf_value(half[:, :, column:])]
            for half in halves
        ]
    )
