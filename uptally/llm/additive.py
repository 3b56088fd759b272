"""A generalised additive model with pairwise interactions, learned as lookup tables.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
Cyclic boosting fits a shallow tree on each term's features and adds it to that term's table.
A prediction is then one lookup per term, and each table shows what its features contribute.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from uptally.llm.boosting import (
    Bins,
    base_margin,
    gradients,
    leaf_value,
    sigmoid,
    split_gains,
)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose ``tables`` map a feature or pair to log-odds by bin. Pairs use the coarse bins."""

    fine: Bins
    coarse: Bins
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    @staticmethod
    def fit(
        features: np.ndarray,
        labels: np.ndarray,
        pairs: int = 8,
        num_rounds: int = 40,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals."""
        model = AdditiveModel(
            Bins.fit(features, 256), Bins.fit(features, 32), base_margin(labels), {}
        )
        bins = model._bins(features)
        margin = np.full(len(labels), model.base)

        def boost(terms: list[tuple[int, ...]]) -> None:
            cells = {term: model._cells(bins, term) for term in terms}
            for term in terms * num_rounds:
                histograms = model._histograms(
                    term, cells[term], gradients(labels, margin)
                )
                step = learning_rate * (
                    _fit_single_feature_tree(*histograms)
                    if len(term) == 1
                    else _fit_interaction_tree(*histograms)
                )
                model.tables[term] = model.tables.get(term, 0) + step
                margin[:] += step.ravel()[cells[term]]

        boost([(feature,) for feature in range(features.shape[1])])
        residual_gradients = gradients(labels, margin)

        def score_interaction(pair: tuple[int, ...]) -> float:
            residual, hessian = model._histograms(
                pair, model._cells(bins, pair), residual_gradients
            )
            return (residual * _fit_interaction_tree(residual, hessian)).sum()

        boost(
            sorted(
                combinations(range(features.shape[1]), 2),
                key=score_interaction,
                reverse=True,
            )[:pairs]
        )
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class."""
        bins = self._bins(features)
        margin = np.full(len(features), self.base)
        for term, table in self.tables.items():
            margin += table.ravel()[self._cells(bins, term)]
        return sigmoid(margin)

    def _bins(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.fine.of(features), self.coarse.of(features)

    def _shape(self, term: tuple[int, ...]) -> list[int]:
        return [
            (self.fine if len(term) == 1 else self.coarse).size(feature)
            for feature in term
        ]

    def _cells(
        self, bins: tuple[np.ndarray, np.ndarray], term: tuple[int, ...]
    ) -> np.ndarray:
        return np.ravel_multi_index(bins[len(term) - 1][list(term)], self._shape(term))

    def _histograms(
        self, term: tuple[int, ...], cells: np.ndarray, values: tuple[np.ndarray, ...]
    ) -> list[np.ndarray]:
        shape = self._shape(term)
        return [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in values
        ]


def _fit_single_feature_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree to one feature's histogram and return the leaf value for each bin."""
    gains = split_gains(residual, hessian)
    if depth == 0 or gains.max() <= 0:
        return np.full(len(residual), leaf_value(residual.sum(), hessian.sum()))
    best_splits = np.flatnonzero(gains == gains.max())
    split_index = best_splits[len(best_splits) // 2] + 1
    children = slice(None, split_index), slice(split_index, None)
    return np.concatenate(
        [
            _fit_single_feature_tree(residual[child], hessian[child], depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(0).cumsum(1)
        top_right = top_left[:, -1:] - top_left
        bottom_left = top_left[-1:] - top_left
        return np.stack(
            [
                top_left,
                top_right,
                bottom_left,
                top_left[-1, -1] - top_left - top_right - bottom_left,
            ]
        )

    leaf_values = leaf_value(sum_quadrants(residual), sum_quadrants(hessian))
    split_row, split_col = np.unravel_index(
        (leaf_values * sum_quadrants(residual)).sum(0).argmax(), residual.shape
    )
    rows, columns = np.indices(residual.shape)
    return leaf_values[
        2 * (rows > split_row) + (columns > split_col), split_row, split_col
    ]
