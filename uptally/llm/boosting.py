"""Histogram gradient boosting for the logistic loss, and isotonic calibration.

These fit a bounded sample of dense features. Their results are small arrays that tasks apply.
"""

from dataclasses import dataclass

import numpy as np

# The L2 penalty on a leaf's value.
L2_REGULARIZATION = 1.0
# The least share of the examples in a leaf, which keeps a tree from learning single wrong labels.
MIN_LEAF_WEIGHT = 0.005


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def base_margin(labels: np.ndarray) -> float:
    """The smoothed log-odds of the labels, which is 0 when there are none."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def gradients(labels: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's residual and curvature."""
    chance = sigmoid(margin)
    return labels - chance, chance * (1 - chance)


def leaf_value(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual / (curvature + L2_REGULARIZATION)


def split_gains(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """How much the loss falls if histograms are cut after each bin of their last axis."""
    left = residual.cumsum(-1)
    weight = curvature.cumsum(-1)
    right = left[..., -1:] - left
    fit = left * leaf_value(left, weight) + right * leaf_value(
        right, weight[..., -1:] - weight
    )
    return fit - fit[..., -1:]


@dataclass(frozen=True)
class Bins:
    """Cut points for each feature: quantiles, and even steps so that gaps between clusters get cuts too."""

    edges: list[np.ndarray]

    @staticmethod
    def fit(features: np.ndarray, count: int) -> "Bins":
        if not len(features):
            return Bins([np.empty(0)] * features.shape[1])
        steps = np.linspace(0, 1, count // 2, endpoint=False)
        return Bins(
            [
                np.union1d(np.quantile(x, steps), x.min() + steps * np.ptp(x))
                for x in features.T
            ]
        )

    def size(self, feature: int) -> int:
        return len(self.edges[feature]) + 1

    def of(self, features: np.ndarray) -> np.ndarray:
        """Bin numbers, with a row for each feature and a column for each example."""
        return np.array(
            [np.searchsorted(edges, x) for edges, x in zip(self.edges, features.T)]
        )


@dataclass(frozen=True)
class Tree:
    """A complete tree. On each level, node ``n`` sends bins above ``cuts[n]`` of ``features[n]`` right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(bins.shape[1], np.int64)
        for features, cuts in self.levels:
            node = _route_to_children(node, bins, features, cuts)
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    bins: Bins
    base: float
    trees: list[Tree]

    @staticmethod
    def fit(
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 3,
        rate: float = 0.2,
    ) -> "BoostedTrees":
        """Each tree sees half of the features, so that no single one carries the whole decision."""
        model = BoostedTrees(Bins.fit(features, 256), base_margin(labels), [])
        bins = model.bins.of(features)
        margin = np.full(len(labels), model.base)
        random = np.random.default_rng(0)
        for _ in range(trees):
            offered = random.permutation(len(bins))[: -(-len(bins) // 2)]
            model.trees.append(
                _grow_tree(bins, offered, *gradients(labels, margin), depth, rate)
            )
            margin += model.trees[-1].predict(bins)
        return model

    def margin(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins.of(features)
        return sum(
            (tree.predict(bins) for tree in self.trees),
            np.full(len(features), self.base),
        )


@dataclass(frozen=True)
class Isotonic:
    """A rising, piecewise linear map from margins to the share of positive labels seen at them."""

    margins: np.ndarray
    chances: np.ndarray

    @staticmethod
    def fit(margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Pool adjacent violators. Without examples, every chance is 0."""
        values, value = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for high, positives, size in zip(
            values, np.bincount(value, labels), np.bincount(value)
        ):
            low = high
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                low, _, earlier_positives, earlier_size = pools.pop()
                positives = positives + earlier_positives
                size = size + earlier_size
            pools.append((low, high, positives, size))
        table = np.array(pools or [(0.0, 0.0, 0.0, 1.0)])
        return Isotonic(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _grow_tree(
    bins: np.ndarray,
    offered: np.ndarray,
    residual: np.ndarray,
    curvature: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    width = bins.max(initial=0) + 1
    node, levels = np.zeros(bins.shape[1], np.int64), []
    for level in range(depth):
        cells = [node * width + bins[feature] for feature in offered]
        rows, *histograms = (
            np.stack(
                [
                    np.bincount(cell, values, width << level).reshape(-1, width)
                    for cell in cells
                ],
                axis=1,
            )
            for values in (None, residual, curvature)
        )
        smaller_side = np.minimum(
            rows.cumsum(-1), rows.sum(-1, keepdims=True) - rows.cumsum(-1)
        )
        gains = np.where(
            smaller_side > MIN_LEAF_WEIGHT * len(node),
            split_gains(*histograms),
            -np.inf,
        )
        # The cut after the last bin leaves a node whole.
        gains[..., -1] = 0
        choice = gains.max(axis=2).argmax(axis=1)
        # Cuts across empty bins tie, and the middle one leaves the widest berth on both sides.
        best = gains[np.arange(len(choice)), choice]
        tied = [np.flatnonzero(row == row.max()) for row in best]
        levels.append(
            (offered[choice], np.array([cuts[len(cuts) // 2] for cuts in tied]))
        )
        node = _route_to_children(node, bins, *levels[-1])
    sums = (np.bincount(node, values, 1 << depth) for values in (residual, curvature))
    return Tree(levels, rate * leaf_value(*sums))


def _route_to_children(
    node: np.ndarray, bins: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return 2 * node + (bins[features[node], np.arange(len(node))] > cuts[node])
