"""A small gradient-boosted classifier that is fitted on a bounded sample and applied as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5
_MAX_BIN_EDGES = 32


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Leaf:
    """What a tree adds to the margin."""

    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The value for each row."""
        return np.full(len(features), self.value)

    def sql(self, columns: Sequence[str]) -> str:
        """The value as a literal."""
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    """A test of one feature, with the trees for the rows up to the cut and above it."""

    feature: int
    cut: float
    low: "Split | Leaf"
    high: "Split | Leaf"

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The value of the leaf that each row reaches."""
        is_low = features[:, self.feature] <= self.cut
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, columns: Sequence[str]) -> str:
        """``predict`` as an expression over the feature columns."""
        test = f"{columns[self.feature]} <= {self.cut!r}D"
        return f"if({test}, {self.low.sql(columns)}, {self.high.sql(columns)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose sum is a margin, and the line that turns it into calibrated log odds."""

    trees: tuple[Split | Leaf, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """The sum of the trees for each row."""
        return sum(tree.predict(features) for tree in self.trees)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The chance that each row is positive."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def sql(self, columns: Sequence[str]) -> str:
        """``probabilities`` as an expression over the feature columns."""
        terms = [tree.sql(columns) for tree in self.trees]
        # Summed in pairs, so that the expression stays shallow.
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[at : at + 2])})" for at in range(0, len(terms), 2)
            ]
        return f"0.5D + 0.5D * tanh(({self.slope!r}D * {terms[0]} + {self.intercept!r}D) / 2)"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit the line to held-out rows by Newton's method, with softened labels (Platt, 1999)."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        line = np.zeros(2)
        for _ in range(25):
            chances = _sigmoid(design @ line)
            curvature = design.T * (chances * (1 - chances)) @ design + 1e-6 * np.eye(2)
            line -= np.linalg.solve(curvature, design.T @ (chances - targets))
        return BoostedTrees(self.trees, *line.tolist())


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    levels = np.unique(values)
    if len(levels) > _MAX_BIN_EDGES:
        levels = np.unique(
            np.quantile(values, np.linspace(0, 1, _MAX_BIN_EDGES + 1), method="nearest")
        )
    return (levels[:-1] + levels[1:]) / 2


def _grow_tree(
    bins: np.ndarray,
    cuts: list[np.ndarray],
    slopes: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
) -> Split | Leaf:
    """The tree that most lowers the second-order estimate of the loss, one split at a time."""
    slope, curvature = slopes.sum(), curvatures.sum()
    leaf = Leaf(float(-slope / (curvature + _L2_REGULARIZATION)))
    if not depth:
        return leaf
    low_slope, low_curvature = (
        np.cumsum(
            [np.bincount(own, amounts, _MAX_BIN_EDGES + 1) for own in bins], axis=1
        )
        for amounts in (slopes, curvatures)
    )
    gains = (
        low_slope**2 / (low_curvature + _L2_REGULARIZATION)
        + (slope - low_slope) ** 2 / (curvature - low_curvature + _L2_REGULARIZATION)
        - slope**2 / (curvature + _L2_REGULARIZATION)
    )
    feature, cut = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[feature, cut] < _MIN_SPLIT_GAIN:
        return leaf
    is_low = bins[feature] <= cut
    low, high = (
        _grow_tree(bins[:, side], cuts, slopes[side], curvatures[side], depth - 1)
        for side in (is_low, ~is_low)
    )
    return Split(feature, float(cuts[feature][cut]), low, high)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 5,
    rate: float = 0.5,
) -> BoostedTrees:
    """Newton boosting of the logistic loss on binned features."""
    cuts = [_compute_bin_edges(values) for values in features.T]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(cuts, features.T, strict=True)]
    )
    margins, grown = np.zeros(len(labels)), []
    for _ in range(trees):
        chances = _sigmoid(margins)
        # Overstating the curvature shortens every step by the learning rate.
        grown.append(
            _grow_tree(
                bins, cuts, chances - labels, chances * (1 - chances) / rate, depth
            )
        )
        margins += grown[-1].predict(features)
    return BoostedTrees(tuple(grown))
