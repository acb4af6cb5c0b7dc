"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Size and regularisation of the ensemble. ``l2`` shrinks leaves with few rows towards zero."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 2
    l2: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble as flat node arrays. Rows above the threshold go to ``child + 1``, others to ``child``.

    Leaves point to themselves and have an infinite threshold, so traversal can always run ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorised over rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit histogram-based boosted trees using Newton steps on the logistic loss.

    ``monotone`` constrains each feature's effect on the probability: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, monotone, settings)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), prior), []
    for _ in range(settings.trees):
        probs = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.grow(probs - labels, probs * (1 - probs))
    columns = map(np.array, zip(*builder.nodes, strict=True))
    return BoostedTrees(*columns, np.array(roots), settings.depth, prior)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Choose bin edges from the midpoints between distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    widest_gap_indices = np.argsort(np.diff(distinct))[len(midpoints) - num_bins // 8 :]
    quantile_indices = np.linspace(
        0, len(midpoints) - 1, num_bins - 1 - len(widest_gap_indices)
    ).astype(int)
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]


class _TreeBuilder:
    """Builds trees on binned features, storing them in ``nodes`` as (feature, threshold, child, value)."""

    def __init__(
        self, features: np.ndarray, monotone: np.ndarray, settings: BoostingSettings
    ) -> None:
        self.monotone = monotone
        self.settings = settings
        self.nodes = []
        self.cuts = [_compute_bin_edges(column, settings.bins) for column in features.T]
        self.bins = np.stack([*map(np.searchsorted, self.cuts, features.T)], axis=1)

    def grow(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add one tree and return its leaf value for each row."""
        outputs = np.zeros(len(gradients))
        stack = [
            (
                len(self.nodes),
                np.arange(len(gradients)),
                (-np.inf, np.inf),
                self.settings.depth,
            )
        ]
        self.nodes.append(None)
        while stack:
            node, rows, bounds, depth = stack.pop()
            split = (
                self._best_split(rows, gradients[rows], hessians[rows], bounds)
                if depth
                else None
            )
            if split is None:
                step, _ = self._newton_step(
                    gradients[rows].sum(), hessians[rows].sum(), bounds
                )
                outputs[rows] = value = self.settings.learning_rate * step
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            child = len(self.nodes)
            right_mask = self.bins[rows, feature] > split_bin
            self.nodes[node] = (feature, self.cuts[feature][split_bin], child, 0.0)
            self.nodes += [None, None]
            # To preserve monotonicity, bound both subtrees of a constrained split at the midpoint.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            left, right = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self.monotone[feature]
            ]
            stack += [
                (child, rows[~right_mask], left, depth - 1),
                (child + 1, rows[right_mask], right, depth - 1),
            ]
        return outputs

    def _newton_step(self, gradient, hessian, bounds):
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        step = np.clip(-gradient / (hessian + self.settings.l2), *bounds)
        return step, -step * (gradient + step * (hessian + self.settings.l2) / 2)

    def _best_split(
        self, rows, gradients, hessians, bounds
    ) -> tuple[int, int, float] | None:
        """Return the highest-gain valid split as (feature, bin, mean of the child values), if any."""
        num_features = len(self.cuts)
        num_bins = self.settings.bins
        flat_bins = (self.bins[rows] + num_bins * np.arange(num_features)).ravel()
        weights = (
            np.repeat(gradients, num_features),
            np.repeat(hessians, num_features),
            None,
        )
        histograms = np.stack(
            [
                np.bincount(flat_bins, weight, num_features * num_bins)
                for weight in weights
            ]
        )
        left = histograms.reshape(3, num_features, num_bins).cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_values, left_gains = self._newton_step(left[0], left[1], bounds)
        right_values, right_gains = self._newton_step(right[0], right[1], bounds)
        has_min_rows = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        is_valid = has_min_rows & (
            self.monotone[:, None] * (right_values - left_values) >= 0
        )
        gains = np.where(is_valid, left_gains + right_gains - left_gains[:, -1:], 0)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, split_bin] <= 1e-9:
            return None
        return (
            int(feature),
            int(split_bin),
            (left_values[feature, split_bin] + right_values[feature, split_bin]) / 2,
        )
