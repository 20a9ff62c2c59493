"""Gradient-boosted trees for binary classification, fitted on a bounded table and applied to batches on executors."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities using an overflow-safe sigmoid."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one array row per tree.

    Node ``k`` branches to ``2k + 2`` if its feature exceeds its threshold, and to ``2k + 1`` otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, using histogram-based split finding."""
        edges = np.array([_bin_edges(column) for column in rows.T])
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        features, split_bins = np.zeros((2, n_trees, 2**depth - 1), np.intp)
        leaves = np.zeros((n_trees, 2**depth))
        log_odds = np.zeros(len(rows))
        for tree in range(n_trees):
            predicted = probability(log_odds)
            residuals = labels - predicted
            hessians = predicted * (1 - predicted)
            node = np.zeros(len(rows), np.intp)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, node, n_nodes, residuals, hessians
                )
                (
                    features[tree, n_nodes - 1 : 2 * n_nodes - 1],
                    split_bins[tree, n_nodes - 1 : 2 * n_nodes - 1],
                ) = (feature, split_bin)
                node = 2 * node + (
                    bins[feature[node], np.arange(len(rows))] > split_bin[node]
                )
            leaves[tree] = (
                learning_rate
                * np.bincount(node, residuals, 2**depth)
                / (np.bincount(node, hessians, 2**depth) + 1)
            )
            log_odds += leaves[tree, node]
        return cls(features, edges[features, split_bins], leaves)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each row. Traversal is vectorized over rows and trees, level by level."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        node = np.zeros((len(rows), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return self.leaves[trees, node - n_internal].sum(axis=1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, the midpoint of two observed values. Unused bins are padded with infinity."""
    levels = np.unique(values)
    if len(levels) > _NUM_BINS:
        levels = np.unique(
            np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest")
        )
    edges = (levels[:-1] + levels[1:]) / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    histogram_indices = bins + node * _NUM_BINS

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, n_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(bins), n_nodes, _NUM_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    cum_resid = build_cumulative_histograms(residuals)
    cum_hess = build_cumulative_histograms(hessians)
    gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + 1
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate a model's log odds on held-out rows (Platt, 1999).

    Labels are smoothed to avoid overconfidence on perfectly separable data. Returns the identity transform unless
    both classes are present.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([log_odds, np.ones(len(labels))])
    coefs = np.zeros(2)
    for _ in range(30):
        fitted = probability(design @ coefs)
        coefs += np.linalg.lstsq(
            (design.T * fitted * (1 - fitted)) @ design, design.T @ (targets - fitted)
        )[0]
    return float(coefs[0]), float(coefs[1])
