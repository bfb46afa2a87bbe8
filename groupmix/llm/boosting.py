"""Gradient-boosted trees with isotonic calibration, for a bounded table of dense features."""

from dataclasses import dataclass

import numpy as np

_N_TREES = 60
_TREE_DEPTH = 3
_N_BINS = 48
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per row. Node n's children are 2n + 1 and 2n + 2."""

    base: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(features), len(trees)), np.int64)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(features, self.columns[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - (2**_TREE_DEPTH - 1)].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with a calibration curve from increasing log-odds to observed positive rates."""

    trees: BoostedTrees
    log_odds: np.ndarray
    shares: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.log_odds(features), self.log_odds, self.shares)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> CalibratedTrees:
    """Fit trees on all rows and calibrate them on out-of-fold predictions."""
    oof_log_odds = np.zeros(len(labels))
    for fold in np.unique(folds):
        holdout = folds == fold
        oof_log_odds[holdout] = fit_trees(
            features[~holdout], labels[~holdout]
        ).log_odds(features[holdout])
    return CalibratedTrees(
        fit_trees(features, labels), *fit_isotonic(oof_log_odds, labels)
    )


def fit_trees(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees by Newton boosting of the logistic loss, with histogram-based split finding."""
    n_rows, n_columns = features.shape
    edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    flat_bins = bins + np.arange(n_columns) * _N_BINS

    base = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)))
    columns = np.zeros((_N_TREES, 2**_TREE_DEPTH - 1), np.int64)
    thresholds = np.zeros(columns.shape)
    leaves = np.zeros((_N_TREES, 2**_TREE_DEPTH))
    log_odds = np.full(n_rows, base)
    for tree in range(_N_TREES):
        probs = 1 / (1 + np.exp(-log_odds))
        derivatives = labels - probs, probs * (1 - probs)
        weights = [np.repeat(deriv, n_columns) for deriv in derivatives]
        nodes = np.zeros(n_rows, np.int64)
        for width in 2 ** np.arange(_TREE_DEPTH):
            hist_indices = (flat_bins + nodes[:, None] * n_columns * _N_BINS).ravel()
            histograms = [
                np.bincount(hist_indices, weight, width * n_columns * _N_BINS)
                for weight in weights
            ]
            column, split_bin = _find_best_splits(
                *(hist.reshape(width, n_columns, _N_BINS) for hist in histograms)
            )
            columns[tree, width - 1 : 2 * width - 1] = column
            thresholds[tree, width - 1 : 2 * width - 1] = edges[column, split_bin]
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), column[nodes]] > split_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, deriv, 2**_TREE_DEPTH) for deriv in derivatives
        )
        leaves[tree] = _LEARNING_RATE * gradient / (hessian + _L2_PENALTY)
        log_odds += leaves[tree, nodes]
    return BoostedTrees(base, columns, thresholds, leaves)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return each pool's mean score and mean label, both increasing."""
    if not len(scores):
        return np.zeros(1), np.zeros(1)
    distinct, group, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, distinct * counts, np.bincount(group, labels)]
    ):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, score_sums, label_sums = np.array(pools).T
    return score_sums / sizes, label_sums / sizes


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, padded with infinity, which means no split."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _N_BINS - 1).astype(np.int64)
        ]
    return np.concatenate([midpoints, np.full(_N_BINS - len(midpoints), np.inf)])


def _find_best_splits(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split column and last left bin, from (node, column, bin) histograms."""
    left_grad = gradient.cumsum(axis=2)
    left_hess = hessian.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gain = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    return np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), _N_BINS)
