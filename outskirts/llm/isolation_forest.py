"""An isolation forest (Liu, Ting and Zhou, 2008) for features between 0 and 1.

Trees are trained on inliers. Split thresholds are sampled from the node's full bounding box rather
than the range of its rows. Otherwise a feature that is constant in the training data, such as a
symbol ratio of 0, would never be split on, and none of its values could score as anomalous.
"""

from dataclasses import dataclass

import numpy as np

N_TREES = 200
ROWS_PER_TREE = 256
DEPTH = 8


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays, one row per tree. Node ``i`` has children ``2i`` and ``2i + 1``.

    Attributes:
        features, cuts: The split feature and threshold of each internal node.
        path_lengths: The path length for each leaf node, normalized by the mean path length of
            the tree's training rows.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, seed: int = 0) -> "IsolationForest":
        """Fit each tree on its own random subsample of ``rows``, a non-empty feature matrix."""
        rng = np.random.default_rng(seed)
        sample_size = min(len(rows), ROWS_PER_TREE)
        subsamples = (
            rng.choice(rows, sample_size, replace=False) for _ in range(N_TREES)
        )
        return cls(
            *map(
                np.array,
                zip(*(_build_tree(subsample, rng) for subsample in subsamples)),
            )
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 for typical rows, near 1 for easily isolated ones."""
        total = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(DEPTH):
                nodes = _descend(rows, nodes, features, thresholds)
            total += path_lengths[nodes - 2**DEPTH]
        return 2 ** (-total / len(self.features))


def _build_tree(
    rows: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features = rng.integers(rows.shape[1], size=2**DEPTH)
    thresholds = np.zeros(2**DEPTH)
    lows = np.zeros((1, rows.shape[1]))
    highs = np.ones((1, rows.shape[1]))
    nodes = np.ones(len(rows), np.int64)
    sizes = np.array([len(rows)])
    depths = np.zeros(1)
    for width in 2 ** np.arange(DEPTH):
        level = np.arange(width)
        split_dims = features[width + level]
        thresholds[width + level] = rng.uniform(
            lows[level, split_dims], highs[level, split_dims]
        )
        lows = np.repeat(lows, 2, axis=0)
        highs = np.repeat(highs, 2, axis=0)
        highs[2 * level, split_dims] = lows[2 * level + 1, split_dims] = thresholds[
            width + level
        ]
        # A path ends at the first node that contains no training rows.
        depths = np.repeat(depths + (sizes > 0), 2)
        nodes = _descend(rows, nodes, features, thresholds)
        sizes = np.bincount(nodes - 2 * width, minlength=2 * width)
    path_lengths = depths + _expected_depth(sizes + 1)
    return features, thresholds, path_lengths / np.average(path_lengths, weights=sizes)


def _descend(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])


def _expected_depth(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of further random splits to isolate a row, for each node size."""
    harmonic = np.cumsum(1 / np.arange(1, sizes.max() + 1))
    return 2 * (harmonic[sizes - 1] - 1)
