"""Brute-force reference implementations that compute expected test results on small arrays."""

import math
from itertools import combinations

import numpy as np
import pandas as pd


def scale(points: np.ndarray) -> np.ndarray:
    ranges = np.ptp(points, axis=0)
    return (points - points.min(axis=0)) / np.where(ranges > 0, ranges, 1)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points[:, None] - other_points[None]).sum(axis=2))


def knn_distances(points: np.ndarray, k: int) -> np.ndarray:
    if len(points) <= k:
        return np.full(len(points), np.nan)
    return np.sort(pairwise_distances(points, points), axis=1)[:, k]


def dbscan_roles(
    points: np.ndarray, eps: float = 0.035, min_samples: int = 57
) -> np.ndarray:
    adjacency = pairwise_distances(points, points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    return np.where(
        is_core, "core", np.where(adjacency[:, is_core].any(axis=1), "border", "noise")
    )


def density_labels(points: np.ndarray, eps: float, min_samples: int) -> np.ndarray:
    """Assign DBSCAN labels by expanding each cluster from the first unlabelled core point."""
    adjacency = pairwise_distances(points, points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        label = labels.max() + 1
        frontier = [seed] if labels[seed] < 0 else []
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (labels < 0)
            labels[reached] = label
            frontier = np.flatnonzero(reached & is_core)
    return labels


def shape_outliers(points: np.ndarray) -> np.ndarray:
    width, height = ranges = np.ptp(points, axis=0)
    cutoff = 3 if height > 0 and width / height > 1.7 else 2.28
    varying = points[:, ranges > 0]
    if varying.size == 0:
        return np.zeros(len(points), dtype=bool)
    return (
        abs(varying - varying.mean(axis=0)) > cutoff * varying.std(axis=0, ddof=1)
    ).any(axis=1)


def reconstruction_errors(points: np.ndarray) -> np.ndarray:
    centered = points - points.mean(axis=0)
    component = np.linalg.svd(centered, full_matrices=False).Vh[0]
    errors = np.square(
        centered - np.outer((centered * component).sum(axis=1), component)
    ).mean(axis=1)
    return np.where(errors < 1e-24, 0, errors)


def reconstruction_outliers(points: np.ndarray) -> np.ndarray:
    errors = reconstruction_errors(points)
    return errors > np.quantile(errors, 0.999)


def merged_labels(
    points: np.ndarray, micro_labels: np.ndarray, centers: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Merge clusters by exhaustive closest-pair search. ``centers`` holds each point's centre."""
    labels, unmerged = micro_labels.copy(), dict(zip(micro_labels, centers))
    means = {label: points[micro_labels == label].mean(axis=0) for label in unmerged}

    def cluster_distance(pair: tuple) -> float:
        positions = unmerged if all(label in unmerged for label in pair) else means
        return math.dist(*(positions[label] for label in pair))

    while len(means) > n_clusters:
        target, source = min(combinations(sorted(means), 2), key=cluster_distance)
        labels[labels == source] = target
        means[target] = points[labels == target].mean(axis=0)
        del means[source]
        unmerged = {
            label: unmerged[label] for label in unmerged.keys() - {target, source}
        }
    return labels


def assert_kmeans_converged(
    points: np.ndarray, micro_labels: np.ndarray, centers: np.ndarray, k: int
) -> None:
    """Assert k-means invariants that hold for any initialization.

    Enough centres are in use, each point is assigned to its nearest centre, and another iteration
    would barely reduce the squared error.
    """
    ids, first_indices, inverse = np.unique(
        micro_labels, return_index=True, return_inverse=True
    )
    assert 0 <= ids[0] and ids[-1] < k
    assert 2 * len(ids) >= min(k, len(np.unique(points, axis=0)))
    np.testing.assert_array_equal(centers, centers[first_indices][inverse])
    np.testing.assert_array_equal(
        pairwise_distances(points, centers[first_indices]).argmin(axis=1), inverse
    )
    means = pd.DataFrame(points).groupby(micro_labels).transform("mean").to_numpy()
    assert np.square(points - means).sum() >= 0.95 * np.square(points - centers).sum()
