"""Centroid-linkage clustering on the summary statistics of a few hundred micro-clusters."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from outskirts.kernels.arrays import squared_distances


class Merge(NamedTuple):
    """A linkage step that merges the cluster at index ``merged`` into the one at ``kept``."""

    kept: int
    merged: int
    distance: float
    n_points: int
    added_scatter: float


def merge_steps(
    centers: np.ndarray, means: np.ndarray, sizes: np.ndarray
) -> Iterator[Merge]:
    """Yield successive merges of the two closest clusters until one cluster remains.

    Distance is measured between k-means centres if neither cluster has been merged yet, and
    between cluster means otherwise. Ties go to the lowest pair of indexes, and the combined
    cluster keeps the lower index.
    """
    means, sizes = means.copy(), sizes.astype(float)
    distances = np.sqrt(squared_distances(centers, centers))
    np.fill_diagonal(distances, np.inf)
    for _ in range(len(sizes) - 1):
        target, source = divmod(int(distances.argmin()), len(sizes))
        merged_size = sizes[target] + sizes[source]
        weight = sizes[source] / merged_size
        delta = means[source] - means[target]
        scatter = float(sizes[target] * weight * (delta @ delta))
        yield Merge(
            target, source, float(distances[target, source]), int(merged_size), scatter
        )

        means[target] += weight * delta
        sizes[target], sizes[source] = merged_size, 0
        new_distances = np.where(
            sizes > 0, np.sqrt(squared_distances(means[[target]], means)[0]), np.inf
        )
        distances[target] = distances[:, target] = new_distances
        distances[source] = distances[:, source] = distances[target, target] = np.inf


def agglomerative_labels(
    centers: np.ndarray, means: np.ndarray, sizes: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return each micro-cluster's cluster index after merging down to at most ``n_clusters``."""
    labels = np.arange(len(sizes))
    steps = merge_steps(centers, means, sizes)
    for _ in range(len(sizes) - n_clusters):
        merge = next(steps)
        labels[labels == merge.merged] = merge.kept
    return labels
