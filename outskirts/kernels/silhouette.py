"""Lower and upper bounds on silhouette scores, computed from cluster summary statistics."""

from dataclasses import dataclass

import numpy as np

from outskirts.kernels.arrays import squared_distances

# Approximate number of distances per block, chosen so that a block fits in the CPU cache.
BLOCK_DISTANCES = 65_536


@dataclass(frozen=True)
class SubclusterStats:
    """Point count, mean and total variance of each subcluster, sorted by parent cluster."""

    clusters: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def bracket(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the lower and upper bounds on each point's silhouette score as two columns."""
        cluster_ids, starts = np.unique(self.clusters, return_index=True)
        if len(cluster_ids) < 2:
            return np.zeros((len(points), 2))
        cluster_slices = [
            slice(start, end) for start, end in zip(starts, [*starts[1:], None])
        ]
        sums = np.stack(
            [self._distance_sums(points, s) for s in cluster_slices], axis=2
        )
        cluster_sizes = np.add.reduceat(self.sizes, starts)

        rows = np.arange(len(points))
        cluster_idx = np.searchsorted(cluster_ids, labels)
        intra = sums[:, rows, cluster_idx] / np.maximum(
            cluster_sizes[cluster_idx] - 1, 1
        )
        sums[:, rows, cluster_idx] = np.inf
        inter = (sums / cluster_sizes).min(axis=2)

        # The score's lower bound uses the upper bound on intra-cluster distance, and vice versa.
        intra = intra[::-1]
        scale = np.maximum(intra, inter)
        is_defined = (scale > 0) & (cluster_sizes[cluster_idx] > 1)
        return np.divide(
            inter - intra, scale, out=np.zeros_like(scale), where=is_defined
        ).T

    def _distance_sums(self, points: np.ndarray, cluster_slice: slice) -> np.ndarray:
        """Return lower and upper bounds on each point's total distance to a cluster as two rows."""
        means = self.means[cluster_slice]
        variances = self.variances[cluster_slice]
        sizes = self.sizes[cluster_slice].astype(float)
        sums = np.empty((2, len(points)))
        block_size = max(1, BLOCK_DISTANCES // len(sizes))
        for start in range(0, len(points), block_size):
            block = slice(start, start + block_size)
            sq_distances = squared_distances(points[block], means)
            sums[0, block] = np.sqrt(sq_distances) @ sizes
            sums[1, block] = np.sqrt(sq_distances + variances) @ sizes
        return sums
