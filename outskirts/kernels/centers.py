"""Nearest-centre assignment and centre initialisation for k-means."""

import numpy as np

from outskirts.kernels.arrays import squared_distances

# Points scored per block, chosen so that the score matrix fits in the CPU cache.
BLOCK_ROWS = 512
# Stop refining the initial centres on the sample once the relative cost reduction falls to this.
SEEDING_TOLERANCE = 0.002
MAX_SEEDING_STEPS = 100


def nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Centres are ranked with a fast matrix product, falling back to direct distances when the top
    two scores are within floating-point error. Ties go to the lowest index.
    """
    sq_norms = np.square(centers).sum(axis=1)
    weights = np.vstack([-2 * centers.T, sq_norms])
    augmented = np.column_stack([points, np.ones(len(points))])
    tolerance = 1e-13 * (np.einsum("ij,ij->i", points, points) + sq_norms.max())
    nearest = np.empty(len(points), dtype=np.intp)
    for start in range(0, len(points), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        scores = augmented[block] @ weights
        rows = np.arange(len(scores))
        best = scores.argmin(axis=1)
        min_scores = scores[rows, best]
        scores[rows, best] = np.inf
        is_ambiguous = ~(scores.min(axis=1) - min_scores > tolerance[block])
        if is_ambiguous.any():
            best[is_ambiguous] = squared_distances(
                points[block][is_ambiguous], centers
            ).argmin(axis=1)
        nearest[block] = best
    return nearest, np.square(points - centers[nearest]).sum(axis=1)


def member_sums(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return one row per centre: point count, sum of squared distances and coordinate sums."""
    labels, sq_distances = nearest_center(points, centers)
    terms = (np.ones(len(points)), sq_distances, *points.T)
    return np.column_stack([np.bincount(labels, term, len(centers)) for term in terms])


def init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Initialise up to k centres from weighted distinct points, independent of input order."""
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order]
    if len(points) <= k:
        return points
    centers = _kmeans_plus_plus(points, weights, k, np.random.default_rng(seed))
    for _ in range(MAX_SEEDING_STEPS):
        labels, sq_distances = nearest_center(points, centers)
        sizes = np.bincount(labels, weights, len(centers))[:, None]
        sums = [
            np.bincount(labels, weights * coords, len(centers)) for coords in points.T
        ]
        means = np.divide(
            np.column_stack(sums), sizes, out=centers.copy(), where=sizes > 0
        )
        cost_reduction = (sizes * np.square(means - centers)).sum()
        centers = means
        if cost_reduction <= SEEDING_TOLERANCE * (weights * sq_distances).sum():
            break
    return centers


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres by weighted squared distance (k-means++; Arthur and Vassilvitskii, 2007)."""
    points = np.asfortranarray(points)
    selected = []
    sq_distances = np.full(len(points), np.inf)
    cum_weights = np.cumsum(weights)
    while len(selected) < k and cum_weights[-1] > 0:
        selected.append(
            np.searchsorted(cum_weights, (1 - rng.random()) * cum_weights[-1])
        )
        np.minimum(
            sq_distances,
            squared_distances(points[selected[-1:]], points)[0],
            out=sq_distances,
        )
        cum_weights = np.cumsum(weights * sq_distances)
    return points[selected]
