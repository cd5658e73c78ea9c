"""k-nearest-neighbour distances within a single tile."""

import math

import numpy as np

from outskirts.kernels.arrays import squared_distances

# Maximum number of probes (query points) and targets per bounding box.
PROBES_PER_BOX = 192
TARGETS_PER_BOX = 48
# Up to this many pairwise distances, brute force is faster than spatial partitioning.
DIRECT_DISTANCES = 100_000


def nearest_distances(
    probes: np.ndarray, targets: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the distances from each probe to its k nearest targets, with the largest last.

    Weights are target multiplicities. Rows are padded with infinity if there are too few targets.
    """
    targets = np.repeat(targets, np.minimum(weights, k), axis=0)
    top_k = np.full((len(probes), k), np.inf)
    if len(probes) * len(targets) <= DIRECT_DISTANCES:
        return np.sqrt(_update_top_k(top_k, probes, targets))

    indices = _partition_into_boxes(targets, TARGETS_PER_BOX)
    boxes = targets[indices % len(targets)]
    lows, highs = boxes.min(axis=1), boxes.max(axis=1)
    boxes[indices >= len(targets)] = np.inf
    for rows in _partition_into_boxes(probes, PROBES_PER_BOX) % len(probes):
        top_k[rows] = _search_boxes(probes[rows], boxes, lows, highs, k)
    return np.sqrt(top_k)


def _search_boxes(
    probes: np.ndarray, boxes: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
) -> np.ndarray:
    """Search boxes nearest first, pruning those that cannot contain a closer target."""
    n_to_visit = math.ceil(max(len(probes), 2 * k) / boxes.shape[1])
    centroid = probes.mean(axis=0, keepdims=True)
    centroid_sq_distances = _squared_box_distances(centroid, centroid, lows, highs)[0]
    order = centroid_sq_distances.argpartition(min(n_to_visit, len(boxes) - 1))
    top_k = _update_top_k(
        np.full((len(probes), k), np.inf), probes, boxes[order[:n_to_visit]]
    )

    radii = np.sqrt(top_k[:, -1:]) * 1.000001
    candidates = order[n_to_visit:]
    active = np.arange(len(probes))
    in_range = (lows <= (probes + radii).max(axis=0)) & (
        highs >= (probes - radii).min(axis=0)
    )
    candidates = candidates[in_range.all(axis=1)[candidates]]
    lower_bounds = _squared_box_distances(
        probes, probes, lows[candidates], highs[candidates]
    )
    while True:
        can_improve = lower_bounds < top_k[active, -1:]
        rows = can_improve.any(axis=1)
        columns = can_improve.any(axis=0)
        if not rows.any():
            return top_k
        active = active[rows]
        candidates = candidates[columns]
        lower_bounds = lower_bounds[rows][:, columns]
        n_to_visit *= 2
        order = np.argsort(
            (lower_bounds - lower_bounds.min(axis=1, keepdims=True)).min(axis=0)
        )
        top_k[active] = _update_top_k(
            top_k[active], probes[active], boxes[candidates[order[:n_to_visit]]]
        )
        lower_bounds[:, order[:n_to_visit]] = np.inf


def _update_top_k(
    top_k: np.ndarray, probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each probe's k smallest squared distances across ``top_k`` and the new targets."""
    k = top_k.shape[1]
    candidates = np.hstack(
        [squared_distances(probes, targets.reshape(-1, probes.shape[1])), top_k]
    )
    candidates.partition(k - 1, axis=1)
    return candidates[:, :k]


def _squared_box_distances(
    lows: np.ndarray, highs: np.ndarray, other_lows: np.ndarray, other_highs: np.ndarray
) -> np.ndarray:
    """Return the pairwise minimum squared distances between two sets of bounding boxes."""
    result = 0.0
    for axis in range(lows.shape[1]):
        gap_below = np.subtract.outer(lows[:, axis], other_highs[:, axis])
        gap_above = -np.subtract.outer(highs[:, axis], other_lows[:, axis])
        result = result + np.square(np.maximum(np.maximum(gap_below, gap_above), 0))
    return result


def _partition_into_boxes(points: np.ndarray, box_size: int) -> np.ndarray:
    """Split points at the median of the widest axis until each box has at most ``box_size``.

    Returns one row of indexes per box. Boxes are padded to equal size with out-of-range indexes,
    which map to real points modulo ``len(points)``.
    """
    depth = max(0, math.ceil(math.log2(len(points) / box_size)))
    indices = np.arange(math.ceil(len(points) / 2**depth) * 2**depth)[None]
    coords = np.ascontiguousarray(points[indices[0] % len(points)].T)
    for _ in range(depth):
        values = coords.take(indices, axis=1)
        split_keys = values[
            np.ptp(values, axis=2).argmax(axis=0), np.arange(len(indices))
        ]
        mid = indices.shape[1] // 2
        indices = np.take_along_axis(
            indices, split_keys.argpartition(mid, axis=1), 1
        ).reshape(-1, mid)
    return indices
