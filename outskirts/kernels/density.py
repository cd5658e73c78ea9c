"""Fixed-radius neighbour counts, vectorised over a batch of grid tiles."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Block sizes for probes (query points) and point pairs, to limit memory usage.
PROBES_PER_BLOCK = 4096
PAIRS_PER_BLOCK = 65_536


@dataclass(frozen=True)
class GridPoints:
    """Points sorted by ``cells``, linear cell ids that put neighbouring cells at fixed offsets."""

    cells: np.ndarray
    x: np.ndarray
    y: np.ndarray
    radii: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> "GridPoints":
        return GridPoints(
            self.cells[rows], self.x[rows], self.y[rows], self.radii[rows]
        )


class DensityLevels(NamedTuple):
    """Per-point density results. See ``plans.neighborhoods`` for the field definitions."""

    core_under: np.ndarray
    reached_under: np.ndarray
    dense: np.ndarray
    touched: np.ndarray


class CellIndex:
    """Spatial index of target points, with the count and bounding box of each occupied cell."""

    def __init__(self, targets: GridPoints, steps: np.ndarray):
        self.targets, self.steps = targets, steps
        self.cells, self.starts, self.sizes = _run_length_encode(targets.cells)
        self.lows = [
            np.minimum.reduceat(axis, self.starts) for axis in (targets.x, targets.y)
        ]
        self.highs = [
            np.maximum.reduceat(axis, self.starts) for axis in (targets.x, targets.y)
        ]

    def sure_neighbors(self) -> np.ndarray:
        """Return a lower bound on each target's neighbour count.

        The bound is the cell's point count if its bounding box fits within the radius, else 1.
        """
        diagonals = _euclidean_norm(
            self.highs[0] - self.lows[0], self.highs[1] - self.lows[1]
        )
        within_radius = diagonals <= self.targets.radii[self.starts]
        return np.repeat(np.where(within_radius, self.sizes, 1), self.sizes)

    def count(self, probes: GridPoints, thresholds: Sequence[np.ndarray]) -> np.ndarray:
        """Count the targets within each probe's radius, as precisely as ``thresholds`` require.

        The result may be an undercount, but it meets the same thresholds as the exact count.
        """
        counts, upper = np.zeros((2, len(probes.x)), dtype=np.int64)
        for rows, cells, contained in self._cells_in_reach(probes):
            np.add.at(upper, rows, self.sizes[cells])
            np.add.at(counts, rows[contained], self.sizes[cells[contained]])
            rows, cells = rows[~contained], cells[~contained]
            unresolved = [
                (counts[rows] < t[rows]) & (t[rows] <= upper[rows]) for t in thresholds
            ]
            to_scan = np.any(unresolved, axis=0)
            np.add.at(
                counts,
                rows[to_scan],
                self._measure(probes, rows[to_scan], cells[to_scan]),
            )
        return counts

    def bounds(self, probes: GridPoints) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each probe's neighbour count from bounding boxes."""
        lower, upper = np.zeros((2, len(probes.x)), dtype=np.int64)
        for rows, cells, contained in self._cells_in_reach(probes):
            np.add.at(upper, rows, self.sizes[cells])
            np.add.at(lower, rows[contained], self.sizes[cells[contained]])
        return lower, upper

    def count_all(self, probes: GridPoints) -> np.ndarray:
        """Return the exact number of targets within each probe's radius."""
        counts = np.zeros(len(probes.x), dtype=np.int64)
        for rows, cells, contained in self._cells_in_reach(probes):
            np.add.at(counts, rows[contained], self.sizes[cells[contained]])
            np.add.at(
                counts,
                rows[~contained],
                self._measure(probes, rows[~contained], cells[~contained]),
            )
        return counts

    def touched(self, probes: GridPoints, bits: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of ``bits`` over the targets within each probe's radius.

        All targets in a cell must have the same ``bits`` value.
        """
        masks = np.zeros(len(probes.x), dtype=bits.dtype)
        for rows, cells, contained in self._cells_in_reach(probes):
            has_neighbor = contained.copy()
            has_neighbor[~contained] = (
                self._measure(probes, rows[~contained], cells[~contained]) > 0
            )
            np.bitwise_or.at(
                masks, rows[has_neighbor], bits[self.starts[cells[has_neighbor]]]
            )
        return masks

    def _cells_in_reach(self, probes: GridPoints) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of probe-cell pairs whose search circle and bounding box intersect.

        Each block holds probe indexes, cell indexes and whether the box is fully contained.
        """
        for start in range(
            0, len(probes.x) if len(self.cells) else 0, PROBES_PER_BLOCK
        ):
            probe_cells, run_starts, n_probes = _run_length_encode(
                probes.cells[start : start + PROBES_PER_BLOCK]
            )
            neighbor_cells = probe_cells[:, None] + self.steps
            cell_idx = np.minimum(
                np.searchsorted(self.cells, neighbor_cells), len(self.cells) - 1
            )
            run_idx, step_idx = np.nonzero(self.cells[cell_idx] == neighbor_cells)
            rows = start + _concat_ranges(run_starts[run_idx], n_probes[run_idx])
            cells = np.repeat(cell_idx[run_idx, step_idx], n_probes[run_idx])

            nearest, farthest = [], []
            for axis, lows, highs in zip(
                (probes.x[rows], probes.y[rows]), self.lows, self.highs
            ):
                below = lows[cells] - axis
                above = axis - highs[cells]
                nearest.append(np.maximum(np.maximum(below, above), 0))
                farthest.append(np.minimum(below, above))
            radii = probes.radii[rows]
            overlaps = _euclidean_norm(*nearest) <= radii
            yield rows[overlaps], cells[overlaps], (
                _euclidean_norm(*farthest) <= radii
            )[overlaps]

    def _measure(
        self, probes: GridPoints, rows: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """For each probe-cell pair, count the cell's points within the probe's radius."""
        counts = np.empty(len(rows), dtype=np.int64)
        _, block_starts, lengths = _run_length_encode(
            np.cumsum(self.sizes[cells]) // PAIRS_PER_BLOCK
        )
        for block in map(slice, block_starts, block_starts + lengths):
            block_probes = probes[rows[block]]
            sizes = self.sizes[cells[block]]
            target_idx = _concat_ranges(self.starts[cells[block]], sizes)
            dx = np.repeat(block_probes.x, sizes) - self.targets.x[target_idx]
            dy = np.repeat(block_probes.y, sizes) - self.targets.y[target_idx]
            within_radius = _euclidean_norm(dx, dy) <= np.repeat(
                block_probes.radii, sizes
            )
            counts[block] = np.add.reduceat(
                within_radius, np.cumsum(sizes) - sizes, dtype=np.int64
            )
        return counts


def compute_density_levels(
    points: GridPoints,
    steps: np.ndarray,
    sample_counts: Sequence[np.ndarray],
    in_crowds: np.ndarray,
    bits: np.ndarray | None,
    copies: np.ndarray | None = None,
) -> DensityLevels:
    """Classify points as core or reachable under ascending per-point ``min_samples`` thresholds.

    ``in_crowds`` is each point's number of additional neighbours that are not in ``points``, all
    of which are core. The ``touched`` bitmask is only computed if the cell ``bits`` are given.

    ``copies`` flags query-only duplicates of other rows. They do not count as neighbours, and the
    other rows are then only evaluated as far as needed to classify the duplicates.
    """
    target_rows, is_query = (slice(None), True) if copies is None else (~copies, copies)
    targets = points[target_rows]
    target_index = CellIndex(targets, steps)
    counts = target_index.sure_neighbors()[np.searchsorted(targets.cells, points.cells)]
    needs_count = is_sparse = counts < sample_counts[-1]
    if copies is not None:
        neighbor_cells = np.unique(points.cells[is_sparse & copies])[:, None] + steps
        needs_count = is_sparse & np.isin(points.cells, neighbor_cells)
    thresholds = [
        (min_samples - in_crowds)[needs_count] for min_samples in sample_counts
    ]
    counts[needs_count] = (
        target_index.count(points[needs_count], thresholds) + in_crowds[needs_count]
    )

    core_under, reached_under, touched = np.zeros((3, len(counts)), dtype=np.int32)
    for min_samples in sample_counts:
        is_core = counts >= min_samples
        core_index = CellIndex(targets[is_core[target_rows]], steps)
        is_reachable = is_core | (in_crowds > 0)
        pending = np.flatnonzero(~is_reachable & is_query)
        is_reachable[pending] = (
            core_index.count(points[pending], [np.ones(len(pending))]) > 0
        )
        core_under += is_core
        reached_under += is_reachable
    if bits is not None:
        core_bits = bits[target_rows][is_core[target_rows]]
        touched[is_sparse & is_reachable] = core_index.touched(
            points[is_sparse & is_reachable], core_bits
        )
    return DensityLevels(core_under, reached_under, ~is_sparse, touched)


def _euclidean_norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy)


def _run_length_encode(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the value, start index and length of each run of equal values."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))
    return sorted_values[starts], starts, np.diff(starts, append=len(sorted_values))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
