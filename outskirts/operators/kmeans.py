"""k-means over-clustering: split the points into many more micro-clusters than final clusters."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import FINE_K, SCALED_AXES, SEED
from outskirts.kernels.arrays import columns_to_matrix
from outskirts.kernels.centers import init_centers
from outskirts.operators.micro_clusters import (
    MAX_CENTERS,
    Centers,
    MicroClusters,
    summarize,
    summarize_center_sets,
)

# Approximate number of distinct positions sampled per center for initialization.
SAMPLED_PER_CENTER = 100
# A fit has converged when updating the centers would reduce the cost by at most this fraction.
TOLERANCE = 0.02
MAX_STEPS = 100

FloatOrColumn = float | Column


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within ``MAX_STEPS`` iterations."""

    def __init__(self):
        super().__init__(
            f"k-means did not settle in {MAX_STEPS} steps; allow a larger tolerance."
        )


def refine_centers(
    points: DataFrame,
    centers: Centers,
    cols: Sequence[str] = SCALED_AXES,
    max_shift: float = 1e-4,
    max_steps: int = 20,
) -> tuple[Centers, int]:
    """Run up to ``max_steps`` k-means iterations, until no center moves more than ``max_shift``.

    Return the centers and the iteration count. The center of an empty cluster keeps its position
    and may be assigned points in a later iteration.
    """
    n_steps = 0
    while n_steps < max_steps:
        summary = summarize(points, centers, cols)
        centers = centers.moved_to(summary.centers.ids, summary.means)
        n_steps += 1
        if (
            np.linalg.norm(summary.means - summary.centers.positions, axis=1)
            <= max_shift
        ).all():
            break
    return centers, n_steps


def fit_kmeans(
    points: DataFrame,
    k: int = FINE_K,
    cols: Sequence[str] = SCALED_AXES,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    n_distinct: int | None = None,
) -> MicroClusters:
    """Fit up to k centers, numbered from 0. Partitioning affects only floating-point rounding.

    Centers are initialized from a bounded hash sample, which gets them close enough to converge
    in a few full passes. At least one full pass always runs. Raises :class:`ConvergenceError` if
    the fit does not converge.

    Args:
        n_distinct: Precomputed result of :func:`approx_count_positions`. Saves a pass if given.
    """
    return fit_kmeans_multi_k(points, [k], cols, seed, tolerance, n_distinct)[k]


def fit_kmeans_multi_k(
    points: DataFrame,
    k_values: Sequence[int],
    cols: Sequence[str] = SCALED_AXES,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    n_distinct: int | None = None,
) -> dict[int, MicroClusters]:
    """Run :func:`fit_kmeans` for several values of k, sharing each pass over the points."""
    n_distinct = n_distinct or points.agg(approx_count_positions(cols)).first()[0]
    sample = sample_for_init(
        points, [], cols, F.lit(n_distinct), max(k_values), seed
    ).toArrow()
    positions = columns_to_matrix(sample, cols)
    weights = sample["count"].to_numpy()
    unconverged = {
        k: Centers.numbered(init_centers(positions, weights, k, seed)) for k in k_values
    }
    fits, is_sampled = {}, n_distinct > max(k_values) * SAMPLED_PER_CENTER
    for step in range(MAX_STEPS):
        fits |= summarize_center_sets(points, unconverged, cols)
        step_tolerance = 0 if is_sampled and step == 0 else tolerance
        unconverged = {
            k: Centers.numbered(fit.means)
            for k, fit in fits.items()
            if not has_converged(
                fit.savings.sum(), fit.costs.sum(), fit.sizes.sum(), step_tolerance
            )
        }
        if not unconverged:
            break
    else:
        raise ConvergenceError
    return {
        k: replace(fit, centers=Centers.numbered(fit.centers.positions))
        for k, fit in fits.items()
    }


def approx_count_positions(cols: Sequence[str]) -> Column:
    """Build an aggregate that estimates the number of distinct positions, to size a sample."""
    return F.greatest(F.approx_count_distinct(F.xxhash64(*cols), rsd=0.1), F.lit(1))


def sample_for_init(
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    n_distinct: Column,
    k: int,
    seed: int,
) -> DataFrame:
    """Sample enough distinct positions per key to initialize k centers, each with its ``count``.

    Sampling positions instead of rows keeps a heavily duplicated position from filling the sample.
    """
    if not 1 <= k <= MAX_CENTERS:
        raise ValueError(f"k must be between 1 and {MAX_CENTERS}, not {k}.")
    in_sample = (
        F.pmod(F.xxhash64(*cols, F.lit(seed)), n_distinct) < k * SAMPLED_PER_CENTER
    )
    return points.filter(in_sample).groupBy(*keys, *cols).count()


def has_converged(
    cost_reduction: FloatOrColumn,
    cost: FloatOrColumn,
    n_points: FloatOrColumn,
    tolerance: FloatOrColumn,
) -> bool | Column:
    """Check whether the next update's cost reduction is within tolerance, for scalars or columns.

    The last term allows for rounding error in the means when every point lies on a center.
    """
    return cost_reduction <= cost * tolerance + n_points * 1e-24
