"""Approximate silhouette scores for a few clusters, without computing all pairwise distances.

Each cluster is summarised by patches (subclusters) on a log-polar grid around its centroid. The
mean distance from a point to a patch lies between the distance to the patch's centroid and the
root mean square distance. This gives lower and upper bounds on each point's silhouette, and the
grid is refined until the error is within tolerance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import SCALED_AXES
from outskirts.functions.aggregates import mean, stddev
from outskirts.functions.numeric import squared_norm
from outskirts.kernels.arrays import ragged_rows, columns_to_matrix
from outskirts.kernels.silhouette import SubclusterStats
from outskirts.plans import limits
from outskirts.plans.scratch import store
from outskirts.plans.skew import join_lookup

FIRST_SECTORS = 12
# Every point is compared with every patch, so this method only suits a small number of clusters.
MAX_PATCHES = 200_000


def compute_silhouettes(
    points: DataFrame,
    cluster_col: str,
    axes: Sequence[str] = SCALED_AXES,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return each cluster's ``n_points`` and mean ``silhouette``, accurate to ``tolerance``."""
    x, y = map(F.col, axes)
    points = store(points.select(cluster_col, x.alias("_x"), y.alias("_y"))).frame
    centroids = points.groupBy(cluster_col).agg(
        F.avg("_x").alias("_x0"), F.avg("_y").alias("_y0")
    )
    with_centroids = join_lookup(points, centroids, [cluster_col])
    n_sectors = FIRST_SECTORS
    while True:
        bounds = _bracket(
            _collect_patches(with_centroids, cluster_col, n_sectors), cluster_col
        )
        scores = (
            points.withColumn("_bracket", bounds)
            .groupBy(cluster_col)
            .agg(
                F.expr("count(1) AS n_points"),
                F.expr("avg(_bracket[0] + _bracket[1]) / 2 AS silhouette"),
                F.expr("avg(_bracket[1] - _bracket[0]) / 2 AS _doubt"),
            )
        )
        scores = store(scores, doubt=F.max("_doubt"))
        if scores.n_rows == 0 or scores.metrics["doubt"] <= tolerance:
            return scores.frame.drop("_doubt")
        n_sectors *= 2


def _collect_patches(
    points: DataFrame, cluster_col: str, n_sectors: int
) -> SubclusterStats:
    step = 2 * math.pi / n_sectors
    ring = F.expr(f"floor(ln(hypot(_x - _x0, _y - _y0)) / {step}D) AS _ring")
    sector = F.expr(f"floor(atan2(_y - _y0, _x - _x0) / {step}D) AS _sector")
    variance = squared_norm(stddev(axis, population=True) for axis in ("_x", "_y"))
    patches = points.groupBy(cluster_col, ring, sector).agg(
        F.count("*").alias("size"),
        mean("_x").alias("x"),
        mean("_y").alias("y"),
        variance.alias("variance"),
    )
    table = limits.collect_bounded(patches, MAX_PATCHES, "patches").sort_by(cluster_col)
    return SubclusterStats(
        clusters=table[cluster_col].to_numpy(),
        sizes=table["size"].to_numpy(),
        means=columns_to_matrix(table, ["x", "y"]),
        variances=table["variance"].to_numpy(),
    )


def _bracket(patches: SubclusterStats, cluster_col: str) -> Column:
    @F.arrow_udf("array<double>")
    def compute_bounds(cluster: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        positions = np.column_stack([x.to_numpy(), y.to_numpy()])
        return ragged_rows(
            patches.bracket(positions, cluster.to_numpy(zero_copy_only=False))
        )

    return compute_bounds(cluster_col, "_x", "_y")
