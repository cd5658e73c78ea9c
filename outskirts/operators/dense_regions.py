"""Index the dense regions of each cluster for distance queries."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import EPS, MIN_SAMPLES, POINT_ID, SCALED_AXES
from outskirts.operators.density import with_roles
from outskirts.plans.grid import (
    CELL_COLS,
    NEIGHBOR_OFFSETS,
    PATCH_COLS,
    explode_offsets,
    store_cells,
    with_cells,
    with_patches,
)
from outskirts.plans.nearest_search import search_nearest
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup

# Pruning interior patches is only worthwhile in cells with more core points than this.
DENSE_REGION_SIZE = 1024


@dataclass(frozen=True)
class DenseRegions:
    """Spatial index of the grid cells that contain core points, plus the boundary core points.

    A point in an indexed cell is within ``eps`` of a core point. For a point in any other cell, the
    nearest core point never lies in a patch surrounded by two full rings of occupied patches. The
    interior of a large cluster is therefore pruned, and only its boundary (``rim``) is stored.
    """

    keys: tuple[str, ...]
    eps: float
    axes: tuple[str, ...]
    cells: MaterializedTable
    rim: MaterializedTable

    @classmethod
    def of(
        cls,
        core_points: DataFrame,
        keys: Sequence[str],
        eps: float = EPS,
        axes: Sequence[str] = SCALED_AXES,
    ) -> "DenseRegions":
        """Build the index from core points computed with radius ``eps``."""
        cell_keys = [*keys, *CELL_COLS]
        patch_keys = [*keys, *PATCH_COLS]
        core_points = with_patches(with_cells(core_points, eps, axes))
        cell_sizes = core_points.groupBy(cell_keys).agg(F.expr("count(1) AS _size"))
        cells, large_cells = store_cells(cell_sizes, keys, DENSE_REGION_SIZE)
        if large_cells is not None:
            candidates = join_lookup(core_points, large_cells, cell_keys, "left_semi")
            neighbor_counts = (
                explode_offsets(candidates.select(patch_keys).distinct(), PATCH_COLS)
                .groupBy(patch_keys)
                .count()
            )
            interior_patches = neighbor_counts.filter(
                F.col("count") == len(NEIGHBOR_OFFSETS)
            )
            core_points = join_lookup(
                core_points, interior_patches, patch_keys, "left_anti"
            )
        return cls(
            tuple(keys),
            eps,
            tuple(axes),
            cells,
            store(core_points.select(*keys, "_x", "_y")),
        )

    def outside_cells(self, points: DataFrame) -> DataFrame:
        """Return the points whose grid cell contains no core point."""
        binned = with_cells(points, self.eps, self.axes)
        cell_keys = [*self.keys, *CELL_COLS]
        outside = join_lookup(binned, self.cells, cell_keys, "left_anti")
        return outside.select(*points.columns)

    def with_distance(self, points: DataFrame, within: float = math.inf) -> DataFrame:
        """Add the ``distance`` to the nearest core point, for distinct rows outside indexed cells.

        The distance is null if the cluster has no core point, or none at most ``within`` away.
        """
        x, y = map(F.col, self.axes)
        query_points = store(points.withColumns({"_x": x, "_y": y}))
        nearest = search_nearest(query_points, self.rim.frame, self.keys, within)
        return nearest.select(*points.columns, F.col("_distance").alias("distance"))

    def with_has_core(self, points: DataFrame) -> DataFrame:
        """Add ``has_core``: whether the point's cluster has any core points."""
        clusters = self.cells.frame.groupBy(*self.keys).agg(
            F.expr("sum(_size) AS _size")
        )
        joined = join_lookup(points, clusters, self.keys, "left")
        return joined.select(*points.columns, F.expr("_size IS NOT NULL AS has_core"))


def noise_with_distance(
    points: DataFrame,
    keys: Sequence[str],
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    axes: Sequence[str] = SCALED_AXES,
    id_col: str = POINT_ID,
) -> DataFrame:
    """Return the noise points with the ``distance`` to the nearest core point in their cluster."""
    roles = with_roles(points, keys, eps, min_samples, axes, id_col)
    regions = DenseRegions.of(roles.filter("point_role = 'core'"), keys, eps, axes)
    return regions.with_distance(
        roles.filter("point_role = 'noise'").drop("point_role")
    )
