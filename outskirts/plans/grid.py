"""A spatial grid index, sized so that any two points in a cell are within a given radius."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.plans import limits
from outskirts.plans.scratch import MaterializedTable, store

CELL_COLS = ("_cell_x", "_cell_y")
# A cell's diagonal is slightly shorter than the radius, and neighbours are at most two cells away.
CELLS_PER_RADIUS = 1.5
NEIGHBOR_OFFSETS = tuple((dx, dy) for dx in range(-2, 3) for dy in range(-2, 3))
# The lower bound keeps cell indices within 64 bits for any radius.
CELL_SIDE = f"greatest(_eps / {CELLS_PER_RADIUS}D, 1e-15)"
# A bit flag for each cell, unique within any 5x5 neighbourhood.
CELL_BIT = "shiftleft(1, int(pmod(_cell_x, 5) * 5 + pmod(_cell_y, 5)))"

# Side length, in cells, of the square tile assigned to one task.
TILE_CELLS = 64
# Hot cells are processed in patches (subcells) rather than point by point.
PATCH_COLS = ("_patch_x", "_patch_y")


def with_cells(
    points: DataFrame, eps: float | Column, axes: Sequence[str], tolerance: float = 0
) -> DataFrame:
    """Add the position ``_x``, ``_y``, the radius ``_eps`` and the x and y cell indices.

    A nonzero ``tolerance`` rounds positions, changing distances by less than ``tolerance * eps``.
    """
    if not isinstance(eps, Column) and not 0 < eps < math.inf:
        raise ValueError(f"eps must be a positive number, not {eps}.")
    x, y = (F.col(axis).cast("double") for axis in axes)
    eps = F.lit(eps).cast("double")
    if tolerance:
        step = eps * (tolerance / math.sqrt(2) * 0.999)
        x, y = (
            F.coalesce(F.rint(F.try_divide(value, step)) * step, value)
            for value in (x, y)
        )
    positions = points.withColumns({"_x": x, "_y": y, "_eps": eps})
    return positions.selectExpr(
        "*", *(f"floor(_{a} / {CELL_SIDE}) AS _cell_{a}" for a in "xy")
    )


def with_patches(points: DataFrame, per_side: int = 8) -> DataFrame:
    """Add the x and y patch indices, splitting each cell into ``per_side`` patches per axis."""
    index_exprs = (
        f"floor(_{a} / {CELL_SIDE} * {per_side}) AS _patch_{a}" for a in "xy"
    )
    return points.selectExpr("*", *index_exprs)


def explode_offsets(
    df: DataFrame,
    index_cols: Sequence[str] = CELL_COLS,
    steps: Sequence[tuple[int, int]] = NEIGHBOR_OFFSETS,
) -> DataFrame:
    """Replicate each row once per offset in ``steps``, adding it to the two ``index_cols``."""
    offsets = ", ".join(f"struct({dx} AS _dx, {dy} AS _dy)" for dx, dy in steps)
    shifted = {
        name: F.expr(f"{name} + _d{axis}") for name, axis in zip(index_cols, "xy")
    }
    return (
        df.selectExpr("*", f"inline(array({offsets}))")
        .withColumns(shifted)
        .drop("_dx", "_dy")
    )


def store_cells(
    cells: DataFrame, keys: Sequence[str], size_threshold: int
) -> tuple[MaterializedTable, MaterializedTable | None]:
    """Materialize ``cells``, which must have ``_size``, and separately the hot cells, if any.

    A cell is hot if it has more than ``size_threshold`` points and such cells together exceed its
    tile's capacity, so typical clusters have none. Hot cells are only returned if at least one
    tile exceeds the task row limit, because handling them separately takes extra passes.
    """
    by_tile = Window.partitionBy(
        *keys, *(F.floor(F.col(name) / TILE_CELLS) for name in CELL_COLS)
    )
    is_large = F.col("_size") > size_threshold
    tile_load = F.when(is_large, F.sum(F.when(is_large, F.col("_size"))).over(by_tile))
    stored = store(
        cells.withColumn("_load", tile_load), highest=F.expr("zeroifnull(max(_load))")
    )
    if stored.metrics["highest"] <= limits.get_max_task_rows(cells):
        return stored, None
    capacity = min(limits.tile_rows(cells), limits.get_max_task_rows(cells))
    return stored, store(stored.frame.filter(F.col("_load") > capacity))
