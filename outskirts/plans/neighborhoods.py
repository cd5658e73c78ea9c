"""Radius neighbourhood queries that run in time linear in the number of points.

All points in a grid cell are mutual neighbours (Gan and Tao, 2015), so a cell with enough points
is *dense*: its points are core without any distance check. The plan handles cells in two ways.

* Points in *hot* cells, which make up most of a large cluster, are not shuffled into tiles. The
  few points around them get their hot-cell neighbour counts from ``plans.crowds``.
* All other points are shuffled once, into square tiles with a margin replicated from adjacent
  tiles. With hot cells excluded, tile size is bounded, so a single task can process a tile.

That bound grows with ``min_samples``, so large clusters with a large ``min_samples`` are handled
by ``plans.sharded_neighborhoods``.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.boxes import euclidean_norm
from outskirts.kernels.arrays import factorize_keys, columns_to_matrix
from outskirts.kernels.density import GridPoints, DensityLevels, compute_density_levels
from outskirts.plans import limits
from outskirts.plans.bundles import map_bundles
from outskirts.plans.crowds import (
    count_hot_cell_neighbors,
    count_rounded_hot_cell_neighbors,
)
from outskirts.plans.grid import (
    CELL_COLS,
    CELL_BIT,
    NEIGHBOR_OFFSETS,
    TILE_CELLS,
    explode_offsets,
    store_cells,
    with_cells,
)
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.sharded_neighborhoods import classify_in_shards
from outskirts.plans.skew import join_lookup

# A dense cell with more points than this may be treated as hot.
CROWD_SIZE = 256
# A tile's margin is wide enough to include the two-hop neighbours of its points.
MARGIN_CELLS = 4
TILE = ("_tile_x", "_tile_y")


def with_neighborhoods(
    points: DataFrame,
    keys: Sequence[str],
    eps: float | Column,
    sample_counts: Sequence[int | Column],
    axes: Sequence[str],
    id_col: str,
    *,
    trace_cells: bool = False,
    slack: float = 0,
    among: DataFrame | None = None,
    sizes: MaterializedTable | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Add grid columns and classify each point against the ascending ``sample_counts`` thresholds.

    ``_core_under`` is the number of thresholds at which the point is core, and ``_reached_under``
    the number at which it has a core neighbour. ``_dense`` flags points in dense cells. With
    ``trace_cells``, every other point gets a ``_touched`` bitmask of the cells in which it has a
    core neighbour at the last threshold. With ``slack``, the results are exact for the
    coordinates as rounded by ``plans.grid``.

    Args:
        among: The full clusters, if ``points`` is only a subset of their rows. Neighbours are then
            taken from here, so ``points`` are classified as they would be in the full table.
        sizes: The keys and ``n_points`` of all clusters, with the ``largest`` metric, if known.
            Limits hot cell detection to clusters large enough to contain any.
        read_once: Whether the result is read only once, in which case it is not materialized.
    """
    thresholds = {f"_level_{n}": count for n, count in enumerate(sample_counts)}
    levels = list(thresholds)
    kept = with_cells(points, eps, axes, slack).columns

    def with_grid_columns(df: DataFrame) -> DataFrame:
        level_exprs = {
            level: F.lit(count).cast("int") for level, count in thresholds.items()
        }
        return with_cells(df, eps, axes, slack).withColumns(
            {**level_exprs, "_bit": F.expr(CELL_BIT)}
        )

    # `_asks` flags the query points to classify; `_counts` flags their candidate neighbours.
    if among is None:
        df = with_grid_columns(points).selectExpr(
            "*", "true AS _asks", "true AS _counts"
        )
    else:
        neighbors = among.selectExpr("*", "false AS _asks")
        points = points.selectExpr("*", "true AS _asks")
        points = points.unionByName(neighbors, allowMissingColumns=True)
        df = with_grid_columns(points).selectExpr("*", "NOT _asks AS _counts")
    derived_cols = [name for name in df.columns if name not in points.columns]

    def classify_points(df: DataFrame) -> DataFrame:
        df = _replicate_to_tiles(df).drop(*derived_cols)
        if among is not None:
            # Neighbour-only rows are never returned, so their ids need not be shuffled.
            df = df.withColumn(id_col, F.when(F.col("_asks"), F.col(id_col)))
        classified = _count_tile_neighbors(
            df, keys, thresholds, kept, trace_cells, with_grid_columns
        )
        return classified if read_once else store(classified).frame

    if isinstance(sample_counts[-1], Column) or sample_counts[-1] > CROWD_SIZE:
        high_threshold_df = df.filter(f"_counts AND {levels[-1]} > {CROWD_SIZE}")
        high_threshold_df = high_threshold_df.groupBy(*keys, levels[-1]).count()
        large_clusters = store(
            high_threshold_df.filter(F.col("count") > limits.tile_rows(points))
        )
        if large_clusters.n_rows:
            large_cluster_points, df = (
                join_lookup(df, large_clusters, [*keys, levels[-1]], how)
                for how in ("left_semi", "left_anti")
            )
            targets = large_cluster_points.filter("_counts")
            dense_cells = _find_dense_cells(targets, [*keys, *CELL_COLS], levels[-1])
            targets = targets.drop("_asks", "_counts")
            sharded = classify_in_shards(
                targets, dense_cells, keys, levels, id_col, trace_cells
            )
            if among is not None:
                point_keys = [*keys, id_col, "_x", "_y"]
                density = sharded.select(
                    *point_keys, *(f"_{name}" for name in DensityLevels._fields)
                )
                sharded = large_cluster_points.filter("_asks").join(
                    density.distinct(), point_keys
                )
            tiled = _classify_in_tiles(
                df, keys, levels, id_col, trace_cells, slack, sizes, classify_points
            )
            return tiled.union(sharded.select(tiled.columns))
    return _classify_in_tiles(
        df, keys, levels, id_col, trace_cells, slack, sizes, classify_points
    )


def _classify_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    levels: list[str],
    id_col: str,
    trace_cells: bool,
    slack: float,
    sizes: MaterializedTable | None,
    classify_points: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    cell_keys = [*keys, *CELL_COLS]
    point_keys = [*keys, id_col]
    max_level_col = levels[-1]
    targets = df.filter("_counts")
    dense_cells, hot_cells = _find_dense_and_hot_cells(
        targets, keys, max_level_col, sizes
    )
    if hot_cells is None:
        return classify_points(df)

    hot_df, other_df = (
        join_lookup(df, hot_cells, cell_keys, how) for how in ("left_semi", "left_anti")
    )
    nearby_cells = explode_offsets(hot_cells.frame).select(cell_keys).distinct()
    queries = join_lookup(
        targets,
        nearby_cells.join(dense_cells.frame, cell_keys, "left_anti"),
        cell_keys,
        "left_semi",
    )
    if slack:
        counts = count_rounded_hot_cell_neighbors(
            queries, hot_df.filter("_counts"), keys, id_col
        )
    else:
        queries = queries.withColumn("_enough", F.col(max_level_col))
        counts = count_hot_cell_neighbors(
            queries, hot_df.filter("_counts"), keys, id_col, trace_cells
        )
    other_df = join_lookup(other_df, counts, point_keys, "left")
    classified = classify_points(other_df.fillna(0, ["_in_crowds", "_crowd_bits"]))

    max_level_exprs = (
        f"{len(levels)} AS {name}" for name in ("_core_under", "_reached_under")
    )
    hot_df = hot_df.filter("_asks").selectExpr(
        "*", *max_level_exprs, "true AS _dense", "0 AS _touched"
    )
    return classified.union(hot_df.select(classified.columns))


def _find_dense_and_hot_cells(
    df: DataFrame,
    keys: Sequence[str],
    min_samples: str,
    sizes: MaterializedTable | None,
) -> tuple[MaterializedTable | None, MaterializedTable | None]:
    """Return the dense and hot cells, skipping clusters known to be too small to overflow a tile."""
    if sizes is not None:
        if sizes.metrics["largest"] <= limits.get_max_task_rows(df):
            return None, None
        capacity = min(limits.tile_rows(df), limits.get_max_task_rows(df))
        cluster_keys = [key for key in keys if key in sizes.frame.columns]
        large_clusters = sizes.frame.filter(F.col("n_points") > capacity).select(
            *cluster_keys, "n_points"
        )
        df = join_lookup(
            df, large_clusters, cluster_keys, "left_semi", size_col="n_points"
        )
    return store_cells(
        _find_dense_cells(df, [*keys, *CELL_COLS], min_samples), keys, CROWD_SIZE
    )


def _find_dense_cells(
    df: DataFrame, cell_keys: list[str], min_samples: str
) -> DataFrame:
    # The diagonal is always within eps, unless eps is too small for the minimum cell size.
    diagonal = euclidean_norm("max(_x) - min(_x)", "max(_y) - min(_y)")
    cells = df.groupBy(cell_keys).agg(
        F.expr("count(1) AS _size"),
        F.expr(f"count(1) >= max({min_samples}) AND {diagonal} <= max(_eps) AS _dense"),
    )
    return cells.filter("_dense").drop("_dense")


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    # Tiles start one margin before cell 0, so scaled points are not replicated to negative tiles.
    for axis in "xy":
        first, last = (
            f"floor((_cell_{axis} + {n}) / {TILE_CELLS})" for n in (0, 2 * MARGIN_CELLS)
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS _tile_{axis}")
    return df


def _count_tile_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    thresholds: Mapping[str, int | Column],
    kept: list[str],
    trace_cells: bool,
    with_grid_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Classify points by their neighbour count within each tile plus their ``_in_crowds`` count.

    Rows are shuffled without the grid columns, which ``with_grid_columns`` recomputes afterwards.
    Constant values are not sent to Python as columns.
    """
    tile_keys = [*keys, *TILE]
    levels = list(thresholds)
    width = TILE_CELLS + 4 * MARGIN_CELLS
    cell_offsets = np.array([dx * width + dy for dx, dy in NEIGHBOR_OFFSETS])
    constants = {
        level: int(count)
        for level, count in thresholds.items()
        if not isinstance(count, Column)
    }
    defaults = {"_asks": True, "_in_crowds": 0, "_crowd_bits": 0, **constants}

    def derive_columns(df: DataFrame) -> DataFrame:
        df = with_grid_columns(df).drop(*constants)
        return df if trace_cells else df.drop("_bit")

    def classify_tiles(tiles: pa.Table) -> pa.Table:
        local_coords = (
            columns_to_matrix(tiles, CELL_COLS)
            + MARGIN_CELLS
            - columns_to_matrix(tiles, TILE) * TILE_CELLS
        )
        cell_ids = (
            factorize_keys(tiles, tile_keys) * width + local_coords[:, 0]
        ) * width + local_coords[:, 1]
        order = np.argsort(cell_ids)
        is_owned = (local_coords[order] // TILE_CELLS == 0).all(axis=1)

        def get_column(name: str) -> np.ndarray:
            if name not in tiles.column_names:
                return np.broadcast_to(defaults[name], len(order))
            return tiles[name].to_numpy()[order]

        is_query = get_column("_asks")
        density = compute_density_levels(
            GridPoints(
                cell_ids[order], get_column("_x"), get_column("_y"), get_column("_eps")
            ),
            cell_offsets,
            sample_counts=[get_column(level) for level in levels],
            in_crowds=get_column("_in_crowds"),
            bits=get_column("_bit") if trace_cells else None,
            copies=None if is_query.all() else is_query,
        )
        density = density._replace(touched=density.touched | get_column("_crowd_bits"))
        result = tiles.select(kept).take(order[is_owned & is_query])
        for name, values in density._asdict().items():
            result = result.append_column(f"_{name}", [values[is_owned & is_query]])
        return result

    added_schema = "_core_under int, _reached_under int, _dense boolean, _touched int"
    return map_bundles(
        df, tile_keys, classify_tiles, kept, added_schema, derive_columns
    )
