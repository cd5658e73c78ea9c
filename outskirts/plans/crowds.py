"""Count neighbours in hot cells for a small set of probes, without shuffling the hot-cell points.

Both inputs have the columns added by ``plans.grid``. Hot-cell points are aggregated into patches
(subcells), and only the aggregates are joined to the probes. Probes come from sparse cells, so the
number of probes near any patch is bounded.

The result has one row per probe near a hot cell: ``_in_crowds`` is its neighbour count, and
``_crowd_bits`` is a bitmask of the cells containing those neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions import boxes
from outskirts.plans.grid import (
    CELL_COLS,
    CELL_BIT,
    PATCH_COLS,
    explode_offsets,
    with_patches,
)
from outskirts.plans.scratch import store
from outskirts.plans.skew import join_lookup


def count_hot_cell_neighbors(
    probes: DataFrame,
    hot_points: DataFrame,
    keys: Sequence[str],
    id_col: str,
    trace_cells: bool,
) -> DataFrame:
    """Count hot-cell neighbours, exactly at least up to each probe's ``_enough`` threshold.

    Patches entirely within a probe's radius are counted from their aggregates. A second pass
    computes point distances for partially overlapping patches, only where the result is still
    unresolved. The cell bitmask is only guaranteed to be complete with ``trace_cells``.
    """
    point_keys = [*keys, id_col]
    patch_keys = [*keys, *PATCH_COLS]
    hot_points = with_patches(hot_points)
    probe_window = Window.partitionBy(*point_keys)
    window_cols = {
        "_sure_count": F.expr("sum(if(_inside, _count, 0))").over(probe_window),
        "_sure_bits": F.expr("bit_or(if(_inside, _bit, 0))").over(probe_window),
        "_first": F.row_number().over(probe_window.orderBy(*PATCH_COLS)) == 1,
    }
    is_bit_missing = f"{trace_cells} AND _sure_bits & _bit = 0"
    needs_scan = F.expr(f"NOT _inside AND (_sure_count < _enough OR {is_bit_missing})")
    pairs = store(
        _with_nearby_patches(probes, hot_points, keys)
        .filter(f"{boxes.min_distance_to_box('_box')} <= _eps")
        .withColumn("_inside", F.expr(f"{boxes.max_distance_to_box('_box')} <= _eps"))
        .withColumns(window_cols)
        .select(
            *patch_keys,
            id_col,
            *window_cols,
            F.expr("struct(_x, _y) AS _probe"),
            needs_scan.alias("_open"),
        )
        .filter("_first OR _open")
    ).frame

    boundary_matches = (
        join_lookup(
            hot_points.drop(id_col),
            pairs.filter("_open"),
            patch_keys,
            select=[id_col, "_probe"],
        )
        .filter(f"{boxes.euclidean_norm('_probe._x - _x', '_probe._y - _y')} <= _eps")
        .select(*point_keys, F.expr("1L AS _count"), F.expr(f"{CELL_BIT} AS _bit"))
    )
    interior_counts = pairs.filter("_first").select(
        *point_keys, "_sure_count", "_sure_bits"
    )
    return _sum_neighbor_counts(boundary_matches.union(interior_counts), point_keys)


def count_rounded_hot_cell_neighbors(
    probes: DataFrame, hot_points: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Count neighbours exactly in one pass when rounding leaves few distinct positions per cell."""
    cell_keys = [*keys, *CELL_COLS]
    by_position = hot_points.groupBy(
        *cell_keys, F.expr("_x AS _site_x"), F.expr("_y AS _site_y")
    )
    pairs = explode_offsets(probes).join(
        by_position.agg(F.expr("count(1) AS _count")), cell_keys
    )
    pairs = pairs.filter(
        f"{boxes.euclidean_norm('_x - _site_x', '_y - _site_y')} <= _eps"
    )
    return _sum_neighbor_counts(
        pairs.withColumn("_bit", F.expr(CELL_BIT)), [*keys, id_col]
    )


def _with_nearby_patches(
    probes: DataFrame, hot_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    patches = hot_points.groupBy(*keys, *CELL_COLS, *PATCH_COLS).agg(
        F.expr("count(1) AS _count"), F.expr(f"{boxes.BOUNDING_BOX} AS _box")
    )
    return (
        explode_offsets(probes)
        .join(patches, [*keys, *CELL_COLS])
        .withColumn("_bit", F.expr(CELL_BIT))
    )


def _sum_neighbor_counts(matches: DataFrame, point_keys: list[str]) -> DataFrame:
    return matches.groupBy(point_keys).agg(
        F.expr("sum(_count) AS _in_crowds"), F.expr("bit_or(_bit) AS _crowd_bits")
    )
