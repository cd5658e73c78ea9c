"""Exact per-key nearest-neighbour distances, with no limit on group size or search radius.

Each key's targets are partitioned into tiles of bounded size. A local search in the probe's own
tile gives an upper bound. Only probes whose bound crosses the tile boundary need a second search,
which covers the tiles within that bound.

Input rows have coordinates ``_x``, ``_y``. The result is ``_distance``, which is null if there are
too few targets.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions import boxes
from outskirts.kernels.arrays import ragged_rows, row_indices_by_key, columns_to_matrix
from outskirts.kernels.neighbors import nearest_distances
from outskirts.plans import limits
from outskirts.plans.bundles import map_bundles
from outskirts.plans.scratch import MaterializedTable, store, store_partitioned
from outskirts.plans.skew import KeySalter, join_lookup
from outskirts.plans.tiling import Tiling

POSITION_COLS = ("_x", "_y")
# After the local search, each position is written to the first partition whose predicate matches,
# so later steps benefit from partition pruning.
PARTITION_PREDICATES = {
    "open": "_tile > 0 AND _reach != _least",
    "shared": "_weight > 1 OR _reach = 0",
    "inner": "_tile > 0",
    "uncut": "true",
}


def search_among(points: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Find the radius enclosing k points, for distinct positions with ``_weight`` points each."""
    tiling = Tiling.fit(points, keys)
    cases = " ".join(
        f"WHEN {condition} THEN '{part}'"
        for part, condition in PARTITION_PREDICATES.items()
    )
    bounds = with_knn_bounds(points, tiling, k).selectExpr(
        "*", f"CASE {cases} END AS _part"
    )
    bounds = store_partitioned(
        bounds.drop("_least"), "_part", len(PARTITION_PREDICATES)
    )
    if tiling.levels:
        probes = bounds.filter("_part = 'open'")
        targets = bounds.filter("_part != 'uncut'")
        # _least is 0 on a tile's bounding box edge, so a position there is 'open' or has _reach 0.
        boundary_points = bounds.filter("_part IN ('open', 'shared') AND _tile > 0")
        refined = _search_across_tiles(probes, targets, boundary_points, tiling, k)
        resolved = bounds.filter("_part != 'open'").drop("_tile")
        bounds = store(refined).frame.unionByName(resolved)
    return _with_distance(bounds.drop("_part"), math.inf)


def with_knn_bounds(points: DataFrame, tiling: Tiling, k: int) -> DataFrame:
    """Add lower and upper bounds, ``_least`` and ``_reach``, on the :func:`search_among` radius.

    Only each position's own ``_tile`` is searched. For keys with a single tile, ``_reach`` is exact.
    """
    tile_keys = tiling.tile_keys

    def add_bounds(bundle: pa.Table) -> pa.Table:
        positions = columns_to_matrix(bundle, POSITION_COLS)
        weights = bundle["_weight"].to_numpy()
        upper_bound, edge_dist = np.empty((2, len(positions)))
        for idx in row_indices_by_key(bundle, tile_keys):
            tile = positions[idx]
            upper_bound[idx] = nearest_distances(tile, tile, weights[idx], k)[:, -1]
            edge_dist[idx] = np.minimum(
                tile - tile.min(axis=0), tile.max(axis=0) - tile
            ).min(axis=1)
        lower_bound = np.minimum(upper_bound, edge_dist)
        return bundle.append_column("_reach", [upper_bound]).append_column(
            "_least", [lower_bound]
        )

    points = tiling.with_home_tile(points)
    return map_bundles(
        points, tile_keys, add_bounds, points.columns, "_reach double, _least double"
    )


def search_nearest(
    probes: MaterializedTable,
    targets: DataFrame,
    keys: Sequence[str],
    radius: float = math.inf,
) -> DataFrame:
    """Find the distance to the nearest target within ``radius``. Probe rows must be distinct."""
    tiling = Tiling.fit(targets, keys)
    positions = (
        targets.select(*keys, *POSITION_COLS).distinct().withColumn("_weight", F.lit(1))
    )
    positions = tiling.with_home_tile(positions)
    if tiling.levels:
        positions = store(positions).frame
    exclusive_limit = math.nextafter(radius, math.inf)
    tiled_probes = tiling.with_home_tile(probes.frame).withColumn(
        "_reach", F.lit(exclusive_limit)
    )
    matches = _search_tiles(tiled_probes, probes.n_rows, positions, keys, 1)
    bounds = matches.withColumn("_reach", F.least("_reach", F.get("_found", 0))).drop(
        "_found"
    )
    if tiling.levels:
        bounds = _search_across_tiles(
            store(bounds).frame, positions, positions, tiling, 1
        )
    return _with_distance(bounds, exclusive_limit)


def _search_across_tiles(
    probes: DataFrame,
    targets: DataFrame,
    boundary_points: DataFrame,
    tiling: Tiling,
    k: int,
) -> DataFrame:
    """Refine the upper bound ``_reach`` to the exact k-th nearest-neighbour distance.

    Args:
        boundary_points: A subset of ``targets`` that spans each tile's bounding box.
    """
    probes = probes.drop("_tile")
    tile_keys = tiling.tile_keys
    tile_boxes = boundary_points.groupBy(tile_keys).agg(
        F.expr(f"{boxes.BOUNDING_BOX} AS _box")
    )
    replicated_probes = tiling.with_tiles_in_reach(probes).filter("_crosses")
    queries = store(
        join_lookup(replicated_probes, tile_boxes, tile_keys)
        .filter(f"{boxes.min_distance_to_box('_box')} <= _reach")
        .select(*tile_keys, *POSITION_COLS, "_reach")
        .distinct()
    )
    tiles = store(
        queries.frame.groupBy(tile_keys).count(), most=F.expr("zeroifnull(max(count))")
    )
    candidates = join_lookup(targets, tiles, tile_keys, "left_semi")
    kth_distances = (
        _search_tiles(queries.frame, tiles.metrics["most"], candidates, tiling.keys, k)
        .groupBy(*tiling.keys, *POSITION_COLS)
        .agg(
            F.expr(
                f"get(sort_array(flatten(collect_list(_found))), {k - 1}) AS _closer"
            )
        )
    )
    return (
        join_lookup(probes, kth_distances, [*tiling.keys, *POSITION_COLS], "left")
        .withColumn("_reach", F.least("_reach", "_closer"))
        .drop("_closer")
    )


def _search_tiles(
    probes: DataFrame,
    max_tile_probes: int,
    targets: DataFrame,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Add ``_found``: up to k smallest distances in the probe's ``_tile``, within its ``_reach``.

    Args:
        max_tile_probes: An upper bound on the number of probes per tile.
    """
    tile_keys = [*keys, "_tile"]
    shard_keys = [*keys, "_tile", "_shard"]

    def search_bundle(bundle: pa.Table) -> pa.Table:
        positions = columns_to_matrix(bundle, POSITION_COLS)
        weights = bundle["_weight"].to_numpy()
        is_probe = weights == 0
        distances = np.empty((is_probe.sum(), k))
        output_idx = np.cumsum(is_probe) - 1
        for idx in row_indices_by_key(bundle, shard_keys):
            probe_idx = idx[is_probe[idx]]
            target_idx = idx[~is_probe[idx]]
            distances[output_idx[probe_idx]] = nearest_distances(
                positions[probe_idx], positions[target_idx], weights[target_idx], k
            )
        probe_rows = bundle.filter(is_probe)
        in_range = np.isfinite(distances) & (
            distances <= columns_to_matrix(probe_rows, ["_reach"])
        )
        return probe_rows.append_column("_found", ragged_rows(distances, in_range))

    salter = KeySalter(probes, tile_keys, limits.tile_rows(probes), max_tile_probes)
    salted_probes = salter.deal(probes, by=probes.columns).withColumn(
        "_weight", F.lit(0)
    )
    replicated_targets = salter.copy(
        targets.select(*tile_keys, *POSITION_COLS, "_weight")
    )
    combined = salted_probes.unionByName(replicated_targets, allowMissingColumns=True)
    return map_bundles(
        combined, shard_keys, search_bundle, probes.columns, "_found array<double>"
    )


def _with_distance(probes: DataFrame, exclusive_limit: float) -> DataFrame:
    distance = F.when(F.col("_reach") < exclusive_limit, F.col("_reach"))
    return probes.withColumn("_distance", distance).drop("_tile", "_reach")
