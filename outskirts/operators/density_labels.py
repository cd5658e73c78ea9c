"""Assign exact DBSCAN labels: the density-connected components of each cluster.

All core points in a grid cell are neighbours, so components are computed over cells rather than
points. Two cells share an edge if a core point in one is within ``eps`` of one in the other.
Edges involving a sparse cell are already known from neighbour counting. Between two dense cells,
the extreme points almost always confirm an edge, and a nearest-neighbour search resolves the rest.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import EPS, MIN_SAMPLES, POINT_ID, SCALED_AXES
from outskirts.functions import boxes
from outskirts.kernels.arrays import columns_to_matrix
from outskirts.kernels.components import connected_component_roots
from outskirts.plans.bundles import map_bundles
from outskirts.plans.grid import CELL_COLS, CELL_BIT, NEIGHBOR_OFFSETS, explode_offsets
from outskirts.plans.nearest_search import search_nearest
from outskirts.plans.neighborhoods import with_neighborhoods
from outskirts.plans.ordering import with_prefix_sums
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup

# Components are first merged within square regions of REGION_CELLS cells per side. Edges that cross
# regions are resolved in later iterations, each scaling the side length by REGION_GROWTH.
REGION_CELLS = 256
REGION_GROWTH = 8

# Diagonal directions used to find each cell's extreme core points.
CORNER_DIRECTIONS = ("_x + _y", "_x - _y", "-_x + _y", "-_x - _y")


def with_density_labels(
    points: DataFrame,
    keys: Sequence[str],
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    axes: Sequence[str] = SCALED_AXES,
    id_col: str = POINT_ID,
) -> DataFrame:
    """Add ``is_core`` and ``density_label``. ``id_col`` must be an integer, unique in the table.

    Within a cluster, components are numbered from 0 by their lowest core point id. A border point
    takes the lowest label among its core neighbours, and noise is labelled -1.
    """
    cell_keys = [*keys, *CELL_COLS]
    neighborhoods = with_neighborhoods(
        points, keys, eps, [min_samples], axes, id_col, trace_cells=True
    )
    neighborhoods = neighborhoods.withColumn("is_core", F.col("_core_under") > 0)
    core_points = neighborhoods.filter("is_core")
    non_core_points = neighborhoods.filter("NOT is_core")
    labels = store(_label_cells(core_points, keys, eps, id_col))

    neighbor_cells = explode_offsets(
        non_core_points.filter("_touched != 0").select(*cell_keys, id_col, "_touched")
    )
    neighbor_cells = join_lookup(
        neighbor_cells.filter(f"_touched & {CELL_BIT} != 0"), labels, cell_keys
    )
    border_labels = neighbor_cells.groupBy(id_col).agg(F.expr("min(_label) AS _label"))
    columns = [
        *points.columns,
        "is_core",
        F.expr("int(coalesce(_label, -1)) AS density_label"),
    ]
    labelled_cores = join_lookup(
        core_points, labels, cell_keys, size_col="_size"
    ).select(columns)
    return labelled_cores.union(
        non_core_points.join(border_labels, id_col, "left").select(columns)
    )


def _label_cells(
    core_points: DataFrame, keys: Sequence[str], eps: float, id_col: str
) -> DataFrame:
    """Assign a component ``_label`` to each cell that contains core points."""
    corners = ", ".join(
        f"struct(max_by(_x, {direction}) AS x, max_by(_y, {direction}) AS y)"
        for direction in CORNER_DIRECTIONS
    )
    cells = core_points.groupBy(*keys, *CELL_COLS, "_dense").agg(
        F.min(id_col).cast("bigint").alias("_node"),
        F.expr("count(1) AS _size"),
        F.expr("bit_or(_touched) AS _touched"),
        F.expr(f"{boxes.BOUNDING_BOX} AS _box"),
        F.expr(f"array({corners}) AS _corners"),
    )
    cells = store(
        cells, extent=F.expr("zeroifnull(max(greatest(abs(_cell_x), abs(_cell_y))))")
    )
    pairs = _find_candidate_cell_pairs(cells.frame, keys, eps)
    roots = _find_connected_components(cells, pairs, keys)
    if roots.metrics["in_doubt"]:
        confirmed = _verify_cell_pairs(
            store(_filter_cross_component_pairs(pairs, roots.frame)).frame,
            core_points,
            keys,
            eps,
        )
        edges = pairs.filter("_linked").union(confirmed.select(pairs.columns))
        roots = _find_connected_components(cells, store(edges).frame, keys)

    # The root cell sorts last in its component, so the exclusive prefix sum counts prior components.
    root_flags = roots.frame.selectExpr("*", "bigint(_node = _root) AS _pieces")
    max_cells = (2 * cells.metrics["extent"] + 1) ** 2
    numbered = with_prefix_sums(
        root_flags,
        keys,
        ["_root", "_pieces", "_node"],
        ["_pieces"],
        max_key_rows=max_cells,
    )
    return numbered.select(
        *keys, *CELL_COLS, "_size", F.col("_pieces_before").alias("_label")
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, keys: Sequence[str], eps: float
) -> DataFrame:
    """Return candidate cell pairs (``_a``, ``_b``), with ``_linked`` marking confirmed edges."""
    cell_struct = F.struct(*cells.drop(*keys).columns, F.expr(CELL_BIT).alias("_bit"))
    forward_offsets = [offset for offset in NEIGHBOR_OFFSETS if offset > (0, 0)]
    left = explode_offsets(
        cells.select(*keys, *CELL_COLS, cell_struct.alias("_a")), steps=forward_offsets
    )
    right = cells.select(*keys, *CELL_COLS, cell_struct.alias("_b"))

    has_known_edge = "_a._touched & _b._bit != 0 OR _b._touched & _a._bit != 0"
    is_candidate = f"_a._dense AND _b._dense AND {boxes.min_distance_between_boxes('_a._box', '_b._box')} <= {eps}D"
    within_eps = f"{boxes.euclidean_norm('p.x - q.x', 'p.y - q.y')} <= {eps}D"
    has_corner_edge = (
        f"exists(_a._corners, p -> exists(_b._corners, q -> {within_eps}))"
    )
    endpoints = (
        F.col(endpoint).dropFields("_corners").alias(endpoint)
        for endpoint in ("_a", "_b")
    )
    return (
        left.join(right, [*keys, *CELL_COLS])
        .filter(f"{has_known_edge} OR {is_candidate}")
        .select(
            *keys,
            F.expr(f"{has_known_edge} OR {has_corner_edge} AS _linked"),
            *endpoints,
        )
    )


def _find_connected_components(
    cells: MaterializedTable, pairs: DataFrame, keys: Sequence[str]
) -> MaterializedTable:
    """Assign each cell a ``_root``, the lowest ``_node`` in its connected component.

    The ``in_doubt`` metric reports whether any unconfirmed pair spans two components.
    """

    def merge_components(bundle: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            columns_to_matrix(bundle, ["_root_a", "_root_b"]), return_inverse=True
        )
        root_indices = connected_component_roots(
            len(nodes), endpoints[bundle["_linked"].to_numpy()]
        )
        has_unresolved = np.full(
            len(nodes),
            (root_indices[endpoints[:, 0]] != root_indices[endpoints[:, 1]]).any(),
        )
        return pa.table(
            {"_root": nodes, "_lower": nodes[root_indices], "_in_doubt": has_unresolved}
        )

    roots = cells.frame.select(
        *keys, *CELL_COLS, "_size", "_node", F.col("_node").alias("_root")
    )
    pending_pairs = pairs.selectExpr("*", "_a._node AS _root_a", "_b._node AS _root_b")
    region_size, output_schema = (
        REGION_CELLS,
        "_root bigint, _lower bigint, _in_doubt boolean",
    )
    while True:
        regions = [
            f"array(_{endpoint}._cell_x DIV {region_size}, _{endpoint}._cell_y DIV {region_size}) AS _region_{endpoint}"
            for endpoint in "ab"
        ]
        local_pairs = pending_pairs.selectExpr("*", *regions).filter(
            "_region_a = _region_b"
        )
        local_pairs = local_pairs.select(
            *keys, "_region_a", "_root_a", "_root_b", "_linked"
        )
        root_updates = map_bundles(
            local_pairs, [*keys, "_region_a"], merge_components, [], output_schema
        )
        roots = roots.join(root_updates, "_root", "left").withColumn(
            "_root", F.nvl("_lower", "_root")
        )
        materialized = store(roots.drop("_lower"), in_doubt=F.bool_or("_in_doubt"))
        if region_size > cells.metrics["extent"]:
            return materialized
        roots = materialized.frame.drop("_in_doubt")
        pending_pairs, region_size = (
            _filter_cross_component_pairs(pairs, roots),
            region_size * REGION_GROWTH,
        )


def _filter_cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the pairs whose cells have different roots, adding ``_root_a`` and ``_root_b``."""
    for endpoint in "ab":
        endpoint_roots = roots.selectExpr("_node", f"_root AS _root_{endpoint}")
        pairs = (
            pairs.selectExpr("*", f"_{endpoint}._node")
            .join(endpoint_roots, "_node")
            .drop("_node")
        )
    return pairs.filter("_root_a != _root_b")


def _verify_cell_pairs(
    pairs: DataFrame, core_points: DataFrame, keys: Sequence[str], eps: float
) -> DataFrame:
    """Return the cell pairs that a nearest-neighbour search confirms as edges."""
    pair_keys = ["_node_a", "_node_b"]
    pairs = pairs.selectExpr("*", "_a._node AS _node_a", "_b._node AS _node_b")

    def get_candidate_points(source: str, target: str) -> MaterializedTable:
        pair_cells = pairs.select(
            *keys,
            *pair_keys,
            f"{source}._cell_x",
            f"{source}._cell_y",
            f"{target}._box",
        )
        cell_points = join_lookup(core_points, pair_cells, [*keys, *CELL_COLS])
        candidates = cell_points.filter(f"{boxes.min_distance_to_box('_box')} <= _eps")
        return store(candidates.select(*pair_keys, "_x", "_y").distinct())

    nearest = search_nearest(
        get_candidate_points("_a", "_b"),
        get_candidate_points("_b", "_a").frame,
        pair_keys,
        eps,
    )
    edges = nearest.filter("_distance IS NOT NULL").select(pair_keys).distinct()
    return pairs.join(edges, pair_keys).withColumn("_linked", F.lit(True))
