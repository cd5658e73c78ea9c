"""k-nearest-neighbor distances within each cluster, used to choose the density radius ``eps``."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import POINT_ID, SCALED_AXES
from outskirts.functions.numeric import length
from outskirts.plans.nearest_search import with_knn_bounds, search_among
from outskirts.plans.ordering import with_row_number
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup
from outskirts.plans.tiling import Tiling


def compute_knn_distances(
    points: DataFrame,
    keys: Sequence[str],
    rank: int = 1,
    axes: Sequence[str] = SCALED_AXES,
    id_col: str = POINT_ID,
) -> DataFrame:
    """Return each point's id, keys and exact ``distance`` to its ``rank``-th nearest neighbor.

    Points at the same position are neighbors at distance 0. The distance is null if there are too
    few neighbors. Rank 0 is the point itself.
    """
    if rank < 0:
        raise ValueError(f"rank must be at least 0, not {rank}.")
    x, y = (F.col(axis).cast("double") for axis in axes)
    points = points.select(id_col, *keys, x.alias("_x"), y.alias("_y"))
    positions = search_among(
        _aggregate_by_position(points, keys, id_col), keys, rank + 1
    )

    # Most positions have a single point and already carry its id. Only duplicates need a join.
    duplicates = positions.filter("_weight > 1").drop(id_col)
    duplicate_points = store(
        join_lookup(points, duplicates, [*keys, "_x", "_y"], size_col="_weight")
    ).frame
    distances = positions.filter("_weight = 1").unionByName(duplicate_points)
    return distances.select(id_col, *keys, F.col("_distance").alias("distance"))


def build_distance_curve(
    distances: DataFrame,
    keys: Sequence[str],
    id_col: str = POINT_ID,
    sizes: MaterializedTable | None = None,
) -> DataFrame:
    """Build each cluster's k-distance curve by ranking the output of :func:`compute_knn_distances`.

    ``curve_position`` is zero-based. See ``plans.ordering`` for ``sizes``.
    """
    curve = with_row_number(
        distances, keys, ["distance", id_col], "curve_position", sizes=sizes
    )
    return curve.select(*keys, "curve_position", "distance")


def find_curve_knees(
    distances: DataFrame, keys: Sequence[str], id_col: str = POINT_ID
) -> DataFrame:
    """Find each cluster's ``eps``: the distance at which its curve is farthest below its chord."""
    distances = distances.filter("distance IS NOT NULL")
    stats = distances.groupBy(*keys).agg(
        F.expr("count(1) AS n_points"),
        F.expr("min(distance) AS _lowest"),
        F.expr("max(distance) AS max_distance"),
    )
    stats = store(stats, largest=F.expr("zeroifnull(max(n_points))"))
    curve = build_distance_curve(distances, keys, id_col, sizes=stats)
    chord = "_lowest + (max_distance - _lowest) * curve_position / greatest(n_points - 1, 1)"
    # Without hot keys the curve is already sorted by key, so grouping by keys alone avoids a sort.
    by_cluster = join_lookup(curve, stats, keys, size_col="n_points").groupBy(*keys)
    return by_cluster.agg(
        F.expr("count(1) AS n_points"),
        F.expr(f"min(struct(distance - ({chord}), distance)).distance AS eps"),
        F.expr("max(distance) AS max_distance"),
    )


def estimate_curve(
    points: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.02,
    axes: Sequence[str] = SCALED_AXES,
) -> DataFrame:
    """Estimate percentiles of each cluster's nearest-neighbor distances.

    The relative rank error is at most ``rank_error``. A single tile-local search gives lower and
    upper bounds on every distance, and sketches of both bound the quantiles, so no points are
    materialized. Only clusters whose bounds are too loose fall back to an exact search.
    """
    x, y = (F.col(axis).cast("double") for axis in axes)
    positions = points.groupBy(*keys, x.alias("_x"), y.alias("_y")).agg(
        F.expr("count(1) AS _weight")
    )
    bounds = with_knn_bounds(positions, Tiling.fit(positions, keys), 2)
    curves = store(
        _sketch_distance_quantiles(bounds, keys, percentiles, rank_error),
        n_unsure=F.count_if("_unsure"),
    )
    resolved = curves.frame.filter("NOT _unsure")
    if curves.metrics["n_unsure"]:
        unresolved = curves.frame.filter("_unsure")
        exact = search_among(
            join_lookup(positions, unresolved, keys, "left_semi"), keys, 2
        )
        exact = exact.selectExpr(
            "*", "_distance AS _reach", "_distance AS _least", "0 AS _tile"
        )
        resolved = resolved.union(
            _sketch_distance_quantiles(exact, keys, percentiles, rank_error)
        )
    exploded = F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "distance"))
    return resolved.select(*keys, "n_points", exploded).select(
        *keys, "pct", "n_points", "distance"
    )


def find_closest_pair(
    centers: DataFrame, id_col: str, axes: Sequence[str]
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``distance`` for the closest pair in a large set of centers.

    Ties go to the lowest ids. ``id_a`` is the lowest id among the centers with the minimum
    nearest-neighbor distance, so no cross join is needed.
    """
    x, y = (F.col(axis).cast("double") for axis in axes)
    positions = centers.select(
        id_col, x.alias("_x"), y.alias("_y"), F.lit(0).alias("_all")
    )
    positions = store(positions).frame
    distances = search_among(
        _aggregate_by_position(positions, ["_all"], id_col), ["_all"], 2
    )
    center_a = distances.orderBy("_distance", id_col).first() or dict.fromkeys(
        distances.columns
    )
    pairs = positions.select(
        F.lit(center_a[id_col]).cast(positions.schema[id_col].dataType).alias("id_a"),
        F.col(id_col).alias("id_b"),
        length(F.col("_x") - center_a["_x"], F.col("_y") - center_a["_y"]).alias(
            "distance"
        ),
    )
    return pairs.filter("id_a != id_b").orderBy("distance", "id_b").limit(1)


def _sketch_distance_quantiles(
    bounds: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate ``distance`` percentiles per cluster, setting ``_unsure`` if bounds are too loose.

    Points that share a position have distance 0 and are only counted. The remaining bounds are
    sketched at evenly spaced ranks, densely enough to keep the error within ``rank_error / 5``.
    """
    n_quantiles = math.ceil(10 / rank_error)
    probabilities = (
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = bounds.groupBy(*keys).agg(
        F.expr("sum(_weight) AS n_points"),
        F.expr("count_if(_weight = 1) AS _n_lone"),
        F.expr("min(_tile) < max(_tile) AS _is_cut"),
        *(
            F.expr(
                f"percentile_approx(if(_weight = 1, {b}, NULL), {probabilities}, {2 * n_quantiles}) AS {b}"
            )
            for b in ("_least", "_reach")
        ),
    )

    def build_quantile_expr(bound_col: str, quantile: float) -> str:
        rank = f"round({min(max(quantile, 0), 1)}D * (n_points - 1)) - (n_points - _n_lone)"
        return f"if({rank} < 0, 0D, {bound_col}[int(({rank} + 0.5D) / _n_lone * {n_quantiles})])"

    distance_exprs, unresolved_conditions = [], []
    for percentile in percentiles:
        estimate = build_quantile_expr("_reach", percentile / 100)
        min_allowed = build_quantile_expr("_reach", percentile / 100 - 0.8 * rank_error)
        max_allowed = build_quantile_expr("_least", percentile / 100 + 0.8 * rank_error)
        distance_exprs.append(
            f"if(_is_cut, least({estimate}, {max_allowed}), {estimate})"
        )
        unresolved_conditions.append(f"{min_allowed} > {max_allowed}")
    return sketches.filter("n_points > 1").select(
        *keys,
        "n_points",
        F.expr(f"array({', '.join(distance_exprs)}) AS distance"),
        F.expr(f"_is_cut AND ({' OR '.join(unresolved_conditions)}) AS _unsure"),
    )


def _aggregate_by_position(
    points: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate positions within each key, keeping the point count and the lowest id."""
    positions = points.groupBy(*keys, "_x", "_y")
    return positions.agg(F.count("*").alias("_weight"), F.min(id_col).alias(id_col))
