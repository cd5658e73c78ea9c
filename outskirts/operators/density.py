"""Assign exact DBSCAN roles within each cluster: core, border or noise.

Neighbours lie within ``eps``, inclusive, and a point is its own neighbour. A core point has at
least ``min_samples`` neighbours, and a noise point has no core point among its neighbours.
See ``plans.neighborhoods`` for how neighbours are counted without an all-pairs comparison, and
for the ``among``, ``sizes`` and ``read_once`` options.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import EPS, MIN_SAMPLES, POINT_ID, SCALED_AXES
from outskirts.plans.neighborhoods import with_neighborhoods
from outskirts.plans.scratch import MaterializedTable
from outskirts.plans.skew import join_lookup

ROLES = ("core", "border", "noise")


def with_roles(
    points: DataFrame,
    keys: Sequence[str],
    eps: float | Column = EPS,
    min_samples: int | Column = MIN_SAMPLES,
    axes: Sequence[str] = SCALED_AXES,
    id_col: str = POINT_ID,
) -> DataFrame:
    """Add ``point_role``. ``eps`` and ``min_samples`` may be columns if constant per cluster."""
    neighborhoods = with_neighborhoods(points, keys, eps, [min_samples], axes, id_col)
    return neighborhoods.select(
        *points.columns, _point_role(F.lit(0)).alias("point_role")
    )


def flag_noise(
    points: DataFrame,
    keys: Sequence[str],
    eps: float | Column = EPS,
    min_samples: int | Column = MIN_SAMPLES,
    axes: Sequence[str] = SCALED_AXES,
    id_col: str = POINT_ID,
    slack: float = 0,
    *,
    sizes: MaterializedTable | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Add ``is_noise``.

    A positive ``slack`` snaps coordinates to a fine grid, saving a pass over very large clusters.
    The flags then lie between the exact results for ``eps * (1 - slack)`` and ``eps * (1 + slack)``.
    """
    options = {"slack": slack, "sizes": sizes, "read_once": read_once}
    neighborhoods = with_neighborhoods(
        points, keys, eps, [min_samples], axes, id_col, **options
    )
    return neighborhoods.select(
        *points.columns, F.expr("_reached_under = 0 AS is_noise")
    )


def with_roles_by_setting(
    points: DataFrame,
    keys: Sequence[str],
    eps_values: Sequence[float],
    min_samples_values: Sequence[int],
    axes: Sequence[str] = SCALED_AXES,
    id_col: str = POINT_ID,
    *,
    among: DataFrame | None = None,
    sizes: MaterializedTable | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Return one row per point, ``eps`` and ``min_samples`` with the resulting ``point_role``.

    Neighbours are counted once per ``eps``, and the counts are reused for every ``min_samples``.
    """
    exploded_eps = F.explode(F.lit([float(radius) for radius in eps_values]))
    points_by_eps = points.withColumn("eps", exploded_eps)
    if among is not None:
        among = among.select(id_col, *axes, *keys).withColumn("eps", exploded_eps)
    options = {"among": among, "sizes": sizes, "read_once": read_once}
    thresholds = sorted(min_samples_values)
    return (
        with_neighborhoods(
            points_by_eps,
            [*keys, "eps"],
            F.col("eps"),
            thresholds,
            axes,
            id_col,
            **options,
        )
        .select("*", F.posexplode(F.lit(thresholds)).alias("_level", "min_samples"))
        .select(
            *points_by_eps.columns,
            "min_samples",
            _point_role(F.col("_level")).alias("point_role"),
        )
    )


def with_cluster_settings(
    points: DataFrame, settings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add per-cluster ``eps`` and ``min_samples``, using defaults for missing or invalid values."""
    valid_settings = settings.select(
        *keys,
        F.when((F.col("eps") > 0) & (F.col("eps") < math.inf), F.col("eps")).alias(
            "eps"
        ),
        F.when(F.col("min_samples") >= 1, F.col("min_samples")).alias("min_samples"),
    )
    joined = join_lookup(points, valid_settings, keys, "left")
    return joined.fillna({"eps": EPS, "min_samples": MIN_SAMPLES})


def _point_role(level: Column) -> Column:
    return (
        F.when(F.col("_core_under") > level, "core")
        .when(F.col("_reached_under") > level, "border")
        .otherwise("noise")
    )
