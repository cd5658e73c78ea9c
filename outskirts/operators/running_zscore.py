"""Running z-scores against all earlier points in a cluster, with state carried across periods.

History is stored as sums, so it can be computed with a distributed prefix sum instead of a
sequential scan of each cluster. The sums use halved offsets from the cluster's first position,
which preserves precision and keeps them exactly 0 on an axis that has been constant so far. They
are stored at three scales, so the square of any finite value is representable in at least one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import AXES
from outskirts.functions.aggregates import HUGE, LARGE_UNIT, SMALL_UNIT, TINY
from outskirts.operators.zscore import max_abs_zscore
from outskirts.plans.ordering import with_prefix_sums
from outskirts.plans.scratch import store
from outskirts.plans.skew import join_lookup

SCALE_FACTORS = {"plain": 1.0, "large": LARGE_UNIT, "small": SMALL_UNIT}
# Maps each running sum to the SQL expression for a single point's contribution.
MOMENT_TERMS = {"n_points": "1L"} | {
    f"{stat}_{axis}_{scale}": " * ".join([f"(_d{axis} / {factor}D)"] * power)
    for axis in AXES
    for scale, factor in SCALE_FACTORS.items()
    for stat, power in (("sum", 1), ("squares", 2))
}
HISTORY_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'n_points' else 'double'}"
    for name in ("origin_x", "origin_y", *MOMENT_TERMS)
)


def score_against_history(
    points: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the points with ``n_history`` and population ``max_abs_z``, and the updated history.

    Each point is scored against the strictly earlier points in its cluster. All ``points`` must
    be later than those already aggregated in ``history``.
    """
    keys, time_keys = list(keys), [*keys, time_col]
    clusters = store(
        _clusters_with_origins(points, history, keys, time_col), most=F.max("_size")
    )
    origin_cols = [f"origin_{axis}" for axis in AXES]
    offsets = join_lookup(
        points, clusters, keys, select=origin_cols, size_col="_size"
    ).select(
        *points.columns,
        *(F.expr(f"{axis} / 2 - origin_{axis} / 2 AS _d{axis}") for axis in AXES),
    )

    terms = offsets.select(
        *time_keys,
        *(F.expr(f"{term} AS {name}") for name, term in MOMENT_TERMS.items()),
    )
    prior_sums = clusters.frame.filter("n_points > 0").select(
        *keys, F.lit(None), *MOMENT_TERMS
    )
    sum_aggs = [F.expr(f"sum({name}) AS {name}") for name in MOMENT_TERMS]
    running_stats = with_prefix_sums(
        terms.union(prior_sums).groupBy(time_keys).agg(*sum_aggs),
        keys,
        [time_col],
        list(MOMENT_TERMS),
        max_key_rows=(clusters.metrics["most"] or 0) + 1,
    )
    moments = (column for axis in AXES for column in _prior_moments(axis))
    n_history = F.col("n_points_before").alias("n_history")
    running_stats = running_stats.select(*time_keys, "n_points", n_history, *moments)

    scores = [
        F.expr(f"try_divide(_d{axis} - _mean_{axis}, _stddev_{axis})") for axis in AXES
    ]
    scored = join_lookup(offsets, running_stats, time_keys, size_col="n_points").select(
        *points.columns, "n_history", max_abs_zscore(scores).alias("max_abs_z")
    )
    updates = terms.union(prior_sums).groupBy(keys).agg(*sum_aggs)
    updates = updates.join(clusters.frame.select(*keys, *origin_cols), keys)
    return scored, history.join(clusters.frame, keys, "left_anti").unionByName(updates)


def _clusters_with_origins(
    points: DataFrame, history: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    first_coords = (F.min_by(axis, time_col).alias(f"_first_{axis}") for axis in AXES)
    batch_stats = points.groupBy(keys).agg(F.count("*").alias("_size"), *first_coords)
    origins = {
        f"origin_{axis}": F.coalesce(f"origin_{axis}", f"_first_{axis}")
        for axis in AXES
    }
    return batch_stats.join(history, keys, "left").withColumns(origins)


def _prior_moments(axis: str) -> list[Column]:
    """Return the mean and stddev of earlier offsets, scaled to avoid overflow and underflow."""
    sum_sq = f"squares_{axis}_plain_before"
    conditions = {
        "large": f"{sum_sq} > {HUGE**2}",
        "small": f"{sum_sq} < {TINY**2}",
        "plain": "true",
    }
    mean_cases, stddev_cases = [], []
    for scale, condition in conditions.items():
        mean = f"try_divide(sum_{axis}_{scale}_before, n_points_before)"
        variance = f"try_divide(squares_{axis}_{scale}_before, n_points_before) - {mean} * {mean}"
        mean_cases.append(f"WHEN {condition} THEN {mean} * {SCALE_FACTORS[scale]}D")
        stddev_cases.append(
            f"WHEN {condition} THEN sqrt(greatest({variance}, 0)) * {SCALE_FACTORS[scale]}D"
        )
    return [
        F.expr(f"CASE {' '.join(mean_cases)} END AS _mean_{axis}"),
        F.expr(f"CASE {' '.join(stddev_cases)} END AS _stddev_{axis}"),
    ]
