"""Outlier detection using per-axis z-scores within each cluster.

Statistics are aggregated per cluster and joined back, so a large cluster is never shuffled to a
single task. The statistics include the outliers, and an axis with zero variance flags nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts import defaults
from outskirts.defaults import AXES, POINT_ID, SCALED_AXES
from outskirts.functions.aggregates import mean, stddev
from outskirts.functions.numeric import standardize
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup


@dataclass(frozen=True)
class ShapeCutoffs:
    """Z-score cutoffs by cluster shape.

    A cluster whose width-to-height ratio exceeds ``aspect_ratio`` uses the looser ``wide`` cutoff.
    The rule is one-sided: tall and zero-height clusters use ``other``.
    """

    aspect_ratio: float = defaults.WIDE_ASPECT_RATIO
    wide: float = defaults.WIDE_CUTOFF
    other: float = defaults.OTHER_CUTOFF


def with_zscores(
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = AXES,
    *,
    population: bool = False,
) -> DataFrame:
    """Add the signed ``z_<col>`` (null for zero variance) and ``max_abs_z`` (never null)."""
    statistics = points.groupBy(*keys).agg(*_build_stats_aggs(cols, population))
    scores = {f"z_{col}": _zscore(col) for col in cols}
    scores["max_abs_z"] = max_abs_zscore(list(scores.values()))
    joined = join_lookup(points, statistics, keys, size_col="n_points")
    return joined.withColumns(scores).select(*points.columns, *scores)


def flag_by_fixed_cutoff(
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = AXES,
    cutoff: float = defaults.FIXED_CUTOFF,
) -> DataFrame:
    """Add population z-scores and ``is_outlier``, true if ``max_abs_z`` exceeds ``cutoff``."""
    scored = with_zscores(points, keys, cols, population=True)
    return scored.withColumn("is_outlier", F.col("max_abs_z") > cutoff)


def find_outlier_features(
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    cutoff: float = defaults.FIXED_CUTOFF,
) -> DataFrame:
    """Return one row per point and feature whose absolute z-score exceeds ``cutoff``.

    Adds ``feature_no``, ``feature_value`` and ``z``.
    """
    features = [
        F.struct(
            F.lit(index).alias("feature_no"),
            F.col(col).alias("feature_value"),
            F.col(f"z_{col}").alias("z"),
        )
        for index, col in enumerate(cols)
    ]
    outliers = flag_by_fixed_cutoff(points, keys, cols, cutoff).filter("is_outlier")
    return outliers.select(*points.columns, F.inline(F.array(*features))).filter(
        F.abs("z") > cutoff
    )


def fit_shape_rules(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str] = SCALED_AXES,
    cutoffs: ShapeCutoffs = ShapeCutoffs(),
) -> DataFrame:
    """Fit one rule per cluster: its sample statistics, bounding box dimensions and cutoff."""
    width, height = (F.max(axis) - F.min(axis) for axis in axes)
    rules = points.groupBy(*keys).agg(
        *_build_stats_aggs(axes),
        width.alias("width"),
        height.alias("height"),
        F.try_divide(width, height).alias("aspect_ratio"),
    )
    return _with_cutoffs(rules, cutoffs)


def apply_shape_rules(
    points: DataFrame,
    rules: DataFrame | MaterializedTable,
    keys: Sequence[str],
    axes: Sequence[str] = SCALED_AXES,
    *,
    new_points: bool = False,
) -> DataFrame:
    """Flag outliers using fitted rules. Points in clusters without a rule are never flagged.

    Adds ``is_wide`` and ``cutoff`` from the rule, ``score`` as the larger absolute z-score, and
    the flags ``is_outlier_x``, ``is_outlier_y`` and ``is_outlier``.

    Args:
        new_points: Whether the rules were fitted on other data, whose key skew may differ.
    """
    z_x, z_y = (_zscore(axis) for axis in axes)
    score = max_abs_zscore([z_x, z_y])
    cutoff = F.col("cutoff")
    outputs = {
        "score": score,
        "is_outlier_x": (F.abs(z_x) > cutoff).eqNullSafe(True),
        "is_outlier_y": (F.abs(z_y) > cutoff).eqNullSafe(True),
        "is_outlier": (score > cutoff).eqNullSafe(True),
    }
    joined = join_lookup(
        points, rules, keys, "left", size_col=None if new_points else "n_points"
    )
    return joined.withColumns(outputs).select(
        *points.columns, "is_wide", "cutoff", *outputs
    )


def flag_by_shape(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str] = SCALED_AXES,
    cutoffs: ShapeCutoffs = ShapeCutoffs(),
    *,
    fitted: MaterializedTable | None = None,
) -> DataFrame:
    """Fit shape rules and apply them to the same points; see :func:`apply_shape_rules`.

    Args:
        fitted: Rules already fitted on the full clusters that the points belong to, if available.
            Their statistics are reused with the given ``cutoffs``.
    """
    if fitted is None:
        rules = fit_shape_rules(points, keys, axes, cutoffs)
    else:
        rules = replace(fitted, frame=_with_cutoffs(fitted.frame, cutoffs))
    return apply_shape_rules(points, rules, keys, axes)


def get_top_outliers(
    flagged: DataFrame, keys: Sequence[str], n: int, id_col: str = POINT_ID
) -> DataFrame:
    """Return each cluster's top ``n`` outliers by ``score``, with ``outlier_rank``.

    Spark applies the limit in each task before the shuffle, so large clusters do not cause skew.
    """
    by_score = Window.partitionBy(*keys).orderBy(F.desc("score"), id_col)
    ranked = flagged.filter("is_outlier").withColumn(
        "outlier_rank", F.row_number().over(by_score)
    )
    return ranked.filter(F.col("outlier_rank") <= n)


def count_by_cutoff(
    points: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[float],
    cols: Sequence[str] = AXES,
) -> DataFrame:
    """Return ``n_points`` and ``n_outliers`` for each cluster and candidate ``cutoff``."""
    aggs = [
        F.struct(
            F.lit(float(cutoff)).alias("cutoff"),
            F.count("*").alias("n_points"),
            F.count_if(F.col("max_abs_z") > cutoff).alias("n_outliers"),
        )
        for cutoff in cutoffs
    ]
    counts = (
        with_zscores(points, keys, cols)
        .groupBy(*keys)
        .agg(F.array(*aggs).alias("_counts"))
    )
    return counts.select(*keys, F.inline("_counts"))


def trim_outliers_iteratively(
    points: DataFrame,
    keys: Sequence[str],
    n_rounds: int,
    axes: Sequence[str] = SCALED_AXES,
    cutoffs: ShapeCutoffs = ShapeCutoffs(),
) -> DataFrame:
    """Trim outliers and refit ``n_rounds`` times. Adds ``removed_in_round`` (1-based, or null).

    The points are never rewritten. Each cluster's rules accumulate in a single row, and the
    remaining points are those that pass every rule so far.
    """
    flagged = points.withColumn("removed_in_round", F.lit(None).cast("int"))
    rule_history, removal_exprs = None, []
    for round_no in range(1, n_rounds + 1):
        rules = fit_shape_rules(
            flagged.filter("removed_in_round IS NULL"), keys, axes, cutoffs
        )
        prefix = f"_{round_no}_"
        rule_cols = [
            "cutoff",
            *(f"{stat}_{axis}" for stat in ("mean", "stddev") for axis in axes),
        ]
        rules = rules.select(
            *keys, "n_points", *(F.col(c).alias(prefix + c) for c in rule_cols)
        )
        if rule_history is not None:
            rules = rule_history.frame.join(rules.drop("n_points"), list(keys), "left")
        rule_history = store(rules)

        score = max_abs_zscore([_zscore(axis, prefix) for axis in axes])
        removal_exprs.append(F.when(score > F.col(f"{prefix}cutoff"), round_no))
        flagged = join_lookup(points, rule_history, keys, size_col="n_points").select(
            *points.columns, F.coalesce(*removal_exprs).alias("removed_in_round")
        )
    return flagged


def max_abs_zscore(scores: Sequence[Column]) -> Column:
    """Return the largest absolute z-score, treating nulls as 0."""
    return F.greatest(F.lit(0.0), *map(F.abs, scores))


def _build_stats_aggs(cols: Sequence[str], population: bool = False) -> list[Column]:
    return [
        F.count("*").alias("n_points"),
        *(mean(col).alias(f"mean_{col}") for col in cols),
        *(stddev(col, population=population).alias(f"stddev_{col}") for col in cols),
    ]


def _with_cutoffs(rules: DataFrame, cutoffs: ShapeCutoffs) -> DataFrame:
    is_wide = F.coalesce(F.col("aspect_ratio") > cutoffs.aspect_ratio, F.lit(False))
    cutoff = F.when(is_wide, float(cutoffs.wide)).otherwise(float(cutoffs.other))
    return rules.withColumns({"is_wide": is_wide, "cutoff": cutoff})


def _zscore(col: str, prefix: str = "") -> Column:
    return standardize(
        F.col(col), F.col(f"{prefix}mean_{col}"), F.col(f"{prefix}stddev_{col}")
    )
