"""Summarize, number and filter clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import AXES
from outskirts.functions.aggregates import mean, stddev
from outskirts.functions.numeric import standardize
from outskirts.operators.scaling import Bounds
from outskirts.plans.ordering import with_row_number
from outskirts.plans.scratch import MaterializedTable, ensure_materialized
from outskirts.plans.skew import join_lookup


def summary_aggregates(cols: Sequence[str]) -> list[Column]:
    """Build aggregates ``n_points``, ``mean_``, ``stddev_``, ``pop_stddev_``, ``min_``, ``max_``.

    All but ``n_points`` are suffixed with the column name. The optimizer prunes unused aggregates.
    """
    aggregates = [F.count("*").alias("n_points")]
    for col in cols:
        aggregates += [
            mean(col).alias(f"mean_{col}"),
            stddev(col).alias(f"stddev_{col}"),
            stddev(col, population=True).alias(f"pop_stddev_{col}"),
            F.min(col).alias(f"min_{col}"),
            F.max(col).alias(f"max_{col}"),
        ]
    return aggregates


def describe_groups(
    points: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Return one row per cluster with its :func:`summary_aggregates`."""
    return points.groupBy(*keys).agg(*summary_aggregates(cols))


def merge_group_stats(
    new_stats: DataFrame, known: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Merge the ``known`` sample :func:`summary_aggregates` into each row of ``new_stats``."""
    n = "(n_points + _old.n_points)"
    merged = {"n_points": n}
    for col in cols:
        half_delta = f"(mean_{col} / 2 - _old.mean_{col} / 2)"
        within = (
            f"zeroifnull({prefix}stddev_{col}) * sqrt(({prefix}n_points - 1) / ({n} - 1))"
            for prefix in ("", "_old.")
        )
        between = f"{half_delta} * sqrt(4 * n_points / {n} * _old.n_points / ({n} - 1))"
        merged |= {
            f"mean_{col}": f"(_old.mean_{col} / 2 + {half_delta} * (n_points / {n})) * 2",
            f"stddev_{col}": f"hypot(hypot({', '.join(within)}), {between})",
            f"min_{col}": f"least(min_{col}, _old.min_{col})",
            f"max_{col}": f"greatest(max_{col}, _old.max_{col})",
        }
    joined = new_stats.join(
        known.select(*keys, F.struct("*").alias("_old")), list(keys), "left"
    )
    columns = {
        name: F.expr(f"coalesce({expr}, {name})") for name, expr in merged.items()
    }
    return joined.withColumns(columns).select(new_stats.columns)


def number_groups(
    groups: DataFrame | MaterializedTable,
    keys: Sequence[str],
    output_col: str = "group_no",
) -> DataFrame:
    """Add a zero-based index, in ascending key order, to a table with one row per cluster."""
    return with_row_number(ensure_materialized(groups), [], keys, output_col)


def filter_to_groups(
    points: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the points whose cluster appears in ``groups``."""
    return join_lookup(points, groups.select(*keys), keys, "left_semi")


def measure_drift(
    baseline: DataFrame,
    new_points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = AXES,
) -> DataFrame:
    """Measure drift from the baseline for each cluster that has new points.

    ``shift_<col>`` is the change in mean in baseline standard deviations, or null if the baseline
    has no variance. ``n_out_of_bounds`` counts new points outside the global baseline bounds.
    """
    new_stats = new_points.groupBy(*keys).agg(
        F.count("*").alias("n_new"),
        F.count_if(Bounds.fit(baseline, cols).excludes()).alias("n_out_of_bounds"),
        *(mean(col).alias(col) for col in cols),
    )
    shifts = [
        standardize(F.col(col), F.col(f"mean_{col}"), F.col(f"stddev_{col}")).alias(
            f"shift_{col}"
        )
        for col in cols
    ]
    return new_stats.join(
        describe_groups(baseline, keys, cols), list(keys), "left"
    ).select(
        *keys,
        F.zeroifnull("n_points").alias("n_baseline"),
        "n_new",
        *shifts,
        "n_out_of_bounds",
    )
