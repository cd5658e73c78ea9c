"""Build reports and plotting datasets from flagged points."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.defaults import POINT_ID, SCALED_AXES, SEED
from outskirts.operators.groups import number_groups
from outskirts.plans.ordering import with_row_number
from outskirts.plans.scratch import at_most, store
from outskirts.plans.skew import join_lookup


def build_outlier_report(
    flagged: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    flag_col: str = "is_outlier",
    *,
    settings: Sequence[str] = (),
    max_clusters: int | None = None,
) -> DataFrame:
    """Return each outlier's ``cols`` with its cluster's ``group_no`` and ``n_outliers``.

    A cluster without outliers appears as a single row with null ``cols``.

    Args:
        settings: Columns that are constant within a cluster, included in each of its rows.
        max_clusters: Optional upper bound on the number of clusters, which avoids counting them.
    """
    to_table = store if max_clusters is None else partial(at_most, max_clusters)
    setting_aggs = (F.first(name).alias(name) for name in settings)
    counts = flagged.groupBy(*keys).agg(
        F.count_if(flag_col).alias("n_outliers"), *setting_aggs
    )
    clusters = to_table(number_groups(to_table(counts), keys))
    outliers = flagged.filter(F.col(flag_col)).select(*keys, *cols)
    outlier_rows = join_lookup(outliers, clusters, keys, size_col="n_outliers")
    clusters_without_outliers = clusters.frame.filter("n_outliers = 0")
    report = outlier_rows.unionByName(
        clusters_without_outliers, allowMissingColumns=True
    )
    return report.select(*keys, "group_no", *settings, "n_outliers", *cols)


def count_by_grid_cell(
    flagged: DataFrame,
    keys: Sequence[str],
    resolution: int,
    flag_col: str = "is_outlier",
    axes: Sequence[str] = SCALED_AXES,
) -> DataFrame:
    """Count each cluster's points and outliers per cell of a grid over the unit square."""
    cell_x, cell_y = (
        F.least(F.floor(F.col(axis) * resolution), F.lit(resolution - 1)).cast("int")
        for axis in axes
    )
    return flagged.groupBy(*keys, cell_x.alias("cell_x"), cell_y.alias("cell_y")).agg(
        F.count("*").alias("n_points"), F.count_if(flag_col).alias("n_outliers")
    )


def downsample_for_plot(
    flagged: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    flag_col: str = "is_outlier",
    id_col: str = POINT_ID,
    seed: int = SEED,
) -> DataFrame:
    """Keep all outliers and a uniform sample of each cluster's inliers.

    ``weight`` is the number of points a row represents. ``sample_no`` is a 1-based row number
    ordered by id, assigned separately to each cluster's outliers and sampled inliers. Sampling
    takes the rows with the lowest id hashes, so each task can apply the limit before the shuffle.
    """
    inliers = flagged.filter(~F.col(flag_col))
    hash_window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(id_col, F.lit(seed)), id_col
    )
    sampled = inliers.withColumn("_draw", F.row_number().over(hash_window))
    sampled = sampled.filter(F.col("_draw") <= sample_size).drop("_draw")
    weights = inliers.groupBy(*keys).agg(
        F.expr(f"greatest(count(1) / {sample_size}, 1) AS weight")
    )
    outliers = flagged.filter(F.col(flag_col)).withColumn("weight", F.lit(1.0))
    plot_points = outliers.unionByName(sampled.join(weights, list(keys)))
    return with_row_number(
        store(plot_points), [*keys, flag_col], [id_col], "sample_no", start=1
    )
