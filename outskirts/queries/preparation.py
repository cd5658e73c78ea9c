"""Queries that clean, scale and profile points and apply change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import AXES, GROUP_KEY, POINT_ID, SCALED_AXES
from outskirts.jobs.point_table import PointTable
from outskirts.operators import cleaning, groups
from outskirts.operators.scaling import Bounds
from outskirts.plans.scratch import new_scratch_path
from outskirts.queries import inputs
from outskirts.sources.tables import read_table


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop grouped points that have a null or NaN in any column."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "group_points"))


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each axis's scaling bounds and its counts of null, NaN and infinite values."""
    return cleaning.profile_columns(read_table(spark, data_dir, "points"))


def minmax_scale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid points with both original and min-max scaled coordinates."""
    return inputs.load_scaled_points(spark, data_dir)


def unscale_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored centres back to the original units of the points."""
    bounds = Bounds.fit(inputs.points(spark, data_dir))
    centers = read_table(spark, data_dir, "start_centers")
    return cleaning.filter_valid_points(centers, cols=["cx", "cy"]).select(
        "center_id",
        *(bounds.unscale(axis, F.col(f"c{axis}")).alias(axis) for axis in AXES),
    )


def watched_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points in groups marked ``watched``, scaled using global bounds across all groups."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    watched_groups = read_table(spark, data_dir, "point_groups").filter("watched")
    return groups.filter_to_groups(points, watched_groups, GROUP_KEY).select(
        points.columns
    )


def group_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's index, point count and centroid in original and scaled units."""
    cols = [*AXES, *SCALED_AXES]
    stat_cols = ["n_points", *(f"mean_{col}" for col in cols)]
    stats = groups.describe_groups(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY, cols
    )
    numbered = groups.number_groups(stats.select("group_id", *stat_cols), GROUP_KEY)
    return numbered.select("group_id", "group_no", *stat_cols)


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-group means and sample and population standard deviations in scaled units."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    stat_cols = [
        f"{moment}_{axis}"
        for moment in ("mean", "stddev", "pop_stddev")
        for axis in AXES
    ]
    return groups.describe_groups(points, GROUP_KEY, SCALED_AXES).select(
        "group_id",
        "n_points",
        *(F.col(f"{name}_scaled").alias(name) for name in stat_cols),
    )


def group_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-group drift of new points from the stored baseline, to decide when to refit."""
    feed = cleaning.filter_valid_points(
        read_table(spark, data_dir, "point_feed"), GROUP_KEY
    )
    new_points = feed.select(POINT_ID, *GROUP_KEY, *AXES).distinct()
    return groups.measure_drift(
        inputs.group_points(spark, data_dir), new_points, GROUP_KEY
    )


def apply_point_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a stored copy of the grouped points and return the result."""
    table = PointTable(spark, new_scratch_path(spark))
    table.create(read_table(spark, data_dir, "group_points"))
    table.merge(read_table(spark, data_dir, "point_changes"))
    return table.read()
