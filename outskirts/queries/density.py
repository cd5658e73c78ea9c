"""DBSCAN outlier and clustering queries, plus k-NN distance queries for choosing eps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import CLUSTER_KEY, GROUP_KEY, MIN_SAMPLES, SCALED_AXES
from outskirts.operators import density, neighbors, reports
from outskirts.operators.dense_regions import noise_with_distance
from outskirts.operators.density_labels import with_density_labels
from outskirts.plans.scratch import store
from outskirts.queries import inputs
from outskirts.queries.inputs import POINT_COLUMNS
from outskirts.sources.tables import read_table

CANDIDATE_RADII = (0.004, 0.005, 0.02, 0.035)
CANDIDATE_MIN_SAMPLES = (57, 80)
RADIUS_TOLERANCE = 0.05
CURVE_PERCENTS = (50, 75, 90, 95)
PLOT_RESOLUTION = 256


def dbscan_point_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point as core, border or noise within its group."""
    roles = density.with_roles(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY
    )
    return roles.select("point_id", "group_id", "point_role")


def dbscan_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's noise points in original units, including groups with no noise."""
    flagged = density.flag_noise(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY
    )
    report = reports.build_outlier_report(
        flagged, GROUP_KEY, ["point_id", "x", "y"], "is_noise"
    )
    return report.select("group_id", "point_id", "group_no", "n_outliers", "x", "y")


def dbscan_group_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise points using each group's configured ``eps`` and ``min_samples``."""
    settings = read_table(spark, data_dir, "point_groups")
    points = inputs.load_scaled_group_points(spark, data_dir)
    points = density.with_cluster_settings(points, settings, GROUP_KEY)
    flagged = density.flag_noise(points, GROUP_KEY, F.col("eps"), F.col("min_samples"))
    return flagged.filter("is_noise").select(*POINT_COLUMNS, "eps", "min_samples")


def dbscan_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count core, border and noise points per group over a parameter grid, for tuning."""
    points = inputs.load_scaled_group_points(spark, data_dir).drop("x", "y")
    roles = density.with_roles_by_setting(
        points, GROUP_KEY, CANDIDATE_RADII, CANDIDATE_MIN_SAMPLES
    )
    counts = (
        F.count_if(F.col("point_role") == r).alias(f"n_{r}") for r in density.ROLES
    )
    return roles.groupBy("group_id", "eps", "min_samples").agg(*counts)


def approx_dbscan_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag noise points, allowing a small tolerance on eps to speed up very large groups."""
    points = inputs.load_scaled_group_points(spark, data_dir).drop("x", "y")
    flagged = density.flag_noise(points, GROUP_KEY, slack=RADIUS_TOLERANCE)
    return flagged.select("point_id", "group_id", "is_noise")


def noise_distance_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise points with the scaled distance to the nearest core point in their group."""
    noise = noise_with_distance(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY
    )
    return noise.select(*POINT_COLUMNS, "distance")


def dbscan_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign DBSCAN cluster labels within each group, to reveal groups with multiple clusters."""
    points = inputs.load_scaled_group_points(spark, data_dir).drop("x", "y")
    labelled = with_density_labels(points, GROUP_KEY)
    return labelled.select("point_id", "group_id", "is_core", "density_label")


def whole_table_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise DBSCAN clusters of the unlabelled points to check the assumed cluster count."""
    labelled = with_density_labels(inputs.load_scaled_points(spark, data_dir), keys=[])
    return labelled.groupBy("density_label").agg(
        F.count("*").alias("n_points"),
        F.count_if("is_core").alias("n_core"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )


def scatter_plot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points and noise per final cluster and grid cell, for plotting data of any size."""
    clustered = inputs.load_clustered_points(spark, data_dir)
    clustered = store(clustered.select("point_id", *CLUSTER_KEY, *SCALED_AXES)).frame
    flagged = density.flag_noise(clustered, CLUSTER_KEY)
    return reports.count_by_grid_cell(flagged, CLUSTER_KEY, PLOT_RESOLUTION, "is_noise")


def core_distance_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's core distance: the smallest eps at which it is a core point."""
    distances = _compute_knn_distances(spark, data_dir, rank=MIN_SAMPLES - 1)
    return distances.withColumnRenamed("distance", "core_distance")


def nearest_neighbor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted nearest-neighbour distances for each group."""
    return neighbors.build_distance_curve(
        _compute_knn_distances(spark, data_dir), GROUP_KEY
    )


def eps_knee_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate eps per group from the knee of its nearest-neighbour distance curve."""
    return neighbors.find_curve_knees(
        _compute_knn_distances(spark, data_dir), GROUP_KEY
    )


def core_distance_knee_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate eps per group for ``MIN_SAMPLES`` from the knee of its core-distance curve."""
    distances = _compute_knn_distances(spark, data_dir, rank=MIN_SAMPLES - 1)
    return neighbors.find_curve_knees(distances, GROUP_KEY)


def approx_neighbor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nearest-neighbour distance quantiles per group without building the full curve."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    return neighbors.estimate_curve(points, GROUP_KEY, CURVE_PERCENTS)


def _compute_knn_distances(
    spark: SparkSession, data_dir: str, rank: int = 1
) -> DataFrame:
    points = inputs.load_scaled_group_points(spark, data_dir)
    return neighbors.compute_knn_distances(points, GROUP_KEY, rank)
