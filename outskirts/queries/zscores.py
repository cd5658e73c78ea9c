"""Z-score outlier queries for points in predefined groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.jobs.export import export_inliers
from outskirts.operators import zscore
from outskirts.operators.changes import diff_outlier_flags
from outskirts.operators.reports import downsample_for_plot
from outskirts.plans.scratch import new_scratch_path
from outskirts.queries import inputs
from outskirts.queries.inputs import POINT_COLUMNS
from outskirts.sources.tables import read_table

CANDIDATE_CUTOFFS = (2, 2.28, 2.5, 3, 3.5, 4)
TOP_OUTLIERS = 20
TRIMMING_PASSES = 5
PLOT_SAMPLE_SIZE = 200


def group_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's signed and absolute z-scores within its group."""
    scored = zscore.with_zscores(inputs.group_points(spark, data_dir), GROUP_KEY)
    return scored.selectExpr(
        "point_id",
        "group_id",
        "z_x",
        "z_y",
        "abs(z_x) AS abs_z_x",
        "abs(z_y) AS abs_z_y",
    )


def group_shape_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's scaled bounding box dimensions and shape-aware z-score cutoff."""
    rules = zscore.fit_shape_rules(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY
    )
    return rules.select("group_id", "width", "height", "aspect_ratio", "cutoff")


def adaptive_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points that exceed their group's shape-aware cutoff, with per-axis outlier flags."""
    outliers = _flag_group_points(spark, data_dir).filter("is_outlier")
    return outliers.select(*POINT_COLUMNS, "cutoff", "is_outlier_x", "is_outlier_y")


def fixed_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points whose population z-score exceeds a fixed cutoff shared by all groups."""
    flagged = zscore.flag_by_fixed_cutoff(
        inputs.group_points(spark, data_dir), GROUP_KEY
    )
    return flagged.filter("is_outlier").select(*POINT_COLUMNS, "max_abs_z")


def zscore_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers per group at each candidate cutoff, for tuning."""
    return zscore.count_by_cutoff(
        inputs.group_points(spark, data_dir), GROUP_KEY, CANDIDATE_CUTOFFS
    )


def top_outliers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's highest-scoring outliers for manual review."""
    top = zscore.get_top_outliers(
        _flag_group_points(spark, data_dir), GROUP_KEY, TOP_OUTLIERS
    )
    return top.select("point_id", "group_id", "outlier_rank", "x", "y", "score")


def repeated_zscore_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points removed by iterative trimming, which exposes outliers masked by others."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    trimmed = zscore.trim_outliers_iteratively(points, GROUP_KEY, TRIMMING_PASSES)
    return trimmed.filter("removed_in_round IS NOT NULL").select(
        *POINT_COLUMNS, "removed_in_round"
    )


def inlier_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export inliers, outliers and incomplete rows separately and return their counts per group."""
    points = read_table(spark, data_dir, "group_points")
    exported = export_inliers(points, GROUP_KEY, new_scratch_path(spark))
    return exported.groupBy("destination", "group_id").agg(F.count("*").alias("n_rows"))


def scatter_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outliers and a weighted sample of each group's inliers for plotting."""
    sampled = downsample_for_plot(
        _flag_group_points(spark, data_dir), GROUP_KEY, PLOT_SAMPLE_SIZE
    )
    return sampled.select(
        "group_id", "is_outlier", "sample_no", "point_id", "x", "y", "weight"
    )


def outlier_changes_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier flags set or cleared by the change log, including on unmodified points."""
    points = read_table(spark, data_dir, "group_points")
    return diff_outlier_flags(
        points, read_table(spark, data_dir, "point_changes"), GROUP_KEY
    )


def _flag_group_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscore.flag_by_shape(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY
    )
