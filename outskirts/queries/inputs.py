"""Loaders for the cleaned and scaled inputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.defaults import GROUP_KEY
from outskirts.operators.cleaning import filter_valid_points
from outskirts.operators.merging import merge_clusters
from outskirts.operators.micro_clusters import Centers, MicroClusters, summarize
from outskirts.operators.scaling import with_scaled
from outskirts.plans.scratch import new_scratch_path
from outskirts.sources.line_archive import UnpackedFiles, unpack_files
from outskirts.sources.tables import read_table

POINT_COLUMNS = ("point_id", "group_id", "x", "y")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled points that have finite coordinates."""
    return filter_valid_points(read_table(spark, data_dir, "points"))


def load_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load :func:`points` and min-max scale them using their own bounds."""
    return with_scaled(points(spark, data_dir))


def group_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points that have a non-null group key and finite coordinates."""
    return filter_valid_points(read_table(spark, data_dir, "group_points"), GROUP_KEY)


def load_scaled_group_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load :func:`group_points` and min-max scale them using global bounds across all groups."""
    return with_scaled(group_points(spark, data_dir))


def start_centers(spark: SparkSession, data_dir: str) -> Centers:
    """Load the stored initial centres, which are already in scaled units."""
    centers = read_table(spark, data_dir, "start_centers")
    return Centers.from_frame(centers, "center_id", ["cx", "cy"])


def load_points_with_micro_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MicroClusters]:
    """Return the scaled points and their micro-cluster statistics for each stored centre."""
    scaled = load_scaled_points(spark, data_dir)
    return scaled, summarize(scaled, start_centers(spark, data_dir))


def load_clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scaled points and assign final cluster labels by merging their micro-clusters."""
    scaled, micro_clusters = load_points_with_micro_clusters(spark, data_dir)
    return merge_clusters(micro_clusters).label(scaled)


def plain_files(spark: SparkSession, data_dir: str) -> UnpackedFiles:
    """Unpack the archived headerless CSV files into a scratch directory."""
    lines = read_table(spark, data_dir, "plain_csv_lines")
    return unpack_files(lines, new_scratch_path(spark), header=False)


def headed_files(spark: SparkSession, data_dir: str) -> UnpackedFiles:
    """Unpack the archived CSV files with headers into a scratch directory."""
    lines = read_table(spark, data_dir, "headed_csv_lines")
    return unpack_files(lines, new_scratch_path(spark), header=True)
