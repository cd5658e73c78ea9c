"""Streaming queries that process all available input in the data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.defaults import AXES
from outskirts.operators.groups import describe_groups
from outskirts.operators.scaling import Bounds
from outskirts.plans.scratch import new_scratch_path
from outskirts.queries import inputs
from outskirts.sources.tables import read_table, stream_table
from outskirts.streaming.alerts import DensityAlerts, ReconstructionAlerts, ZScoreAlerts
from outskirts.streaming.clustering import DailyKMeans, TwoLevelClustering
from outskirts.streaming.event_time import DailyOutliers, HourlyOutlierRates
from outskirts.streaming.ingest import PointIngest
from outskirts.streaming.statistics import GroupStatistics, RunningZScoreAlerts

# Cap the files per micro-batch so that little work is lost if a long backlog is interrupted.
FILES_PER_BATCH = 1000


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files with headers and return each file's point count and bounding box."""
    job = PointIngest(
        spark, new_scratch_path(spark), "file_id bigint, x double, y double"
    )
    ingested = job.catch_up(
        inputs.headed_files(spark, data_dir).stream(FILES_PER_BATCH)
    )
    file_stats = describe_groups(ingested, ["file_id"], AXES)
    return file_stats.select("file_id", "n_points", "min_x", "max_x", "min_y", "max_y")


def stream_two_level_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points from headerless files to the stored centers and merge the micro-clusters."""
    bounds = Bounds.fit(inputs.points(spark, data_dir))
    centers = inputs.start_centers(spark, data_dir)
    job = TwoLevelClustering(spark, new_scratch_path(spark), bounds, centers)
    return job.catch_up(inputs.plain_files(spark, data_dir).stream(FILES_PER_BATCH))


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming points that exceed the z-score cutoff of their group's baseline."""
    job = ZScoreAlerts(_read_baseline(spark, data_dir), new_scratch_path(spark))
    return job.catch_up(_stream_feed(spark, data_dir))


def stream_density_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming points outside the dense regions of their group's baseline."""
    job = DensityAlerts(_read_baseline(spark, data_dir), new_scratch_path(spark))
    return job.catch_up(_stream_feed(spark, data_dir))


def stream_reconstruction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming points with high reconstruction error under their group's baseline model."""
    job = ReconstructionAlerts(_read_baseline(spark, data_dir), new_scratch_path(spark))
    return job.catch_up(_stream_feed(spark, data_dir))


def stream_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's point count, means, standard deviations and bounding box per group."""
    return GroupStatistics(spark, new_scratch_path(spark)).catch_up(
        _stream_feed(spark, data_dir)
    )


def stream_hourly_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score outlier rate per group and event-time hour."""
    job = HourlyOutlierRates(_read_baseline(spark, data_dir), new_scratch_path(spark))
    return job.catch_up(_stream_feed(spark, data_dir))


def stream_daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming points that are outliers within their group and event-time day."""
    return DailyOutliers(spark, new_scratch_path(spark)).catch_up(
        _stream_feed(spark, data_dir)
    )


def stream_running_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming points that are outliers relative to all earlier arrivals in their group."""
    return RunningZScoreAlerts(spark, new_scratch_path(spark)).catch_up(
        _stream_feed(spark, data_dir)
    )


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers after applying one k-means update per day of incoming points."""
    centers = inputs.start_centers(spark, data_dir)
    job = DailyKMeans(_read_baseline(spark, data_dir), centers, new_scratch_path(spark))
    return job.catch_up(_stream_feed(spark, data_dir))


def _read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_points")


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "point_feed", FILES_PER_BATCH)
