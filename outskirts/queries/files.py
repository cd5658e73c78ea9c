"""CSV ingestion queries and end-to-end outlier detection jobs over files or tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from outskirts.defaults import AXES
from outskirts.jobs import outlier_search
from outskirts.jobs.loading import load_points, quarantine_lines
from outskirts.jobs.zscore_model import ZScoreModel, flag_resumably
from outskirts.plans.scratch import new_scratch_path, scratch_scope
from outskirts.queries import inputs
from outskirts.sources.line_archive import UnpackedFiles
from outskirts.sources.tables import read_table


def csv_headerless_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid points from headerless CSV files into a table."""
    with _unpack_csv_points(inputs.plain_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return load_points(points, output_dir)


def csv_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid points from CSV files with headers into a table."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return load_points(points, output_dir)


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their location and rejection reason so they can be fixed."""
    headerless_lines = read_table(spark, data_dir, "plain_csv_lines")
    lines_with_header = read_table(spark, data_dir, "headed_csv_lines")
    return quarantine_lines(
        headerless_lines, lines_with_header, new_scratch_path(spark)
    ).rejected


def csv_zscore_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters to headerless CSV data and flag outliers by shape-aware z-score."""
    with _unpack_csv_points(inputs.plain_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.zscore_job(points.select(*AXES), output_dir).points


def csv_per_file_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the z-score job on each headerless CSV file independently."""
    with _unpack_csv_points(inputs.plain_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.per_file_zscore_job(
            points, output_dir, file_col="file_id"
        ).points


def csv_cluster_inspection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CSV data with headers, adding nearest-neighbour curves and plain z-score flags."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.inspection_job(points.select(*AXES), output_dir).points


def csv_dbscan_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters to CSV data with headers and flag outliers with DBSCAN."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.dbscan_job(points.select(*AXES), output_dir).points


def csv_self_tuned_dbscan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV DBSCAN job with eps estimated from each cluster's core-distance curve."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.self_tuned_dbscan_job(
            points.select(*AXES), output_dir
        ).points


def csv_autoencoder_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters to CSV data with headers and flag outliers by reconstruction error."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.autoencoder_job(points.select(*AXES), output_dir).points


def csv_trained_autoencoder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV autoencoder job with trained networks and include reconstructed coordinates."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.trained_autoencoder_job(
            points.select(*AXES), output_dir
        ).points


def csv_two_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CSV data with headers once, then run the DBSCAN and reconstruction detectors."""
    with _unpack_csv_points(inputs.headed_files, spark, data_dir) as (
        points,
        output_dir,
    ):
        return outlier_search.two_detector_job(points.select(*AXES), output_dir).points


def resumable_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points around the stored centres and flag outliers, checkpointing each stage."""
    points = inputs.points(spark, data_dir)
    centers = inputs.start_centers(spark, data_dir)
    return flag_resumably(points, centers, new_scratch_path(spark))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the points table, then reload it to score headerless CSV data."""
    model_dir = new_scratch_path(spark)
    ZScoreModel.fit(
        inputs.points(spark, data_dir), inputs.start_centers(spark, data_dir), model_dir
    )
    scored = ZScoreModel.load(spark, model_dir).score(
        inputs.plain_files(spark, data_dir).read()
    )
    return scored.select(*AXES, "cluster_id", "is_outlier")


@contextmanager
def _unpack_csv_points(
    unpack: Callable[[SparkSession, str], UnpackedFiles],
    spark: SparkSession,
    data_dir: str,
) -> Iterator[tuple[DataFrame, str]]:
    """Yield points from temporary CSV files and an output directory that outlives the context."""
    output_dir = new_scratch_path(spark)
    with scratch_scope(spark):
        yield unpack(spark, data_dir).read(), output_dir
