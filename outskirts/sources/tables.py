"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.sources.paths import HadoopPath

SCHEMAS = {
    "points": "point_id bigint, x double, y double",
    "start_centers": "center_id bigint, cx double, cy double",
    "group_points": "point_id bigint, group_id bigint, x double, y double",
    "point_groups": (
        "group_id bigint, group_name string, watched boolean, eps double, min_samples int"
    ),
    "wide_points": "point_id bigint, group_id bigint, features array<double>",
    "point_feed": (
        "point_id bigint, group_id bigint, x double, y double, "
        "measured_at timestamp, arrived_at timestamp"
    ),
    "point_changes": (
        "change_id bigint, point_id bigint, changed_at timestamp, withdrawn boolean, "
        "group_id bigint, x double, y double"
    ),
    "point_reviews": (
        "review_id bigint, point_id bigint, reviewed_at timestamp, verdict boolean, remark string"
    ),
    "plain_csv_lines": "line_id bigint, file_id bigint, line_text string",
    "headed_csv_lines": "line_id bigint, file_id bigint, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first. By default, each micro-batch reads all new files."""
    path = f"{data_dir}/{name}.parquet"
    if HadoopPath(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{name}[.]parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
