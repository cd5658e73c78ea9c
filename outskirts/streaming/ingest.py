"""Exactly-once ingestion of points from incoming CSV files into an append-only table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from outskirts.streaming.base import StreamJob


class PointIngest(StreamJob):
    """Append the selected columns of a ``sources.csv_points`` stream to a Parquet table.

    The checkpoint tracks processed files, and the sink's metadata log tracks committed writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = "file string, x double, y double",
    ):
        super().__init__(spark, folder)
        self.schema = schema

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/points")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        points = stream.select(StructType.fromDDL(self.schema).names)
        return points.writeStream.format("parquet").option(
            "path", f"{self.folder}/points"
        )
