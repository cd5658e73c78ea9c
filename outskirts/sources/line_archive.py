"""CSV files archived in a table as rows of ``line_id``, ``file_id`` and ``line_text``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.plans import limits
from outskirts.plans.skew import join_lookup
from outskirts.sources.csv_points import read_csv_points, stream_csv_points

PARTITION_SCHEMA = "file_id bigint, piece int"
# Replace these characters, which would be read back as line endings or an encoding marker.
STRIPPED_CHARS = ("\r", "\n", "\N{BYTE ORDER MARK}")
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class UnpackedFiles:
    """An unpacked archive with one ``file_id=<id>`` partition directory per source file."""

    spark: SparkSession
    folder: str
    header: bool

    def read(self) -> DataFrame:
        """Read valid points from all files as ``file_id``, ``x`` and ``y``."""
        points = read_csv_points(
            self.spark, self.folder, header=self.header, folder_columns=PARTITION_SCHEMA
        )
        return points.select("file_id", "x", "y")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream valid points from all files as ``file_id``, ``x`` and ``y``."""
        points = stream_csv_points(
            self.spark,
            self.folder,
            header=self.header,
            folder_columns=PARTITION_SCHEMA,
            files_per_batch=files_per_batch,
        )
        return points.select("file_id", "x", "y")


def unpack_files(lines: DataFrame, folder: str, *, header: bool) -> UnpackedFiles:
    """Write the archive to a new directory as one CSV file per ``file_id``, sorted by ``line_id``.

    Files that exceed the per-task row limit are split into several parts, each starting with the
    file's header if ``header`` is set.
    """
    file_stats = lines.groupBy("file_id").agg(
        F.expr("file_id AS stored_id"),
        F.expr("count(1) AS n_lines"),
        F.expr("min(line_id) AS first_line_id"),
        F.expr(f"ceil(count(1) / {limits.get_max_task_rows(lines)}) AS n_pieces"),
    )
    is_header = F.expr("line_id = first_line_id") & F.lit(header)
    part_ids = F.when(is_header, F.expr("sequence(0, n_pieces - 1)")).otherwise(
        F.expr("array(pmod(xxhash64(line_id), n_pieces))")
    )
    text = F.col("line_text")
    for character in STRIPPED_CHARS:
        text = F.replace(text, F.lit(character), F.lit(REPLACEMENT_CHAR))
    # Take file_id from the lookup side: if it were a constant, Spark would drop the line_id sort.
    (
        join_lookup(lines, file_stats, ["file_id"], size_col="n_lines")
        .withColumn("file_id", F.col("stored_id"))
        .select(
            "file_id", "line_id", text.alias("text"), F.explode(part_ids).alias("piece")
        )
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_id")
        .drop("line_id")
        .write.partitionBy("file_id", "piece")
        .text(folder)
    )
    return UnpackedFiles(lines.sparkSession, folder, header)
