"""Batch and streaming readers for points in CSV files.

The first two fields of a line are x and y, regardless of header names. Extra fields are ignored.
Lines where either coordinate is not a finite decimal are dropped without failing the read.

Every comma is a delimiter, so the files are read as text and split. Spark's CSV reader would
skip a blank header, silently drop NUL characters and fail on a line with too many fields.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import AXES, POINT_ID
from outskirts.functions.csv_fields import is_number, parse_number
from outskirts.plans.scratch import MaterializedTable, store


def read_csv_points(
    spark: SparkSession, path: str, *, header: bool, folder_columns: str | None = None
) -> DataFrame:
    """Read valid points from a file, directory or glob as ``x``, ``y`` and ``file``.

    Args:
        header: Whether the first line of every file is a header.
        folder_columns: The schema of any ``name=value`` partition columns, such as ``day date``.
    """
    try:
        return _parse_complete_points(
            spark.read.schema(_schema(folder_columns)).text(path), header
        )
    except AnalysisException:
        # With no files for partition discovery, Spark treats partition columns as data columns.
        if spark.read.text(path).inputFiles():
            raise
        return spark.createDataFrame(
            [], f"x double, y double, {folder_columns}, file string"
        )


def stream_csv_points(
    spark: SparkSession,
    folder: str,
    *,
    header: bool,
    folder_columns: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory's existing and new files, parsing them like :func:`read_csv_points`."""
    reader = spark.readStream.schema(_schema(folder_columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_complete_points(reader.text(folder), header)


def with_point_ids(points: DataFrame, **metrics: Column) -> MaterializedTable:
    """Add a unique ID to each row and materialize to keep IDs stable and avoid reparsing."""
    return store(
        points.withColumn(POINT_ID, F.monotonically_increasing_id()), **metrics
    )


def _schema(folder_columns: str | None) -> str:
    return ", ".join(filter(None, ["value string", folder_columns]))


def _parse_complete_points(lines: DataFrame, header: bool) -> DataFrame:
    partition_cols = lines.columns[1:]
    is_header = _is_first_line() if header else F.lit(False)
    annotated = lines.withColumns(
        {"file": F.col("_metadata.file_path"), "_header": is_header}
    )
    # explode() stops the filter below from re-evaluating the split for every field reference.
    parts = F.explode(F.array(F.split("value", ",", 3)))
    split_lines = annotated.filter("NOT _header").withColumn("_parts", parts)
    fields = {axis: F.get("_parts", index) for index, axis in enumerate(AXES)}
    valid_lines = split_lines.filter(is_number(fields["x"]) & is_number(fields["y"]))
    coordinates = (parse_number(field).alias(axis) for axis, field in fields.items())
    return valid_lines.select(*coordinates, *partition_cols, "file")


def _is_first_line() -> Column:
    """Flag the first row of each file's first block. Large files remain splittable."""

    @F.arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_hash = 0
        for batch in filter(len, batches):
            file_hashes = batch.to_numpy()
            yield pa.array(
                (np.diff(file_hashes, prepend=prev_hash) != 0) & (file_hashes != 0)
            )
            prev_hash = file_hashes[-1]

    file_hash = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    # The result depends on the previous row, so filters must not be pushed below this UDF.
    return is_file_start.asNondeterministic()(file_hash)
