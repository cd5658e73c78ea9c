"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.session import default_setting
from outskirts.sources.paths import HadoopPath, TemporaryFolder
from outskirts.sources.versions import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Small row groups let the next scan split the files evenly, even if the write tasks were skewed.
WRITE_OPTIONS = {"parquet.block.size": 8 * 2**20}

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


@dataclass(frozen=True)
class MaterializedTable:
    """A written table with its row count, metrics observed during the write, and size in bytes."""

    frame: DataFrame
    n_rows: int
    metrics: dict[str, Any]
    n_bytes: int


def store(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize a DataFrame and truncate its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and predicate pushdown.
    """
    return _store_at(new_scratch_path(frame.sparkSession), frame, **metrics)


def store_partitioned(
    frame: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Materialize a DataFrame partitioned by a low-cardinality column, for partition pruning.

    Each task keeps one file open per partition instead of sorting its rows. The row group size is
    divided by the partition count, so the open files buffer no more than a single file would.
    """
    spark = frame.sparkSession
    options = {
        "parquet.block.size": WRITE_OPTIONS["parquet.block.size"] // n_partitions
    }
    # Spark falls back to sorting as soon as the limit on open files is reached.
    with default_setting(spark, OPEN_FILES, str(n_partitions + 1)):
        return write_table(frame, new_scratch_path(spark), [partition_col], options)


def store_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> MaterializedTable:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store_at(path, build())


def ensure_materialized(table: DataFrame | MaterializedTable) -> MaterializedTable:
    """Materialize a table unless it is already materialized."""
    return table if isinstance(table, MaterializedTable) else store(table)


def at_most(n_rows: int, frame: DataFrame) -> MaterializedTable:
    """Wrap a narrow DataFrame of at most ``n_rows`` rows as materialized, without writing it."""
    return MaterializedTable(frame, n_rows, {}, 0)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application ends."""
    folder = _scoped_folder.get() or _get_app_scratch_folder(
        spark, _shared_folder(spark)
    )
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data that this thread writes inside the block when the block exits.

    Intended for long-running applications. DataFrames built in the block cannot be used afterwards.
    """
    folder = TemporaryFolder(spark, _shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _store_at(path: str, frame: DataFrame, **metrics: Column) -> MaterializedTable:
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observed = frame.observe(observation, F.expr("count(1) AS n_rows"), *aggregates)
    written = write_table(observed, path, options=WRITE_OPTIONS)
    metric_values = observation.get
    n_bytes = HadoopPath(frame.sparkSession, path).size()
    return MaterializedTable(
        written, metric_values.pop("n_rows"), metric_values, n_bytes
    )


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")


@cache
def _get_app_scratch_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
