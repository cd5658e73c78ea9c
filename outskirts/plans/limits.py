"""Size thresholds for choosing a plan strategy. They affect speed and memory but never drop rows.

Each is read from the session config, so it can be tuned to the executors with ``--conf``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

BROADCAST_ROWS_KEY = "spark.outskirts.broadcastRows"
BROADCAST_BYTES_KEY = "spark.outskirts.broadcastBytes"
TASK_ROWS_KEY = "spark.outskirts.taskRows"
TILE_ROWS_KEY = "spark.outskirts.tileRows"


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Return the maximum row count of a broadcast table."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_max_broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum Parquet size of a broadcast table, in bytes."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_max_task_rows(df: DataFrame) -> int:
    """Return the row count above which a key is too large to sort or join in a single task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_KEY, "250000"))


def tile_rows(df: DataFrame) -> int:
    """Return the row count above which a key is split before expensive per-row computation."""
    return int(df.sparkSession.conf.get(TILE_ROWS_KEY, "50000"))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}.")
    return table
