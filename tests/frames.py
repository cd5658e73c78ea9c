"""Helpers for building and inspecting small point DataFrames in tests."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_points_df(spark: SparkSession, *groups: Sequence) -> DataFrame:
    """Build a points DataFrame with one group per argument and sequential IDs.

    Coordinates are treated as already scaled. One-dimensional inputs are x values with y = 0.
    """
    arrays = [np.array(group, dtype=float) for group in groups]
    arrays = [
        a if a.ndim == 2 else np.column_stack([a, np.zeros(len(a))]) for a in arrays
    ]
    x, y = np.concatenate(arrays).T
    group_ids = np.repeat(np.arange(len(arrays)), [len(array) for array in arrays])
    columns = {"point_id": np.arange(len(x)), "group_id": group_ids, "x": x, "y": y}
    return spark.createDataFrame(pa.table({**columns, "x_scaled": x, "y_scaled": y}))


def column(df: DataFrame, name: str, order_by: str = "point_id") -> list:
    """Collect a column's values into a list, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def make_edge_case_groups(seed: int) -> list[np.ndarray]:
    """Generate edge-case point groups for spatial algorithms.

    Covers dense clusters, duplicates, lines, lattices, distant outliers and tiny groups.
    """
    rng = np.random.default_rng(seed)
    dense = np.concatenate(
        [rng.normal(0.5, 0.004, (900, 2)), rng.normal(0.5, 0.04, (300, 2))]
    )
    duplicates = np.concatenate(
        [np.full((400, 2), 0.3), rng.normal(0.3, 0.05, (200, 2))]
    )
    line = np.column_stack([np.full(300, 0.7), rng.random(300)])
    lattice = np.mgrid[-8:9, -8:9].reshape(2, -1).T / 64
    outliers = np.concatenate(
        [rng.normal(0, 0.03, (400, 2)), rng.uniform(-40, 40, (30, 2))]
    )
    cross = np.concatenate([line, line[:, ::-1]])
    return [
        dense,
        duplicates,
        cross,
        lattice,
        outliers,
        rng.random((2, 2)),
        rng.random((1, 2)),
    ]
