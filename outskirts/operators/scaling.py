"""Min-max scaling, so that coordinates in different units contribute equally to distances."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import AXES
from outskirts.functions.numeric import inverse_min_max_scale, min_max_scale
from outskirts.plans.skew import join_lookup


def scaled_name(col: str) -> str:
    """Return the name of the column that holds the scaled values of ``col``."""
    return f"{col}_scaled"


@dataclass(frozen=True)
class Bounds:
    """A fitted scaler: each column's minimum and maximum, or ``None`` if there were no rows."""

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, points: DataFrame, cols: Sequence[str] = AXES) -> "Bounds":
        """Compute the minimum and maximum of each column in a single pass."""
        (row,) = points.agg(*(min_max_agg(name).alias(name) for name in cols)).collect()
        return cls({name: tuple(row[name]) for name in cols})

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Bounds":
        """Load bounds from a DataFrame produced by :meth:`to_frame`."""
        return cls({row.axis: (row.min_value, row.max_value) for row in df.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per fitted column with ``axis``, ``min_value`` and ``max_value``."""
        mins, maxs = (
            pa.array(values, pa.float64()) for values in zip(*self.ranges.values())
        )
        table = pa.table(
            {"axis": list(self.ranges), "min_value": mins, "max_value": maxs}
        )
        return spark.createDataFrame(table)

    def scale(self, points: DataFrame) -> DataFrame:
        """Add ``<col>_scaled``. Out-of-bounds values are not clipped; a zero range scales to 0."""
        return points.withColumns(
            {
                scaled_name(col): min_max_scale(F.col(col), *self._ends(col))
                for col in self.ranges
            }
        )

    def unscale(self, col: str, value: Column) -> Column:
        """Convert a scaled value back to the original units of ``col``."""
        return inverse_min_max_scale(value, *self._ends(col))

    def excludes(self) -> Column:
        """Return a predicate matching rows with any coordinate strictly outside the bounds."""
        out_of_bounds = F.lit(False)
        for col in self.ranges:
            out_of_bounds |= ~F.col(col).between(*self._ends(col))
        return F.coalesce(out_of_bounds, F.lit(False))

    def _ends(self, col: str) -> list[Column]:
        return [F.lit(bound).cast("double") for bound in self.ranges[col]]


def with_scaled(points: DataFrame, cols: Sequence[str] = AXES) -> DataFrame:
    """Add ``<col>_scaled``, scaled to [0, 1] using the global minimum and maximum."""
    return Bounds.fit(points, cols).scale(points)


def with_scaled_per_key(
    points: DataFrame, keys: Sequence[str], cols: Sequence[str] = AXES
) -> DataFrame:
    """Add ``<col>_scaled``, scaled to [0, 1] using the per-key minimum and maximum."""
    bounds = points.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        *(min_max_agg(col).alias(f"_ends_{col}") for col in cols),
    )
    scaled_cols = {}
    for col in cols:
        min_max = F.col(f"_ends_{col}")
        scaled_cols[scaled_name(col)] = min_max_scale(
            F.col(col), min_max[0], min_max[1]
        )
    joined = join_lookup(points, bounds, keys, size_col="_size")
    return joined.withColumns(scaled_cols).select(*points.columns, *scaled_cols)


def min_max_agg(col: str) -> Column:
    """Return an aggregate expression for a column's ``[min, max]``."""
    return F.array(F.min(col), F.max(col)).cast("array<double>")
