"""Micro-clusters: points grouped by the nearest of a few hundred centers.

Summarizing takes one pass and does not shuffle the points: each task assigns its points to the
nearest centers and computes partial sums. Only centers and summaries are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import SCALED_AXES
from outskirts.functions.numeric import all_finite, length, total
from outskirts.kernels.arrays import lists_to_matrix, ragged_rows, columns_to_matrix
from outskirts.kernels.centers import member_sums, nearest_center
from outskirts.plans.limits import collect_bounded

# Merging compares centers pairwise, so their number has to be capped.
MAX_CENTERS = 4096


@dataclass(frozen=True)
class Centers:
    """Cluster centers in scaled units, with one row of ``positions`` per id, sorted by id."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centers":
        """Create centers with sequential ids starting at 0."""
        return cls(np.arange(len(positions)), positions)

    @classmethod
    def from_frame(cls, df: DataFrame, id_col: str, cols: Sequence[str]) -> "Centers":
        """Load one center per row, skipping rows with non-finite coordinates."""
        finite_df = df.filter(all_finite(cols)).select(
            F.col(id_col).cast("bigint"), *cols
        )
        table = collect_bounded(finite_df, MAX_CENTERS, "centres").sort_by(id_col)
        return cls(
            table[id_col].to_numpy(), columns_to_matrix(table, cols).astype(float)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per center: its id as ``micro_cluster`` and its position as ``center``."""
        table = {"micro_cluster": self.ids, "center": ragged_rows(self.positions)}
        return spark.createDataFrame(pa.table(table))

    def assign(self, points: DataFrame, cols: Sequence[str] = SCALED_AXES) -> DataFrame:
        """Add ``micro_cluster``, the id of the nearest center. Ties go to the lowest id.

        The result is empty if there are no centers.
        """
        ids, positions = self.ids, self.positions
        if len(ids) == 0:
            return points.filter(F.lit(False)).withColumn(
                "micro_cluster", F.lit(0).cast("bigint")
            )

        @F.arrow_udf("bigint")
        def nearest_id(*features: pa.Array) -> pa.Array:
            rows = np.column_stack([feature.to_numpy() for feature in features])
            return pa.array(ids[nearest_center(rows, positions)[0]])

        # Make the id non-nullable, or a join on it would run the UDF again for its null check.
        return points.withColumn("micro_cluster", F.zeroifnull(nearest_id(*cols)))

    def with_center(
        self, points: DataFrame, cols: Sequence[str] = SCALED_AXES
    ) -> DataFrame:
        """Add ``micro_cluster`` and the position of its ``center``."""
        centers = F.broadcast(self.to_frame(points.sparkSession))
        return self.assign(points, cols).join(centers, "micro_cluster")

    def with_distance(
        self, points: DataFrame, cols: Sequence[str] = SCALED_AXES
    ) -> DataFrame:
        """Add ``micro_cluster``, its ``center`` and the ``distance`` to that center."""
        distance = length(
            *(F.col(col) - F.col("center")[i] for i, col in enumerate(cols))
        )
        return self.with_center(points, cols).withColumn("distance", distance)

    def moved_to(self, ids: np.ndarray, positions: np.ndarray) -> "Centers":
        """Return a copy with updated ``positions`` for the given ``ids``."""
        updated = self.positions.copy()
        updated[np.searchsorted(self.ids, ids)] = positions
        return Centers(self.ids, updated)


@dataclass(frozen=True)
class MicroClusters:
    """The center, point count, mean and scatter of each non-empty micro-cluster.

    Scatter is the sum of the points' squared distances to their mean.
    """

    centers: Centers
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @property
    def savings(self) -> np.ndarray:
        """The cost reduction from moving each center to the mean of its points."""
        return self.sizes * np.square(self.means - self.centers.positions).sum(axis=1)

    @property
    def costs(self) -> np.ndarray:
        """The sum of squared distances to the center, per micro-cluster."""
        return self.scatter + self.savings

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with one row per micro-cluster."""
        return pa.table(
            {
                "micro_cluster": self.centers.ids,
                "center": ragged_rows(self.centers.positions),
                "n_points": self.sizes,
                "mean": ragged_rows(self.means),
                "scatter": self.scatter,
                "cost": self.costs,
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the output of :meth:`to_arrow` as a DataFrame."""
        return spark.createDataFrame(self.to_arrow())

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "MicroClusters":
        """Load micro-clusters from the output of :meth:`to_arrow`, in any row order."""
        table = table.sort_by("micro_cluster")
        return cls.of(
            Centers(
                table["micro_cluster"].to_numpy(), lists_to_matrix(table["center"])
            ),
            table,
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MicroClusters":
        """Load micro-clusters from the output of :meth:`to_frame`."""
        return cls.from_arrow(collect_bounded(df, MAX_CENTERS, "micro-clusters"))

    @classmethod
    def of(cls, centers: Centers, summary: pa.Table) -> "MicroClusters":
        """Match centers to rows of ``micro_cluster``, ``n_points``, ``mean`` and ``scatter``."""
        summary = summary.sort_by("micro_cluster")
        ids = summary["micro_cluster"].to_numpy()
        positions = centers.positions[np.searchsorted(centers.ids, ids)]
        means = lists_to_matrix(summary["mean"]).reshape(positions.shape)
        sizes = summary["n_points"].to_numpy()
        scatter = summary["scatter"].to_numpy()
        return cls(Centers(ids, positions), sizes, means, scatter)


def build_summary_aggs(cols: Sequence[str]) -> list[Column]:
    """Build the ``n_points``, ``mean`` and ``scatter`` aggregates for a micro-cluster."""
    return [
        F.count("*").alias("n_points"),
        F.array(*map(F.avg, cols)).alias("mean"),
        (total(map(F.var_pop, cols)) * F.count("*")).alias("scatter"),
    ]


def summarize(
    points: DataFrame, centers: Centers, cols: Sequence[str] = SCALED_AXES
) -> MicroClusters:
    """Assign each point to its nearest center and compute summary statistics per center."""
    return summarize_center_sets(points, {0: centers}, cols)[0]


def summarize_center_sets(
    points: DataFrame,
    center_sets: Mapping[int, Centers],
    cols: Sequence[str] = SCALED_AXES,
) -> dict[int, MicroClusters]:
    """Run :func:`summarize` for several sets of centers, keyed by set id, in a single pass."""
    positions_by_set = {
        set_id: centers.positions
        for set_id, centers in center_sets.items()
        if len(centers.ids)
    }
    stat_cols = ["n_points", "cost", *(f"sum_{index}" for index in range(len(cols)))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            rows = columns_to_matrix(batch, cols)
            for set_id, positions in positions_by_set.items():
                sums[set_id] = sums.get(set_id, 0) + member_sums(rows, positions)
        for set_id, stats in sums.items():
            center_idx = np.flatnonzero(stats[:, 0])
            columns = [
                np.full_like(center_idx, set_id),
                center_idx,
                *stats[center_idx].T,
            ]
            yield pa.record_batch(columns, ["number", "slot", *stat_cols])

    schema = ", ".join(
        ["number bigint", "slot bigint", *(f"{col} double" for col in stat_cols)]
    )
    partial_sums = (
        points.select(*cols).mapInArrow(sum_partition, schema).groupBy("number", "slot")
    )
    totals = partial_sums.agg(
        *(F.expr(f"sum({col}) AS {col}") for col in stat_cols)
    ).toArrow()

    def build_micro_clusters(set_id: int, centers: Centers) -> MicroClusters:
        stats = totals.filter(pc.field("number") == set_id).sort_by("slot")
        center_idx = stats["slot"].to_numpy()
        sizes = stats["n_points"].to_numpy().astype(np.int64)
        non_empty = Centers(centers.ids[center_idx], centers.positions[center_idx])
        means = columns_to_matrix(stats, stat_cols[2:]) / sizes[:, None]
        cost_reductions = sizes * np.square(means - non_empty.positions).sum(axis=1)
        return MicroClusters(
            non_empty,
            sizes,
            means,
            (stats["cost"].to_numpy() - cost_reductions).clip(0),
        )

    return {
        set_id: build_micro_clusters(set_id, centers)
        for set_id, centers in center_sets.items()
    }
