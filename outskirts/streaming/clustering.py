"""Streaming clustering jobs. State holds only per-centre aggregates, never individual points."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from outskirts.defaults import N_CLUSTERS, SCALED_AXES
from outskirts.kernels.arrays import columns_to_matrix
from outskirts.operators.merging import merge_clusters
from outskirts.operators.micro_clusters import (
    Centers,
    MicroClusters,
    build_summary_aggs,
    summarize,
)
from outskirts.operators.scaling import Bounds
from outskirts.plans.scratch import MaterializedTable
from outskirts.sources.versions import VersionStore
from outskirts.streaming.base import Baseline, StreamJob, for_each_batch
from outskirts.streaming.replay import ReplayJob


class TwoLevelClustering(StreamJob):
    """Track counts and means of fixed micro-clusters and merge them into clusters on demand."""

    SCHEMA = "micro_cluster bigint, n_points bigint, mean array<double>, scatter double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bounds: Bounds,
        centers: Centers,
        n_clusters: int = N_CLUSTERS,
    ):
        super().__init__(spark, folder)
        self.bounds = bounds
        self.centers = centers
        self.n_clusters = n_clusters
        self._summaries = VersionStore(spark, f"{folder}/micro_clusters", self.SCHEMA)

    def result(self) -> DataFrame:
        micro_clusters = MicroClusters.of(
            self.centers, self._summaries.read_latest().toArrow()
        )
        clusters_df = merge_clusters(micro_clusters, self.n_clusters).to_frame(
            self.spark
        )
        return clusters_df.selectExpr(
            "micro_cluster",
            "n_points",
            "mean[0] AS mean_x",
            "mean[1] AS mean_y",
            "cluster_id",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        grouped_points = self.centers.assign(self.bounds.scale(stream)).groupBy(
            "micro_cluster"
        )
        summaries_df = grouped_points.agg(*build_summary_aggs(SCALED_AXES))
        return for_each_batch(summaries_df, self._save).outputMode("complete")

    def _save(self, summaries: MaterializedTable, batch_id: int) -> None:
        self._summaries.write(summaries.frame, batch_id)


@dataclass(frozen=True)
class MovingCenters:
    """Incremental k-means state: centres at the start of ``day``, plus running counts and means."""

    day: date
    opening: Centers
    sizes: np.ndarray
    means: np.ndarray

    @classmethod
    def starting_at(cls, centers: Centers) -> "MovingCenters":
        """Create the initial state, with no points assigned to any centre."""
        return cls(date.min, centers, np.zeros_like(centers.ids), centers.positions)

    def after(self, points: DataFrame, day: date) -> "MovingCenters":
        """Return the state updated with points from ``day``, which cannot precede ``self.day``."""
        if day < self.day:
            raise ValueError(f"The centres have already moved past {day}.")
        start_centers = (
            Centers(self.opening.ids, self.means) if day > self.day else self.opening
        )
        batch_summary = summarize(points, start_centers)
        indices = np.searchsorted(start_centers.ids, batch_summary.centers.ids)
        sizes = self.sizes.copy()
        means = self.means.copy()
        sizes[indices] += batch_summary.sizes
        weights = (batch_summary.sizes / sizes[indices])[:, None]
        means[indices] = (1 - weights) * means[indices] + weights * batch_summary.means
        return MovingCenters(day, start_centers, sizes, means)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the state to a DataFrame with one row per centre."""
        columns = {
            "center_id": self.opening.ids,
            "center_x": self.means[:, 0],
            "center_y": self.means[:, 1],
            "n_points": self.sizes,
            "opening_x": self.opening.positions[:, 0],
            "opening_y": self.opening.positions[:, 1],
            "day": pa.repeat(self.day, len(self.sizes)),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MovingCenters":
        """Restore the state from a DataFrame produced by :meth:`to_frame`."""
        table = df.toArrow().sort_by("center_id")
        start_positions = columns_to_matrix(table, ["opening_x", "opening_y"])
        return cls(
            day=max(table["day"].to_pylist(), default=date.min),
            opening=Centers(table["center_id"].to_numpy(), start_positions),
            sizes=table["n_points"].to_numpy(),
            means=columns_to_matrix(table, ["center_x", "center_y"]),
        )


class DailyKMeans(ReplayJob):
    """Update each centre once per UTC arrival date to the cumulative mean of its points."""

    def __init__(self, baseline: DataFrame, centers: Centers, folder: str):
        super().__init__(baseline.sparkSession, folder, step_rows=0)
        self.bounds = Baseline(baseline).bounds
        self.centers = centers

    def result(self) -> DataFrame:
        latest_folder = next(reversed(self._step_folders()), None)
        centers_df = self._load(latest_folder).to_frame(self.spark)
        return centers_df.select("center_id", "center_x", "center_y", "n_points")

    def _advance(
        self, points: DataFrame, day: date, prev_folder: str | None, folder: str
    ) -> None:
        updated_centers = self._load(prev_folder).after(self.bounds.scale(points), day)
        updated_centers.to_frame(self.spark).coalesce(1).write.parquet(
            f"{folder}/centers"
        )

    def _load(self, folder: str | None) -> MovingCenters:
        if folder is None:
            return MovingCenters.starting_at(self.centers)
        return MovingCenters.from_frame(self.spark.read.parquet(f"{folder}/centers"))
