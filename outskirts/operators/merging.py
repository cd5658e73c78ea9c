"""Agglomerative merging of micro-clusters into final clusters, and relabeling of the points.

Points are first aggregated to one summary per micro-cluster, so the inherently sequential merges
never scan them. See ``kernels.linkage`` for the linkage criterion.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.defaults import FINE_K, N_CLUSTERS, SCALED_AXES, SEED
from outskirts.kernels.arrays import squared_distances
from outskirts.kernels.linkage import merge_steps, agglomerative_labels
from outskirts.operators.kmeans import fit_kmeans
from outskirts.operators.micro_clusters import MAX_CENTERS, MicroClusters
from outskirts.plans.limits import collect_bounded
from outskirts.plans.skew import join_lookup


@dataclass(frozen=True)
class Clustering:
    """Micro-clusters and their final cluster ids. Each cluster takes its lowest member id."""

    micro: MicroClusters
    cluster_ids: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the micro-clusters with ``cluster_id`` and its zero-based index ``cluster_no``."""
        cluster_indices = np.unique(self.cluster_ids, return_inverse=True)[1]
        table = self.micro.to_arrow().append_column(
            "cluster_id", pa.array(self.cluster_ids)
        )
        table = table.append_column("cluster_no", pa.array(cluster_indices, pa.int32()))
        return spark.createDataFrame(table)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Clustering":
        """Load a clustering from the output of :meth:`to_frame`."""
        table = collect_bounded(df, MAX_CENTERS, "micro-clusters").sort_by(
            "micro_cluster"
        )
        return cls(MicroClusters.from_arrow(table), table["cluster_id"].to_numpy())

    def label(self, points: DataFrame, cols: Sequence[str] = SCALED_AXES) -> DataFrame:
        """Add the nearest ``micro_cluster``, its ``center``, ``cluster_id`` and ``cluster_no``."""
        mapping = self.to_frame(points.sparkSession)
        mapping = mapping.select("micro_cluster", "center", "cluster_id", "cluster_no")
        return self.micro.centers.assign(points, cols).join(
            F.broadcast(mapping), "micro_cluster"
        )


def merge_clusters(micro: MicroClusters, n_clusters: int = N_CLUSTERS) -> Clustering:
    """Merge the closest micro-clusters until at most ``n_clusters`` are left."""
    labels = agglomerative_labels(
        micro.centers.positions, micro.means, micro.sizes, n_clusters
    )
    return Clustering(micro, micro.centers.ids[labels])


def with_clusters(
    points: DataFrame,
    k: int = FINE_K,
    n_clusters: int = N_CLUSTERS,
    cols: Sequence[str] = SCALED_AXES,
    seed: int = SEED,
    n_distinct: int | None = None,
) -> DataFrame:
    """Fit k-means, merge, and add ``micro_cluster``, its ``center`` and ``cluster_id``."""
    micro = fit_kmeans(points, k, cols, seed, n_distinct=n_distinct)
    labeled = merge_clusters(micro, n_clusters).label(points, cols)
    micro_cluster, cluster_id = (
        F.col(c).cast("int") for c in ("micro_cluster", "cluster_id")
    )
    return labeled.select(*points.columns, micro_cluster, "center", cluster_id)


def build_distance_table(spark: SparkSession, micro: MicroClusters) -> DataFrame:
    """Return the pairwise distances between micro-cluster centers and between their means."""
    idx_a, idx_b = np.triu_indices(len(micro.sizes), 1)
    positions = micro.centers.positions
    table = {
        "center_a": micro.centers.ids[idx_a],
        "center_b": micro.centers.ids[idx_b],
        "center_distance": np.sqrt(squared_distances(positions, positions))[
            idx_a, idx_b
        ],
        "mean_distance": np.sqrt(squared_distances(micro.means, micro.means))[
            idx_a, idx_b
        ],
    }
    return spark.createDataFrame(pa.table(table))


def build_merge_history(spark: SparkSession, micro: MicroClusters) -> DataFrame:
    """Return one row per merge, down to a single cluster.

    A jump in ``within_ss`` indicates over-merging.
    """
    merges = list(merge_steps(micro.centers.positions, micro.means, micro.sizes))
    merge_numbers = np.arange(1, len(merges) + 1, dtype=np.int32)
    table = {
        "merge_no": merge_numbers,
        "kept_id": micro.centers.ids[[merge.kept for merge in merges]],
        "merged_id": micro.centers.ids[[merge.merged for merge in merges]],
        "distance": pa.array([merge.distance for merge in merges], pa.float64()),
        "n_points": pa.array([merge.n_points for merge in merges], pa.int64()),
        "n_clusters": len(micro.sizes) - merge_numbers,
        "within_ss": micro.scatter.sum()
        + np.cumsum([merge.added_scatter for merge in merges]),
    }
    return spark.createDataFrame(pa.table(table))


def with_agreement(
    points: DataFrame, label_col: str, other_label_col: str
) -> DataFrame:
    """Compare two labelings and add ``is_stable``.

    A row is stable if its ``other_label_col`` is the most frequent in its ``label_col`` group.
    """
    frequency_window = Window.partitionBy(label_col).orderBy(
        F.desc("count"), other_label_col
    )
    pair_counts = points.groupBy(label_col, other_label_col).count()
    pair_counts = pair_counts.withColumn(
        "is_stable", F.row_number().over(frequency_window) == 1
    )
    return join_lookup(
        points,
        pair_counts,
        [label_col, other_label_col],
        select=["is_stable"],
        size_col="count",
    )
