"""A clustering and z-score model that is fitted once, saved, and reused to score any points.

Fitting checkpoints each completed stage in the model's folder. Fitting again into the same folder
reuses those checkpoints, so an interrupted run resumes where it stopped. A folder is therefore tied
to one training set; use a new folder to refit. Resuming with different centres or a different
number of clusters raises ``ValueError``.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outskirts.defaults import CLUSTER_KEY, N_CLUSTERS
from outskirts.operators.merging import Clustering, merge_clusters
from outskirts.operators.micro_clusters import Centers, MicroClusters, summarize
from outskirts.operators.scaling import Bounds
from outskirts.operators.zscore import apply_shape_rules, fit_shape_rules
from outskirts.sources.versions import VersionStore, write_table


@dataclass(frozen=True)
class ZScoreModel:
    """Scaling bounds, merged micro-clusters, and per-cluster statistics and cutoffs."""

    bounds: Bounds
    clustering: Clustering
    rules: DataFrame

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        centers: Centers,
        folder: str,
        n_clusters: int = N_CLUSTERS,
    ) -> "ZScoreModel":
        """Cluster the points around ``centers``, fit the rules and save the model to ``folder``."""
        spark = points.sparkSession
        _save_or_validate_settings(spark, folder, centers, n_clusters)

        def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            return _run_once(spark, f"{folder}/{name}", compute)

        bounds = Bounds.from_frame(
            run_stage("bounds", lambda: Bounds.fit(points).to_frame(spark))
        )
        scaled = bounds.scale(points)
        micro_clusters = MicroClusters.from_frame(
            run_stage(
                "micro_clusters", lambda: summarize(scaled, centers).to_frame(spark)
            )
        )
        clustering = Clustering.from_frame(
            run_stage(
                "mapping",
                lambda: merge_clusters(micro_clusters, n_clusters).to_frame(spark),
            )
        )
        rules = run_stage(
            "rules", lambda: fit_shape_rules(clustering.label(scaled), CLUSTER_KEY)
        )
        return cls(bounds, clustering, rules)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ZScoreModel":
        """Load a fully fitted model. The training points and centres are not required."""
        bounds, mapping, rules = (
            VersionStore(spark, f"{folder}/{name}").read_latest()
            for name in ("bounds", "mapping", "rules")
        )
        return cls(Bounds.from_frame(bounds), Clustering.from_frame(mapping), rules)

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``micro_cluster``, ``cluster_id`` and ``is_outlier`` using training statistics."""
        clustered = self.clustering.label(self.bounds.scale(points))
        flagged = apply_shape_rules(clustered, self.rules, CLUSTER_KEY)
        return flagged.select(
            *points.columns, "micro_cluster", "cluster_id", "is_outlier"
        )


def flag_resumably(
    points: DataFrame, centers: Centers, folder: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Fit a model and write its training points with outlier flags. Reruns are idempotent."""
    _save_or_validate_settings(points.sparkSession, folder, centers, n_clusters)
    return _run_once(
        points.sparkSession,
        f"{folder}/flagged",
        lambda: ZScoreModel.fit(points, centers, folder, n_clusters).score(points),
    )


def _save_or_validate_settings(
    spark: SparkSession, folder: str, centers: Centers, n_clusters: int
) -> None:
    """Save the fit settings, or validate them against those already saved in ``folder``."""
    centers_repr = repr((centers.ids.tolist(), centers.positions.tolist()))
    settings = {
        "centers": hashlib.sha256(centers_repr.encode()).hexdigest(),
        "n_clusters": n_clusters,
    }
    table = pa.Table.from_pylist([settings])
    saved = _run_once(
        spark, f"{folder}/settings", lambda: spark.createDataFrame(table)
    ).first()
    if mismatched_keys := [
        name for name, value in settings.items() if saved[name] != value
    ]:
        raise ValueError(
            f"{folder} holds a model with other {' and '.join(mismatched_keys)}."
        )


def _run_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    checkpoint = VersionStore(spark, folder)
    if checkpoint.finished():
        return checkpoint.read_latest()
    with checkpoint.attempt() as path:
        return write_table(compute(), path)
