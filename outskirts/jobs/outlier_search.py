"""End-to-end outlier detection jobs: scale, over-cluster, merge, detect and report.

Each job takes points with valid ``x`` and ``y`` and writes a new version to its folder. A version
contains the ``points`` table, with every point's cluster and flags, and one table per report.
Intermediate data is cleaned up when the job ends.
"""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts import defaults
from outskirts.defaults import AXES, CLUSTER_KEY, COARSE_K, FINE_K, N_CLUSTERS, POINT_ID
from outskirts.operators.autoencoder import train_autoencoders
from outskirts.operators.density import flag_noise
from outskirts.operators.keyed_clustering import with_clusters_per_key
from outskirts.operators.kmeans import approx_count_positions
from outskirts.operators.merging import with_clusters
from outskirts.operators.neighbors import find_curve_knees, compute_knn_distances
from outskirts.operators.reconstruction import ReconstructionDetector
from outskirts.operators.reports import build_outlier_report
from outskirts.operators.scaling import Bounds, min_max_agg, with_scaled_per_key
from outskirts.operators.zscore import (
    ShapeCutoffs,
    apply_shape_rules,
    fit_shape_rules,
    flag_by_shape,
    flag_by_fixed_cutoff,
)
from outskirts.plans.ordering import with_row_number
from outskirts.plans.scratch import at_most, scratch_scope, store
from outskirts.plans.skew import join_lookup
from outskirts.sources.csv_points import with_point_ids
from outskirts.sources.versions import VersionStore, write_table

log = logging.getLogger(__name__)

CLUSTER_COLUMNS = ("micro_cluster", "center_x", "center_y", "cluster_id")

Report = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JobResult:
    """The tables a job wrote under ``path``, and its elapsed time."""

    points: DataFrame
    reports: dict[str, DataFrame]
    path: str
    seconds: float


def zscore_job(
    points: DataFrame,
    folder: str,
    k: int = FINE_K,
    n_clusters: int = N_CLUSTERS,
    cutoffs: ShapeCutoffs = ShapeCutoffs(),
) -> JobResult:
    """Flag outliers using each cluster's shape-aware z-score rule."""

    def detect_outliers() -> DataFrame:
        clustered = _cluster_points(points, k, n_clusters, keep=False)
        rules = at_most(
            n_clusters, fit_shape_rules(clustered, CLUSTER_KEY, cutoffs=cutoffs)
        )
        return _select_output_columns(
            points, apply_shape_rules(clustered, rules, CLUSTER_KEY), "is_outlier"
        )

    return _write_results(
        points.sparkSession,
        detect_outliers,
        {"zscore_outliers": _make_global_report("is_outlier")},
        folder,
    )


def per_file_zscore_job(
    points: DataFrame,
    folder: str,
    k: int = FINE_K,
    n_clusters: int = N_CLUSTERS,
    cutoffs: ShapeCutoffs = ShapeCutoffs(),
    file_col: str = "file",
) -> JobResult:
    """Run the z-score job on all files at once, scaling and clustering each independently."""

    def detect_outliers() -> DataFrame:
        scaled = with_scaled_per_key(with_point_ids(points).frame, [file_col])
        clustered = _with_center_columns(
            with_clusters_per_key(scaled, [file_col], k, n_clusters)
        )
        clustered = store(clustered.drop(POINT_ID)).frame
        flagged = flag_by_shape(clustered, [file_col, *CLUSTER_KEY], cutoffs=cutoffs)
        return _select_output_columns(points, flagged, "is_outlier")

    reports = {"zscore_outliers": _make_global_report("is_outlier", file_col)}
    return _write_results(points.sparkSession, detect_outliers, reports, folder)


def inspection_job(
    points: DataFrame,
    folder: str,
    k: int = COARSE_K,
    n_clusters: int = N_CLUSTERS,
    cutoff: float = defaults.FIXED_CUTOFF,
) -> JobResult:
    """Compute each cluster's k-distance curve and flag outliers with a fixed z-score cutoff."""

    def detect_outliers() -> DataFrame:
        clustered = _cluster_points(points, k, n_clusters)
        distances = compute_knn_distances(clustered, CLUSTER_KEY)
        curve = with_row_number(
            distances, CLUSTER_KEY, ["distance", POINT_ID], "curve_position"
        )
        flagged = flag_by_fixed_cutoff(clustered, CLUSTER_KEY, cutoff=cutoff)
        flagged = flagged.join(curve.drop(*CLUSTER_KEY), POINT_ID)
        return _select_output_columns(
            points, flagged, "distance", "curve_position", "is_outlier"
        )

    return _write_results(
        points.sparkSession,
        detect_outliers,
        {"zscore_outliers": _make_global_report("is_outlier")},
        folder,
    )


def dbscan_job(
    points: DataFrame,
    folder: str,
    k: int = COARSE_K,
    n_clusters: int = N_CLUSTERS,
    eps: float = defaults.EPS,
    min_samples: int = defaults.MIN_SAMPLES,
) -> JobResult:
    """Flag DBSCAN noise points within each cluster."""

    def detect_outliers() -> DataFrame:
        flagged = flag_noise(
            _cluster_points(points, k, n_clusters), CLUSTER_KEY, eps, min_samples
        )
        return _select_output_columns(points, flagged, "is_noise AS is_outlier")

    reports = {"density_outliers": _make_cluster_report("is_outlier", n_clusters)}
    return _write_results(points.sparkSession, detect_outliers, reports, folder)


def self_tuned_dbscan_job(
    points: DataFrame,
    folder: str,
    k: int = COARSE_K,
    n_clusters: int = N_CLUSTERS,
    eps: float | None = None,
    min_samples: int = defaults.MIN_SAMPLES,
) -> JobResult:
    """Flag DBSCAN noise, setting each cluster's radius to the knee of its core distance curve.

    Core distance is the smallest radius that makes a point a core point. It is undefined in
    clusters with fewer than ``min_samples`` points, so all their points are outliers. An explicit
    ``eps`` overrides the tuned radii.
    """
    if eps is not None and not eps >= 0:
        raise ValueError(f"eps must be a distance, not {eps}.")

    def detect_outliers() -> DataFrame:
        clustered = _cluster_points(points, k, n_clusters)
        distances = compute_knn_distances(clustered, CLUSTER_KEY, rank=min_samples - 1)
        if eps is None:
            knees = store(find_curve_knees(distances, CLUSTER_KEY))
            points_with_eps = join_lookup(
                clustered, knees, CLUSTER_KEY, "left", select=["eps"]
            )
        else:
            points_with_eps = clustered.withColumn("eps", F.lit(float(eps)))
        flagged = flag_noise(
            points_with_eps, CLUSTER_KEY, F.zeroifnull("eps"), min_samples
        )
        flagged = flagged.join(distances.drop(*CLUSTER_KEY), POINT_ID)
        extra_exprs = "distance AS core_distance", "eps", "is_noise AS is_outlier"
        return _select_output_columns(points, flagged, *extra_exprs)

    reports = {
        "density_outliers": _make_cluster_report("is_outlier", n_clusters, "eps")
    }
    return _write_results(points.sparkSession, detect_outliers, reports, folder)


def autoencoder_job(
    points: DataFrame,
    folder: str,
    k: int = COARSE_K,
    n_clusters: int = N_CLUSTERS,
    percentile: float = defaults.ERROR_PERCENTILE,
) -> JobResult:
    """Fit an optimal linear autoencoder per cluster and flag the highest reconstruction errors."""

    def detect_outliers() -> DataFrame:
        clustered = _cluster_points(points, k, n_clusters)
        flagged = _detector(clustered, percentile).flag(clustered)
        return _select_output_columns(
            points, flagged, "recon_error", "is_recon_outlier AS is_outlier"
        )

    reports = {"autoencoder_outliers": _make_global_report("is_outlier")}
    return _write_results(points.sparkSession, detect_outliers, reports, folder)


def trained_autoencoder_job(
    points: DataFrame,
    folder: str,
    k: int = COARSE_K,
    n_clusters: int = N_CLUSTERS,
    percentile: float = defaults.ERROR_PERCENTILE,
) -> JobResult:
    """Train a seven-layer autoencoder per cluster and flag the highest reconstruction errors."""

    def detect_outliers() -> DataFrame:
        clustered = _cluster_points(points, k, n_clusters)
        detector = _detector(
            clustered, percentile, train_autoencoders(clustered, CLUSTER_KEY)
        )
        recon_exprs = (
            f"rebuilt[{index}] AS rebuilt_{axis}" for index, axis in enumerate(AXES)
        )
        extra_exprs = *recon_exprs, "recon_error", "is_recon_outlier AS is_outlier"
        return _select_output_columns(points, detector.flag(clustered), *extra_exprs)

    reports = {"autoencoder_outliers": _make_global_report("is_outlier")}
    return _write_results(points.sparkSession, detect_outliers, reports, folder)


def two_detector_job(
    points: DataFrame,
    folder: str,
    k: int = COARSE_K,
    n_clusters: int = N_CLUSTERS,
    eps: float = defaults.EPS,
    min_samples: int = defaults.MIN_SAMPLES,
    percentile: float = defaults.ERROR_PERCENTILE,
) -> JobResult:
    """Run both the DBSCAN and autoencoder detectors on all points, using the same clustering."""

    def detect_outliers() -> DataFrame:
        clustered = _cluster_points(points, k, n_clusters)
        density_flagged = flag_noise(clustered, CLUSTER_KEY, eps, min_samples)
        flagged = _detector(clustered, percentile).flag(density_flagged)
        return _select_output_columns(points, flagged, "is_noise", "is_recon_outlier")

    reports = {
        "density_outliers": _make_cluster_report("is_noise", n_clusters),
        "autoencoder_outliers": _make_global_report("is_recon_outlier"),
    }
    return _write_results(points.sparkSession, detect_outliers, reports, folder)


def _cluster_points(
    points: DataFrame, k: int, n_clusters: int, keep: bool = True
) -> DataFrame:
    """Add ids, scaled coordinates and clusters. ``keep`` materializes the labels for reuse."""
    range_aggs = {axis: min_max_agg(axis) for axis in AXES}
    loaded = with_point_ids(
        points, n_distinct=approx_count_positions(AXES), **range_aggs
    )
    bounds = Bounds({axis: tuple(loaded.metrics[axis]) for axis in AXES})
    scaled = bounds.scale(loaded.frame)
    clustered = with_clusters(
        scaled, k, n_clusters, n_distinct=loaded.metrics["n_distinct"]
    )
    clustered = _with_center_columns(clustered)
    return (
        bounds.scale(store(clustered.drop(*defaults.SCALED_AXES)).frame)
        if keep
        else clustered
    )


def _with_center_columns(clustered: DataFrame) -> DataFrame:
    return clustered.selectExpr(
        "*", "center[0] AS center_x", "center[1] AS center_y"
    ).drop("center")


def _detector(
    clustered: DataFrame, percentile: float, models: DataFrame | None = None
) -> ReconstructionDetector:
    quantile = round(percentile / 100, 15)
    return ReconstructionDetector.fit(
        clustered, CLUSTER_KEY, quantile=quantile, models=models
    )


def _select_output_columns(
    points: DataFrame, flagged: DataFrame, *extra_exprs: str
) -> DataFrame:
    return flagged.select(*points.columns, *CLUSTER_COLUMNS, *map(F.expr, extra_exprs))


def _make_global_report(flag_col: str, *cols: str) -> Report:
    return lambda flagged: flagged.filter(flag_col).select(*cols, *AXES)


def _make_cluster_report(flag_col: str, n_clusters: int, *setting_cols: str) -> Report:
    return lambda flagged: build_outlier_report(
        flagged,
        CLUSTER_KEY,
        AXES,
        flag_col,
        settings=setting_cols,
        max_clusters=n_clusters,
    )


def _write_results(
    spark: SparkSession,
    detect_outliers: Callable[[], DataFrame],
    reports: Mapping[str, Report],
    folder: str,
) -> JobResult:
    start_time = time.monotonic()
    with VersionStore(spark, folder).attempt() as path, scratch_scope(spark):
        points = write_table(detect_outliers(), f"{path}/points")
        tables = {
            name: write_table(report(points), f"{path}/{name}")
            for name, report in reports.items()
        }
    elapsed = time.monotonic() - start_time
    log.info(
        "Wrote points and %s to %s in %.1f seconds.",
        " and ".join(tables),
        path,
        elapsed,
    )
    return JobResult(points, tables, path, elapsed)
