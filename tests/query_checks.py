"""Invariant checks for queries with no SQL equivalent. Each check is named after its query."""

from functools import cache

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import SparkSession

from outskirts.defaults import GROUP_KEY
from outskirts.operators.autoencoder import Training, train_autoencoders
from outskirts.queries import (
    clusters_sql,
    density_sql,
    files_sql,
    inputs,
    preparation_sql,
    reconstruction_sql,
    shared_sql,
    wide_sql,
    zscores_sql,
)
from tests import brute_force
from tests.comparing import run_sql

XY = ["x", "y"]
CENTER = ["center_x", "center_y"]


def csv_zscore_outlier_job(result, data_dir):
    loaded = _sql_to_pandas(files_sql.CSV_HEADERLESS_LOAD, data_dir)
    _check_job(result, loaded, 150, is_outlier=brute_force.shape_outliers)


def csv_per_file_zscore_job(result, data_dir):
    loaded = _sql_to_pandas(files_sql.CSV_HEADERLESS_LOAD, data_dir)
    assert len(result) == len(loaded)
    for file_id, rows in loaded.groupby("file_id"):
        file_result = result[result.file_id == file_id]
        _check_job(file_result, rows, 150, is_outlier=brute_force.shape_outliers)


def csv_dbscan_outlier_job(result, data_dir):
    _check_job(
        result,
        _sql_to_pandas(files_sql.CSV_HEADER_LOAD, data_dir),
        100,
        is_outlier=_is_noise,
    )


def csv_autoencoder_outlier_job(result, data_dir):
    _check_job(
        result,
        _sql_to_pandas(files_sql.CSV_HEADER_LOAD, data_dir),
        100,
        recon_error=brute_force.reconstruction_errors,
        is_outlier=brute_force.reconstruction_outliers,
    )


def csv_cluster_inspection_job(result, data_dir):
    def exceeds_cutoff(points):
        is_extreme = abs(points - points.mean(axis=0)) > 2.288 * points.std(axis=0)
        return (is_extreme & (np.ptp(points, axis=0) > 0)).any(axis=1)

    loaded = _sql_to_pandas(files_sql.CSV_HEADER_LOAD, data_dir)
    distance = _make_neighbor_distance_fn(1)
    _check_job(result, loaded, 100, distance=distance, is_outlier=exceeds_cutoff)
    for _, curve in result.sort_values("curve_position").groupby("cluster_id"):
        assert_array_equal(curve.curve_position, range(len(curve)))
        assert_array_equal(curve.distance, np.sort(curve.distance))


def csv_self_tuned_dbscan_job(result, data_dir):
    def find_knee(points):
        curve = np.sort(core_distance(points))
        return curve[np.argmax(np.linspace(curve[0], curve[-1], len(curve)) - curve)]

    def is_noise(points):
        eps = find_knee(points)
        core_points = points[core_distance(points) <= eps]
        return ~(brute_force.pairwise_distances(points, core_points) <= eps).any(axis=1)

    loaded = _sql_to_pandas(files_sql.CSV_HEADER_LOAD, data_dir)
    core_distance = _make_neighbor_distance_fn(56)
    _check_job(
        result,
        loaded,
        100,
        core_distance=core_distance,
        eps=find_knee,
        is_outlier=is_noise,
    )


def csv_trained_autoencoder_job(result, data_dir):
    _check_job(result, _sql_to_pandas(files_sql.CSV_HEADER_LOAD, data_dir), 100)
    scaled = brute_force.scale(result[XY].values)
    reconstructed = result[["rebuilt_x", "rebuilt_y"]].values
    errors = np.square(scaled - reconstructed).mean(axis=1)
    assert_allclose(result.recon_error, errors, atol=1e-15)
    for indices in result.groupby("cluster_id").indices.values():
        design_matrix = np.column_stack([scaled[indices], np.ones(len(indices))])
        affine_map = np.linalg.lstsq(design_matrix, reconstructed[indices])[0]
        assert_allclose(design_matrix @ affine_map, reconstructed[indices], atol=1e-9)
        assert brute_force.reconstruction_errors(reconstructed[indices]).max() < 1e-18
        cluster_errors = result.recon_error.values[indices]
        assert_array_equal(
            result.is_outlier.values[indices],
            cluster_errors > np.quantile(cluster_errors, 0.999),
        )


def csv_two_detector_job(result, data_dir):
    _check_job(
        result,
        _sql_to_pandas(files_sql.CSV_HEADER_LOAD, data_dir),
        100,
        is_noise=_is_noise,
        is_recon_outlier=brute_force.reconstruction_outliers,
    )


def kmeans_micro_clusters(result, data_dir):
    result, scaled = _with_scaled_points(result, data_dir)
    assert_array_equal(result[["x_scaled", "y_scaled"]], scaled)
    brute_force.assert_kmeans_converged(
        scaled, result.micro_cluster.values, result[CENTER].values, 150
    )


def kmeans_centers_by_k(result, data_dir):
    scaled = brute_force.scale(
        _sql_to_pandas(preparation_sql.MINMAX_SCALE_POINTS, data_dir)[XY].values
    )
    assert set(result.k) == {5, 25, 100, 150}
    for k, fit in result.sort_values("micro_cluster").groupby("k"):
        distances = brute_force.pairwise_distances(scaled, fit[CENTER].values)
        nearest = distances.argmin(axis=1)
        assert_array_equal(fit.micro_cluster, np.unique(nearest))
        assert_array_equal(fit.n_points, np.bincount(nearest))
        assert_allclose(
            fit.cost, np.bincount(nearest, distances.min(axis=1) ** 2), atol=1e-18
        )
        brute_force.assert_kmeans_converged(
            scaled, nearest, fit[CENTER].values[nearest], k
        )


def clustering_stability(result, data_dir):
    result, scaled = _with_scaled_points(result, data_dir)
    for run, k in (("a", 100), ("b", 150)):
        centers = result[[f"center_x_{run}", f"center_y_{run}"]].values
        _check_clusters(
            scaled, result[f"micro_{run}"], centers, result[f"cluster_{run}"], k
        )
    cluster_b_mode = result.groupby("cluster_a").cluster_b.transform(
        lambda b: b.mode().min()
    )
    assert_array_equal(result.is_stable, result.cluster_b == cluster_b_mode)


def cluster_silhouette(result, data_dir):
    exact = _sql_to_pandas(clusters_sql.EXACT_SILHOUETTES, data_dir).sort_values(
        "cluster_id"
    )
    result = result.sort_values("cluster_id")
    assert_array_equal(
        result[["cluster_id", "n_points"]], exact[["cluster_id", "n_points"]]
    )
    assert_allclose(result.silhouette, exact.silhouette, rtol=0, atol=0.02)


def wide_two_level_clustering(result, data_dir):
    vectors = _sql_to_pandas(wide_sql.WIDE_FEATURE_VECTORS, data_dir).sort_values(
        "point_id"
    )
    result = result.sort_values("point_id")
    assert_array_equal(result.point_id, vectors.point_id)
    scaled = np.stack(vectors.scaled_features)
    centers = np.stack(result.center)
    _check_clusters(scaled, result.micro_cluster, centers, result.cluster_id, 100)


def wide_reconstruction_outliers(result, data_dir):
    valid_rows_sql = (
        f"FROM wide_points SEMI JOIN ({wide_sql.WIDE_FEATURE_VECTORS}) USING (point_id)"
    )
    rows = _sql_to_pandas(
        f"{valid_rows_sql} WHERE group_id IS NOT NULL ORDER BY point_id", data_dir
    )
    scaled = brute_force.scale(np.stack(rows.features))
    for indices in rows.groupby("group_id").indices.values():
        errors = brute_force.reconstruction_errors(scaled[indices])
        rows.loc[indices, "recon_error"] = errors
        rows.loc[indices, "threshold"] = np.quantile(errors, 0.999)
    expected = rows[rows.recon_error > rows.threshold]
    assert_allclose(result.sort_values("point_id"), expected[result.columns], rtol=1e-8)


def scatter_plot_sample(result, data_dir):
    rows = _sql_to_pandas(f"WITH {shared_sql.GROUP_POINTS} FROM used", data_dir)
    outliers = _sql_to_pandas(zscores_sql.ADAPTIVE_ZSCORE_OUTLIERS, data_dir)
    rows["is_outlier"] = rows.point_id.isin(outliers.point_id)
    assert result.point_id.is_unique and len(result.merge(rows)) == len(result)
    samples = result.sort_values("point_id").groupby(["group_id", "is_outlier"])
    for (group, is_outlier), stratum in rows.groupby(["group_id", "is_outlier"]):
        sample = samples.get_group((group, is_outlier))
        size = len(stratum) if is_outlier else min(len(stratum), 200)
        assert_array_equal(sample.sample_no, np.arange(size) + 1)
        assert_allclose(sample.weight, len(stratum) / size)
        assert (
            abs(sample[XY].mean() - stratum[XY].mean())
            <= stratum[XY].std(ddof=0) / 2 + 1e-9
        ).all()


def approx_dbscan_noise(result, data_dir):
    bounds = _sql_to_pandas(density_sql.DEFINITE_AND_POSSIBLE_NOISE, data_dir)
    joined = result.merge(bounds)
    assert len(joined) == len(result) == len(bounds)
    assert (
        (joined.sure <= joined.is_noise) & (joined.is_noise <= joined.possible)
    ).all()


def approx_neighbor_quantiles(result, data_dir):
    curves = (
        _sql_to_pandas(density_sql.NEAREST_NEIGHBOR_CURVE, data_dir)
        .dropna()
        .groupby("group_id")
    )
    assert sorted(zip(result.group_id, result.pct)) == [
        (group, pct) for group in sorted(curves.groups) for pct in (50, 75, 90, 95)
    ]
    for row in result.itertuples():
        curve = curves.get_group(row.group_id).distance
        _assert_between_ranks(
            row, row.distance, curve, (row.pct - 2) / 100, (row.pct + 2) / 100
        )


def approx_error_threshold(result, data_dir):
    errors = _sql_to_pandas(reconstruction_sql.RECONSTRUCTION_ERRORS, data_dir).groupby(
        "group_id"
    )
    assert sorted(result.group_id) == sorted(errors.groups)
    for row in result.itertuples():
        group_errors = errors.get_group(row.group_id).recon_error
        _assert_between_ranks(row, row.threshold, group_errors, 0.9988, 0.9992)


def trained_autoencoder_outliers(result, data_dir):
    rows = _sql_to_pandas(f"WITH {shared_sql.GROUP_POINTS} FROM used", data_dir)
    assert (
        len(result.merge(rows)) == len(result)
        and (result.recon_error > result.threshold).all()
    )
    for group, group_rows in rows.groupby("group_id"):
        n_flagged = (result.group_id == group).sum()
        max_flagged = np.ceil((len(group_rows) - 1) / 1000)
        assert (
            n_flagged <= max_flagged
            if group_rows.duplicated(XY).any()
            else n_flagged == max_flagged
        )
    errors = _compute_autoencoder_errors(data_dir, Training())
    errors = errors.assign(
        threshold=errors.groupby("group_id").error.transform("quantile", 0.999)
    )
    expected = errors[errors.error > errors.threshold][
        ["point_id", "error", "threshold"]
    ]
    actual = result.sort_values("point_id")[["point_id", "recon_error", "threshold"]]
    assert_allclose(actual, expected, rtol=1e-8)
    _assert_trained(errors, data_dir)


def autoencoder_training_gap(result, data_dir):
    optimal_fit = _sql_to_pandas(
        reconstruction_sql.LINEAR_AUTOENCODER_FIT, data_dir
    ).sort_values("group_id")
    result = result.sort_values("group_id")
    assert_array_equal(
        result[["group_id", "n_points"]], optimal_fit[["group_id", "n_points"]]
    )
    assert_allclose(result.least_error, optimal_fit.mean_error)
    assert (result.trained_error >= result.least_error).all()
    errors = _compute_autoencoder_errors(data_dir, Training())
    assert_allclose(
        result.trained_error, errors.groupby("group_id").error.mean(), rtol=1e-8
    )
    _assert_trained(errors, data_dir)


@cache
def _compute_autoencoder_errors(data_dir: str, training: Training) -> pd.DataFrame:
    """Train one autoencoder per group and return each point's reconstruction ``error``, sorted by ID."""
    points = inputs.load_scaled_group_points(SparkSession.active(), data_dir)
    models = (
        train_autoencoders(points, GROUP_KEY, training=training).toArrow().to_pandas()
    )
    rows = _sql_to_pandas(
        f"WITH {shared_sql.GROUP_POINTS} FROM used ORDER BY point_id", data_dir
    )
    rows, scaled = rows.merge(models, how="left"), brute_force.scale(rows[XY].values)
    anchor, encoder, decoder = (
        np.stack(rows[name]) for name in ("anchor", "encoder", "decoder")
    )
    reconstructed = anchor + decoder * (scaled * encoder).sum(axis=1, keepdims=True)
    return rows.assign(error=np.square(scaled - reconstructed).mean(axis=1))


def _assert_trained(errors: pd.DataFrame, data_dir: str) -> None:
    untrained = _compute_autoencoder_errors(
        data_dir, Training(epochs=1, learning_rate=0)
    )
    in_large_group = errors.n_points >= 500
    assert (
        errors.error[in_large_group].mean() < untrained.error[in_large_group].mean() / 4
    )


def _make_neighbor_distance_fn(rank: int):
    return lambda points: brute_force.knn_distances(points, rank)


def _sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def _is_noise(points: np.ndarray) -> np.ndarray:
    return brute_force.dbscan_roles(points) == "noise"


def _with_scaled_points(
    result: pd.DataFrame, data_dir: str
) -> tuple[pd.DataFrame, np.ndarray]:
    points = _sql_to_pandas(preparation_sql.MINMAX_SCALE_POINTS, data_dir).sort_values(
        "point_id"
    )
    result = result.sort_values("point_id")
    assert_array_equal(result.point_id, points.point_id)
    return result, brute_force.scale(points[XY].values)


def _check_clusters(scaled, micro_labels, centers, clusters, k) -> None:
    brute_force.assert_kmeans_converged(scaled, micro_labels.values, centers, k)
    assert_array_equal(
        clusters, brute_force.merged_labels(scaled, micro_labels.values, centers, 5)
    )


def _check_job(result: pd.DataFrame, loaded: pd.DataFrame, k: int, **detectors) -> None:
    """Check a job's points, clusters and detector outputs, which are deterministic given its centers."""
    assert_array_equal(result[XY].sort_values(XY), loaded[XY].sort_values(XY))
    scaled = brute_force.scale(result[XY].values)
    _check_clusters(
        scaled, result.micro_cluster, result[CENTER].values, result.cluster_id, k
    )
    for indices in result.groupby("cluster_id").indices.values():
        for name, detector in detectors.items():
            assert_allclose(
                result[name].values[indices], detector(scaled[indices]), atol=1e-16
            )


def _assert_between_ranks(
    row, estimate: float, values: pd.Series, low: float, high: float
) -> None:
    assert row.n_points == len(values)
    assert np.quantile(values, low, method="lower") * (1 - 1e-9) <= estimate
    assert estimate <= np.quantile(values, high, method="higher") * (1 + 1e-9)
