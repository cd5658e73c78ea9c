"""Tests for closed-form and trained linear autoencoders and their percentile error thresholds."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.operators import autoencoder, reconstruction
from outskirts.operators.autoencoder import Training, train_autoencoders
from outskirts.operators.percentiles import exact_percentile
from outskirts.plans import limits
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.frames import column, make_points_df


def make_correlated_points(seed, n):
    rng = np.random.default_rng(seed)
    return 0.5 + rng.normal(0, 0.15, (n, 1)) * [0.8, -0.6] + rng.normal(0, 0.01, (n, 2))


def test_flags_centered_mean_squared_error_above_interpolated_threshold(spark):
    points = make_points_df(spark, [(-2, 0), (-1, 0), (1, 0), (2, 0), (0, 1)])
    flagged = reconstruction.flag_reconstruction_outliers(points, GROUP_KEY)
    assert_allclose(column(flagged, "recon_error"), [0.02] * 4 + [0.32])
    assert_allclose(column(flagged, "threshold"), 0.3188)
    assert column(flagged, "is_recon_outlier") == [False] * 4 + [True]


def test_collinear_points_have_zero_reconstruction_error(spark):
    line = [(x, 0.1 + x / 3) for x in np.random.default_rng(0).random(500)]
    flagged = reconstruction.flag_reconstruction_outliers(
        make_points_df(spark, line), GROUP_KEY
    )
    assert set(column(flagged, "recon_error")) == {0}
    assert not any(column(flagged, "is_recon_outlier"))


def test_principal_axes_are_horizontal_on_ties_and_follow_sign_convention(spark):
    square = [(0.1, 0.4), (0.1, 0.7), (0.4, 0.4), (0.4, 0.7)]
    lines = [[(0, 0), (0, -1)], [(0, 0), (3, -4)], [(0.1, 0.9), (0.9, 0.1)]]
    groups = [square, [(0.3, 0.7)] * 99, *lines]
    models = reconstruction.fit_principal_axes(
        make_points_df(spark, *groups), GROUP_KEY
    )
    expected = [(1, 0), (1, 0), (0, 1), (-0.6, 0.8), (0.5**0.5, -(0.5**0.5))]
    assert_allclose(column(models, "decoder", "group_id"), expected)


@pytest.mark.parametrize("quantile", [0, 0.37, 0.999, 1])
def test_percentiles_match_numpy(session, quantile):
    rng = np.random.default_rng(1)
    ties = rng.integers(-2, 3, 1001)
    narrow_range = rng.uniform(1.1, 1.2, 700)
    groups = [rng.normal(size=2500), ties, narrow_range, [5], [-1e300, 0, 1e-300]]
    actual = exact_percentile(
        make_points_df(session, *groups), GROUP_KEY, "x", quantile
    )
    expected = [np.quantile(group, quantile) for group in groups]
    assert_allclose(column(actual, "percentile", "group_id"), expected, rtol=1e-12)


@pytest.mark.parametrize(
    ("n_points", "tile_rows"),
    [(18_000, 50_000), (18_000, 6_000), (110_000, 50_000)],
    ids=["one shard", "small tiles", "averaged shards"],
)
def test_trained_autoencoder_is_near_optimal_on_held_out_points(
    spark, n_points, tile_rows
):
    session = spark.newSession()
    session.conf.set(limits.TILE_ROWS_KEY, tile_rows)
    training = make_points_df(session, make_correlated_points(2, n_points))
    held_out = make_correlated_points(3, 2000)
    models = train_autoencoders(training, GROUP_KEY)
    detector = reconstruction.ReconstructionDetector.fit(
        training, GROUP_KEY, models=models
    )

    flagged = detector.flag(make_points_df(session, [*held_out, (0.56, 0.58)]))
    optimal_error = brute_force.reconstruction_errors(held_out).mean()
    assert np.mean(column(flagged, "recon_error")[:-1]) < 1.2 * optimal_error
    *inlier_flags, outlier_flag = column(flagged, "is_recon_outlier")
    assert outlier_flag and sum(inlier_flags) <= 10


def test_training_does_not_depend_on_partitioning(cramped):
    points = make_points_df(
        cramped,
        make_correlated_points(4, 350),
        make_correlated_points(5, 40),
        [(0.2, 0.3)],
    )
    config = Training(epochs=3, shard_rows=100, epochs_between_averages=2)
    single_partition_models, multi_partition_models = (
        train_autoencoders(points.repartition(n), GROUP_KEY, training=config)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_models, multi_partition_models)


def test_single_shard_cluster_is_unaffected_by_averaging_other_clusters(spark):
    points = make_points_df(
        spark, make_correlated_points(6, 100), make_correlated_points(7, 250)
    )
    config = Training(epochs=4, shard_rows=100, epochs_between_averages=2)
    trained_alone, trained_together = (
        train_autoencoders(df, GROUP_KEY, training=config).filter("group_id = 0")
        for df in (points.filter("group_id = 0"), points)
    )
    assert_same_rows(trained_alone, trained_together)


def test_model_replicas_are_averaged_only_for_multi_shard_clusters(spark, monkeypatch):
    averaged_group_ids = []
    original_average = autoencoder._average

    def average_spy(replicas, keys):
        averaged_group_ids.append(column(replicas, "group_id", "group_id"))
        return original_average(replicas, keys)

    monkeypatch.setattr(autoencoder, "_average", average_spy)
    points = make_points_df(
        spark, *(make_correlated_points(n, n) for n in (1, 100, 101, 7))
    )
    points = points.withColumn("group_id", F.expr("nullif(group_id, 3)"))
    config = Training(epochs=4, shard_rows=100, epochs_between_averages=2)
    models = train_autoencoders(points, GROUP_KEY, training=config)
    assert column(models, "n_points", "group_id") == [1, 100, 101]
    assert averaged_group_ids == [[2, 2], [2, 2]]


@pytest.mark.parametrize(("n_clusters", "size"), [(3000, 2), (30, 40_000)])
def test_models_and_rows_per_training_call_are_bounded(
    spark, monkeypatch, n_clusters, size
):
    original_train = autoencoder.train

    def train_with_size_check(architecture, states, datasets, *args):
        if len(states) > 256 or sum(map(len, datasets)) > 700_000:
            raise MemoryError("Too much is trained at once.")
        return original_train(architecture, states, datasets, *args)

    monkeypatch.setattr(autoencoder, "train", train_with_size_check)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2**28)
    points = make_points_df(
        session, *make_correlated_points(9, n_clusters * size).reshape(-1, size, 2)
    )
    models = train_autoencoders(points, GROUP_KEY, training=Training(epochs=1))
    assert column(models, "n_points", "group_id") == [size] * n_clusters


def test_outliers_are_stable_when_input_crosses_shard_size_limit(spark):
    points = make_points_df(spark, make_correlated_points(8, Training.shard_rows + 1))
    eval_points = points.filter(f"point_id < {Training.shard_rows}")

    def detect_outlier_ids(training_points):
        models = train_autoencoders(training_points, GROUP_KEY)
        detector = reconstruction.ReconstructionDetector.fit(
            eval_points, GROUP_KEY, models=models
        )
        return set(
            column(detector.flag(eval_points).filter("is_recon_outlier"), "point_id")
        )

    assert len(detect_outlier_ids(eval_points) & detect_outlier_ids(points)) >= 49


def test_rejects_layer_widths_that_do_not_match_input(spark):
    with pytest.raises(ValueError, match="layers"):
        train_autoencoders(
            make_points_df(spark, [0]), GROUP_KEY, training=Training(widths=(1, 3))
        )
