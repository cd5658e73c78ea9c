"""Tests for k-means, cluster merging and silhouette scores."""

import numpy as np
import pytest

from outskirts.defaults import GROUP_KEY
from outskirts.operators import keyed_clustering, kmeans, silhouette
from outskirts.operators.keyed_clustering import with_clusters_per_key
from outskirts.operators.merging import (
    Clustering,
    merge_clusters,
    build_merge_history,
    with_clusters,
)
from outskirts.operators.micro_clusters import MAX_CENTERS, Centers, summarize
from outskirts.operators.silhouette import compute_silhouettes
from outskirts.plans.scratch import store
from tests import brute_force
from tests.frames import make_edge_case_groups, column, make_points_df

BLOB_CENTERS = [(0.1, 0.1), (0.9, 0.1), (0.1, 0.9), (0.9, 0.9), (0.5, 0.5)]


def micro_clusters(spark, points, centers):
    centers_df = make_points_df(spark, centers)
    centers = Centers.from_frame(centers_df, "point_id", ["x", "y"])
    return summarize(make_points_df(spark, points), centers)


@pytest.mark.parametrize(
    ("points", "centers", "expected"),
    [
        ([0] * 9 + [2, 5, 9.5], [0, 2, 5, 9.5], [0, 0, 2, 2]),
        ([0, 1, 2], [0, 1, 2], [0, 0, 2]),
        ([0, 3, 5], [0, 2, 5], [0, 0, 2]),
        ([0, 3, 5], [0, 3, 5], [0, 1, 1]),
        ([0, 3, 5], [0, 99, 3, 3, 5], [0, 2, 2]),
        ([4, 4], [0, 3], [1]),
    ],
    ids=[
        "by size",
        "tie",
        "centres at first",
        "other centres",
        "empty centres",
        "too few",
    ],
)
def test_merges_down_to_two_clusters(spark, points, centers, expected):
    clustering = merge_clusters(micro_clusters(spark, points, centers), 2)
    assert clustering.cluster_ids.tolist() == expected


def test_merge_distances_can_decrease(spark):
    points = [(0, 0), (2, 0), (1, 1.8), (10, 0), (12.03, 0)]
    summary = micro_clusters(spark, points, points)
    assert merge_clusters(summary, 3).cluster_ids.tolist() == [0, 0, 0, 3, 4]
    assert column(build_merge_history(spark, summary), "distance", "merge_no")[:2] == [
        2,
        1.8,
    ]


def test_clustering_round_trips_through_dataframe(spark):
    clustering = merge_clusters(
        micro_clusters(spark, [0, 1, 7, 8], [0, 1, 7, 8, 50]), 2
    )
    loaded = Clustering.from_frame(clustering.to_frame(spark).repartition(3))
    assert column(loaded.label(make_points_df(spark, [-1, 60])), "cluster_id") == [0, 2]


def test_recovers_five_blobs(spark):
    rng = np.random.default_rng(0)
    blobs = [
        rng.normal(mean, 0.03, (300 * (n + 1), 2))
        for n, mean in enumerate(BLOB_CENTERS)
    ]
    labeled = with_clusters(make_points_df(spark, *blobs)).toPandas()
    assert (
        labeled.cluster_id.nunique()
        == len(labeled.groupby(["group_id", "cluster_id"]))
        == 5
    )


def test_kmeans_is_independent_of_partitioning(spark):
    points = make_points_df(spark, np.random.default_rng(1).random((5000, 2)))
    fit_a, fit_b = (kmeans.fit_kmeans(points.repartition(n), k=10) for n in (1, 7))
    np.testing.assert_allclose(
        fit_a.centers.positions, fit_b.centers.positions, rtol=1e-12
    )


def test_kmeans_iterates_over_all_points_until_tolerance_is_met(spark):
    points = make_points_df(spark, np.random.default_rng(2).standard_t(2, (5000, 2)))
    fit = kmeans.fit_kmeans(points, k=3, tolerance=1e-4)
    assert fit.sizes.sum() == 5000
    assert fit.savings.sum() <= 1e-4 * fit.costs.sum()


def test_rare_points_get_centers_despite_many_duplicates(spark):
    fit = kmeans.fit_kmeans(
        make_points_df(spark, [0.1] * 50_000 + [0.2, 0.3, 0.4]), k=5
    )
    assert fit.sizes.tolist() == [50_000, 1, 1, 1]


def test_rejects_too_many_centers(spark):
    centers_df = make_points_df(spark, np.arange(MAX_CENTERS + 1))
    with pytest.raises(ValueError, match="more than"):
        Centers.from_frame(centers_df, "point_id", ["x", "y"])


def test_per_key_clustering_matches_separate_runs(session):
    groups = [
        np.random.default_rng(3).standard_t(2, (1500, 2)),
        *make_edge_case_groups(4)[4:],
    ]
    result = with_clusters_per_key(
        make_points_df(session, *groups), GROUP_KEY, k=4, n_clusters=2
    )
    separate_results = [
        with_clusters(make_points_df(session, group), k=4, n_clusters=2)
        for group in groups
    ]
    expected = [
        label for labeled in separate_results for label in column(labeled, "cluster_id")
    ]
    assert column(result, "cluster_id") == expected


def test_per_key_iterations_materialize_only_aggregates(spark, monkeypatch):
    row_counts = []

    def store_spy(df, **metrics):
        stored = store(df, **metrics)
        row_counts.append(stored.n_rows)
        return stored

    monkeypatch.setattr(keyed_clustering, "store", store_spy)
    points = make_points_df(spark, *np.random.default_rng(4).normal(size=(2, 3000, 2)))
    with_clusters_per_key(points, GROUP_KEY, k=3, tolerance=0.002)
    assert len(row_counts) > 3 and max(row_counts) <= 6


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    points = make_points_df(spark, np.random.default_rng(5).normal(size=(3000, 2)))
    with pytest.raises(kmeans.ConvergenceError):
        kmeans.fit_kmeans(points, k=3)
    with pytest.raises(kmeans.ConvergenceError):
        with_clusters_per_key(points, GROUP_KEY, k=3)


def test_silhouette_raises_when_patch_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_PATCHES", 10)
    with pytest.raises(ValueError, match="more than 10"):
        compute_silhouettes(
            make_points_df(spark, *make_edge_case_groups(5)),
            "group_id",
            tolerance=0.001,
        )


def test_silhouette_meets_tight_tolerance_on_overlapping_clusters(spark):
    groups = make_edge_case_groups(5)
    expected = []
    for group in groups:
        intra_dist = brute_force.pairwise_distances(group, group).sum(axis=1) / max(
            len(group) - 1, 1
        )
        means = [
            brute_force.pairwise_distances(group, g).mean(axis=1)
            for g in groups
            if g is not group
        ]
        inter_dist = np.min(means, axis=0)
        expected.append(
            np.mean((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))
            * (len(group) > 1)
        )
    scores = compute_silhouettes(
        make_points_df(spark, *groups), "group_id", tolerance=0.001
    )
    np.testing.assert_allclose(
        column(scores, "silhouette", "group_id"), expected, atol=0.001
    )


def test_silhouette_is_zero_for_single_cluster(spark):
    assert (
        compute_silhouettes(make_points_df(spark, [0, 1, 2]), "group_id")
        .first()
        .silhouette
        == 0
    )
