"""Tests for k-nearest-neighbor distances, k-distance curves, knees and closest pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outskirts.defaults import AXES, GROUP_KEY
from outskirts.operators import neighbors
from outskirts.plans import limits
from outskirts.plans.scratch import store
from tests import brute_force
from tests.frames import make_edge_case_groups, column, make_points_df
from tests.reading import count_input_rows


@pytest.mark.parametrize(("rank", "expected"), [(1, [1, 1, 2, 4]), (2, [2, 3, 3, 6])])
def test_distance_curve_is_sorted_and_excludes_self_matches(spark, rank, expected):
    distances = neighbors.compute_knn_distances(
        make_points_df(spark, [7, 0, 3, 1]), GROUP_KEY, rank
    )
    curve = neighbors.build_distance_curve(distances, GROUP_KEY)
    assert column(curve, "distance", "curve_position") == expected


@pytest.mark.parametrize("rank", [1, 150])
def test_knn_distances_match_brute_force(session, rank):
    groups = make_edge_case_groups(11)
    actual = neighbors.compute_knn_distances(
        make_points_df(session, *groups), GROUP_KEY, rank
    )
    expected = np.concatenate(
        [brute_force.knn_distances(group, rank) for group in groups]
    )
    np.testing.assert_array_equal(
        np.array(column(actual, "distance"), dtype=float), expected
    )


def test_second_search_pass_avoids_full_rescan(spark):
    session = spark.newSession()
    rng = np.random.default_rng(15)
    session.conf.set(limits.TILE_ROWS_KEY, 10_000)
    groups = [rng.random((16_000, 2)), *rng.random((8, 2000, 2)), [0, 0]]
    points = store(make_points_df(session, *groups))
    n_read = count_input_rows(
        spark, lambda: store(neighbors.compute_knn_distances(points.frame, GROUP_KEY))
    )
    assert 3 * points.n_rows < n_read < 5 * points.n_rows


def test_tile_is_searched_when_its_boundary_points_have_zero_distance(cramped):
    # The points are distinct, but their squared distances underflow to zero.
    tiny_offsets = np.arange(150) * 1e-200
    group = np.column_stack(
        [[*tiny_offsets, 0.1, *np.linspace(0.5, 1, 149)], np.zeros(300)]
    )
    actual = neighbors.compute_knn_distances(make_points_df(cramped, group), GROUP_KEY)
    assert column(actual, "distance") == brute_force.knn_distances(group, 1).tolist()


def test_knn_preserves_rows_with_duplicate_or_null_ids(spark):
    ids = F.expr("CASE WHEN point_id < 3 THEN 0 WHEN point_id = 4 THEN 4 END")
    points = make_points_df(spark, [1, 1, 3, 7], [2]).withColumn("point_id", ids)
    actual = (
        neighbors.compute_knn_distances(points, GROUP_KEY).orderBy("distance").collect()
    )
    assert actual == [(4, 1, None), (0, 0, 0), (0, 0, 0), (0, 0, 2), (None, 0, 4)]
    assert neighbors.compute_knn_distances(points.filter("x < 0"), GROUP_KEY).isEmpty()


@pytest.mark.parametrize(
    "tile_rows", [500, 20_000], ids=["wide brackets", "narrow brackets"]
)
def test_estimated_curve_is_within_rank_error_bounds(spark, monkeypatch, tile_rows):
    rng = np.random.default_rng(12)
    group = np.concatenate(
        [rng.random((40_000, 2)), np.repeat(rng.random((50, 2)), 200, axis=0)]
    )
    exact = column(
        neighbors.compute_knn_distances(make_points_df(spark, group), GROUP_KEY),
        "distance",
    )
    if tile_rows > 500:
        monkeypatch.delattr(neighbors, "search_among")
    session = spark.newSession()
    percentiles = np.array([10, 21, 50, 95])
    session.conf.set(limits.TILE_ROWS_KEY, tile_rows)
    curve = neighbors.estimate_curve(
        make_points_df(session, group), GROUP_KEY, percentiles.tolist()
    )
    estimates = column(curve, "distance", "pct")
    assert (np.percentile(exact, percentiles - 2, method="lower") <= estimates).all()
    assert (estimates <= np.percentile(exact, percentiles + 2, method="higher")).all()


def test_finds_knee_of_distance_curve(spark):
    points = make_points_df(spark, [0, 1, 2, 4, 6, 30, 90], [5], [0, 0])
    knees = neighbors.find_curve_knees(
        neighbors.compute_knn_distances(points, GROUP_KEY), GROUP_KEY
    )
    assert sorted(map(tuple, knees.collect())) == [(0, 7, 2, 60), (2, 2, 0, 0)]


def test_knee_detection_scans_twice_and_sorts_once(spark):
    df = spark.range(5000).selectExpr(
        "id AS point_id", "id % 5 AS key", "sqrt(id) AS distance"
    )
    distances = store(df)
    n_read = count_input_rows(
        spark, lambda: neighbors.find_curve_knees(distances.frame, ["key"]).collect()
    )
    assert n_read // distances.n_rows == 2
    knees = neighbors.find_curve_knees(distances.frame, ["key"])
    assert knees._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_knee_detection_counts_duplicate_and_null_ids_but_skips_null_keys_and_distances(
    session,
):
    large_group_rows = [(n % 3 or None, 0, 1.0 if n < 290 else 5.0) for n in range(300)]
    edge_case_rows = [
        (1, None, 1.0),
        (2, None, 2.0),
        (3, 1, None),
        (4, 2, 3.0),
        (4, 2, 3.0),
        (5, 2, None),
    ]
    schema = "point_id bigint, group_id bigint, distance double"
    distances = session.createDataFrame(large_group_rows + edge_case_rows, schema)
    knees = neighbors.find_curve_knees(distances, GROUP_KEY)
    assert sorted(knees.collect()) == [(0, 300, 1, 5), (2, 2, 3, 3)]
    assert neighbors.find_curve_knees(
        distances.filter("group_id = 1"), GROUP_KEY
    ).isEmpty()


@pytest.mark.parametrize(
    ("positions", "expected"),
    [([50, 8, 0, 9, 1, 7], [(1, 3, 1)]), ([3, 5, 4, 5, 5], [(1, 3, 0)]), ([3], [])],
    ids=["ties", "same position", "alone"],
)
def test_closest_pair_breaks_ties_by_lowest_ids(spark, positions, expected):
    pair = neighbors.find_closest_pair(
        make_points_df(spark, positions), "point_id", AXES
    )
    assert list(map(tuple, pair.collect())) == expected
