"""Tests for DBSCAN roles and labels, and for distances to a cluster's dense regions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.operators import density
from outskirts.operators.dense_regions import DenseRegions, noise_with_distance
from outskirts.operators.density_labels import with_density_labels
from outskirts.plans import limits, neighborhoods, sharded_neighborhoods
from outskirts.plans.bundles import map_bundles
from outskirts.plans.scratch import store
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.frames import make_edge_case_groups, column, make_points_df


def compute_point_roles(points, eps, min_samples):
    return column(density.with_roles(points, GROUP_KEY, eps, min_samples), "point_role")


def labels(points, eps, min_samples):
    return column(
        with_density_labels(points, GROUP_KEY, eps, min_samples), "density_label"
    )


def test_neighborhoods_include_boundary_and_duplicates_but_not_other_groups(spark):
    points = make_points_df(spark, [0, 1, 2, 5], [1.5], [0, 0, 0])
    assert compute_point_roles(points, 1, 3) == [
        "border",
        "core",
        "border",
        "noise",
        "noise",
        *["core"] * 3,
    ]


@pytest.mark.parametrize(("eps", "min_samples"), [(0.035, 57), (1 / 64, 5)])
def test_roles_match_brute_force(session, eps, min_samples):
    groups = make_edge_case_groups(6)
    expected = np.concatenate(
        [brute_force.dbscan_roles(group, eps, min_samples) for group in groups]
    )
    assert (
        compute_point_roles(make_points_df(session, *groups), eps, min_samples)
        == expected.tolist()
    )


def test_parameter_sweep_matches_brute_force(session):
    groups = make_edge_case_groups(7)
    radii = [0.002, 0.03, 5]
    sample_counts = [300, 1, 9]
    points = make_points_df(session, *groups)
    sweep_df = density.with_roles_by_setting(points, GROUP_KEY, radii, sample_counts)
    by_setting = (
        sweep_df.toPandas().sort_values("point_id").groupby(["eps", "min_samples"])
    )
    assert len(by_setting) == 9
    for setting, rows in by_setting:
        expected = np.concatenate(
            [brute_force.dbscan_roles(group, *setting) for group in groups]
        )
        np.testing.assert_array_equal(rows.point_role, expected)


@pytest.mark.parametrize("sample_counts", [[5, 57], [9, 300]], ids=["tiles", "shards"])
def test_subset_roles_match_full_sweep(session, sample_counts):
    points = make_points_df(session, *make_edge_case_groups(8))
    points = points.union(points.where("point_id % 50 = 0"))
    sizes = points.groupBy(*GROUP_KEY).agg(F.expr("count(1) AS n_points"))
    sizes = store(sizes, largest=F.max("n_points"))
    predicate = "point_id % 7 = 0"
    settings = (GROUP_KEY, [0.004, 0.035], sample_counts)
    subset_roles = density.with_roles_by_setting(
        points.where(predicate), *settings, among=points, sizes=sizes, read_once=True
    )
    assert_same_rows(
        subset_roles, density.with_roles_by_setting(points, *settings).where(predicate)
    )


def test_approximate_noise_flags_are_within_exact_bounds_and_plan_independent(
    spark, cramped
):
    rng = np.random.default_rng(14)
    angles = rng.uniform(0, 2 * np.pi, 150)
    radii = rng.uniform(0.03, 0.09, (150, 1))
    ring = radii * np.column_stack([np.cos(angles), np.sin(angles)])
    points = np.concatenate([rng.uniform(-0.005, 0.005, (1500, 2)), ring])
    flagged = density.flag_noise(make_points_df(cramped, points), GROUP_KEY, slack=0.05)
    definite, possible = (
        brute_force.dbscan_roles(points, 0.035 * scale) == "noise"
        for scale in (1.05, 0.95)
    )
    flags = np.array(column(flagged, "is_noise"))
    assert definite.any() and ((definite <= flags) & (flags <= possible)).all()
    single_tile_df = density.flag_noise(
        make_points_df(spark, points), GROUP_KEY, slack=0.05
    )
    assert column(single_tile_df, "is_noise") == flags.tolist()


def test_large_min_samples_keeps_task_size_bounded_and_labels_correct(
    spark, monkeypatch
):
    session, sizes = spark.newSession(), []
    session.conf.set(limits.TILE_ROWS_KEY, 100)

    def map_bundles_spy(df, keys, *args):
        sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0)
        return map_bundles(df, keys, *args)

    for plan in (neighborhoods, sharded_neighborhoods):
        monkeypatch.setattr(plan, "map_bundles", map_bundles_spy)
    rng = np.random.default_rng(15)
    blobs = [rng.normal(mean, 0.06, (1300, 2)) for mean in (0, 0.3)]
    group = np.concatenate([*blobs, np.full((320, 2), 0.6)])
    expected = brute_force.density_labels(group, 0.05, 300).tolist()
    assert labels(make_points_df(session, group, [0.5]), 0.05, 300) == [*expected, -1]
    assert set(expected) == {-1, 0, 1, 2} and max(sizes) < 300


def test_preserves_string_keys_and_extra_columns(spark):
    extra_columns = {
        "group_id": F.concat(F.lit("g"), "group_id"),
        "at": F.timestamp_seconds("point_id"),
        "tags": F.create_map(F.lit("id"), "point_id"),
    }
    points = make_points_df(spark, [0, 1, 2, 5], [1.5]).withColumns(extra_columns)
    flagged = density.flag_noise(points, GROUP_KEY, 1, 3)
    assert flagged.drop("is_noise").orderBy("point_id").collect() == points.collect()
    assert column(flagged, "is_noise") == [False, False, False, True, True]


def test_rejects_invalid_eps(spark):
    with pytest.raises(ValueError, match="eps"):
        density.with_roles(make_points_df(spark, [0]), GROUP_KEY, eps=0)


def test_shared_border_point_does_not_merge_components(spark):
    assert labels(make_points_df(spark, [-2, -1.5, -1, 0, 1, 1.5, 2]), 1, 4) == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_labels_match_brute_force(session):
    groups = make_edge_case_groups(8)
    expected = np.concatenate(
        [brute_force.density_labels(group, 0.008, 4) for group in groups]
    )
    assert labels(make_points_df(session, *groups), 0.008, 4) == expected.tolist()


def test_long_chain_forms_one_component_across_regions(spark):
    chain = np.random.default_rng(9).permutation(np.arange(-2000, 2000) * 0.9)
    assert labels(make_points_df(spark, [*chain, 5000, 5001]), 1, 2) == [0] * 4000 + [
        1,
        1,
    ]


def test_searches_dense_cells_when_corner_check_is_inconclusive(spark):
    def make_cell_pair(tip_height):
        left = [(0.4, 0.01), (0.4, 0.65), (0.5, 0.33 + tip_height)]
        return left + [(1.59, 0.01), (1.59, 0.65), (1.49, 0.33 - tip_height)]

    points = make_points_df(spark, make_cell_pair(0), make_cell_pair(0.1))
    assert labels(points, 1, 3) == [0] * 6 + [0, 0, 0, 1, 1, 1]


def test_pruning_dense_region_interior_preserves_distances(cramped):
    rng = np.random.default_rng(10)
    dense_points = rng.uniform(0.47, 0.51, (6000, 2))
    outliers = 0.5 + rng.choice([-1, 1], (40, 2)) * rng.uniform(0.07, 3, (40, 2))
    assert (
        DenseRegions.of(make_points_df(cramped, dense_points), GROUP_KEY).rim.n_rows
        < 4000
    )
    noise = noise_with_distance(
        make_points_df(cramped, [*dense_points, *outliers]), GROUP_KEY
    )
    assert (
        column(noise, "distance")
        == brute_force.pairwise_distances(outliers, dense_points).min(axis=1).tolist()
    )
