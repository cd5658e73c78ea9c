"""Tests for the z-score outlier detectors."""

import numpy as np
import pytest

from outskirts.defaults import GROUP_KEY
from outskirts.operators import zscore
from outskirts.operators.reports import build_outlier_report, downsample_for_plot
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.frames import make_edge_case_groups, column, make_points_df


def get_outlier_ids(flagged):
    return column(flagged.filter("is_outlier"), "point_id")


def test_shape_rule_uses_sample_stddev_and_fixed_rule_uses_population_stddev(spark):
    points = make_points_df(spark, [(0, 0)] * 6 + [(1, 1)])
    assert get_outlier_ids(zscore.flag_by_shape(points, GROUP_KEY)) == []
    assert get_outlier_ids(zscore.flag_by_fixed_cutoff(points, GROUP_KEY)) == [6]


@pytest.mark.parametrize(
    ("last", "cutoff"),
    [((1, 0.5), 3), ((0.5, 1), 2.28), ((0.85, 0.5), 2.28), ((1, 0), 2.28)],
    ids=["wide", "tall", "ratio exactly 1.7", "no height"],
)
def test_higher_cutoff_applies_only_above_aspect_ratio_threshold(spark, last, cutoff):
    flagged = zscore.flag_by_shape(
        make_points_df(spark, [(0, 0)] * 9 + [last]), GROUP_KEY
    )
    assert set(column(flagged, "cutoff")) == {cutoff}
    assert get_outlier_ids(flagged) == ([] if cutoff == 3 else [9])


def test_outlier_flags_match_brute_force(session):
    groups = make_edge_case_groups(1) + make_edge_case_groups(2)
    flagged = zscore.flag_by_shape(make_points_df(session, *groups), GROUP_KEY)
    expected = np.concatenate([brute_force.shape_outliers(group) for group in groups])
    assert column(flagged, "is_outlier") == expected.tolist()


def test_cluster_without_rule_has_no_outliers(spark):
    rules = zscore.fit_shape_rules(make_points_df(spark, [0, 1, 2]), GROUP_KEY)
    flagged = zscore.apply_shape_rules(
        make_points_df(spark, [50], [50]), rules, GROUP_KEY
    )
    assert column(flagged, "is_outlier") == [True, False]


def test_iterative_trimming_detects_masked_outliers(spark):
    points = make_points_df(spark, [0, 1] * 10 + [30, 1000, 100_000])
    trimmed = zscore.trim_outliers_iteratively(points, GROUP_KEY, n_rounds=4)
    assert column(trimmed, "removed_in_round") == [None] * 20 + [3, 2, 1]


def test_report_includes_clusters_without_outliers(spark):
    flagged = zscore.flag_by_shape(
        make_points_df(spark, [1, 2], [0] * 9 + [5]), GROUP_KEY
    )
    rows = build_outlier_report(flagged, GROUP_KEY, ["x"]).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0, None), (1, 1, 1, 5.0)]


def test_plot_sample_does_not_depend_on_row_order(spark):
    flagged = zscore.flag_by_shape(
        make_points_df(spark, *make_edge_case_groups(3)), GROUP_KEY
    )
    shuffled = flagged.repartition(5, "y").sortWithinPartitions("x")
    assert_same_rows(
        downsample_for_plot(flagged, GROUP_KEY, 20),
        downsample_for_plot(shuffled, GROUP_KEY, 20),
    )
