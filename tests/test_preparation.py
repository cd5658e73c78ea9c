"""Tests for data cleaning, min-max scaling and group summary statistics."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.operators.cleaning import drop_incomplete, filter_valid_points
from outskirts.operators.groups import describe_groups
from outskirts.operators.scaling import Bounds, with_scaled, with_scaled_per_key
from tests.frames import column, make_points_df


def test_infinite_values_are_complete_but_invalid(spark):
    rows = [
        (0, 1.0, 2.0, "a"),
        (1, inf, 2.0, "a"),
        (2, nan, 2.0, "a"),
        (3, 1.0, 2.0, None),
    ]
    df = spark.createDataFrame(rows, "point_id int, x double, y double, note string")
    assert column(drop_incomplete(df), "point_id") == [0, 1]
    assert column(drop_incomplete(df, ["x", "y"]), "point_id") == [0, 1, 3]
    assert column(filter_valid_points(df), "point_id") == [0, 3]
    assert column(filter_valid_points(df, keys=["note"]), "point_id") == [0]


def test_constant_axis_scales_to_zero_and_round_trips(spark):
    points = make_points_df(spark, [(0, 7), (5, 7), (10, 7)])
    bounds = Bounds.fit(points)
    scaled = bounds.scale(points)
    assert column(scaled, "x_scaled") == [0, 0.5, 1]
    assert column(scaled, "y_scaled") == [0, 0, 0]
    for axis in "xy":
        restored = scaled.withColumn(
            "back", bounds.unscale(axis, F.col(f"{axis}_scaled"))
        )
        assert column(restored, "back") == column(points, axis)


def test_scaling_extreme_range_does_not_overflow(spark):
    scaled = with_scaled(make_points_df(spark, [-1.7e308, 0, 1.7e308]))
    assert column(scaled, "x_scaled") == [0, 0.5, 1]


def test_points_outside_fitted_bounds_are_not_clipped(spark):
    bounds = Bounds.fit(make_points_df(spark, [0, 10]))
    assert column(bounds.scale(make_points_df(spark, [-5, 30])), "x_scaled") == [
        -0.5,
        3,
    ]


@pytest.mark.parametrize("ends", [(1.5, 2.5), (None, None)])
def test_bounds_round_trip_through_dataframe(spark, ends):
    bounds = Bounds({"x": ends, "y": ends})
    assert Bounds.from_frame(bounds.to_frame(spark)) == bounds


def test_per_key_scaling_uses_separate_bounds(spark):
    points = make_points_df(spark, [0, 1, 4], [100, 300], [9]).drop(
        "x_scaled", "y_scaled"
    )
    assert column(with_scaled_per_key(points, GROUP_KEY), "x_scaled") == [
        0,
        0.25,
        1,
        0,
        1,
        0,
    ]


def test_constant_values_have_zero_stddev_across_partitions(spark):
    points = make_points_df(spark, [0.1] * 1001, [0.7]).repartition(7)
    stats = describe_groups(points, GROUP_KEY, ["x"])
    assert column(stats, "mean_x", "group_id") == [0.1, 0.7]
    assert column(stats, "stddev_x", "group_id") == [0, None]
    assert column(stats, "pop_stddev_x", "group_id") == [0, 0]
