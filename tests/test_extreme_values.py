"""Tests for standard deviations of values whose squares overflow or underflow a double."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.operators.groups import describe_groups, merge_group_stats
from outskirts.operators.zscore import with_zscores
from outskirts.queries import (
    preparation,
    preparation_sql,
    streams,
    streams_sql,
    wide,
    wide_sql,
    zscores,
    zscores_sql,
)
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql
from tests.frames import column, make_points_df

EXPECTED_SQL = {
    zscores.fixed_zscore_outliers: zscores_sql.FIXED_ZSCORE_OUTLIERS,
    zscores.group_zscores: zscores_sql.GROUP_ZSCORES,
    zscores.zscore_cutoff_sweep: zscores_sql.ZSCORE_CUTOFF_SWEEP,
    wide.wide_zscore_outliers: wide_sql.WIDE_ZSCORE_OUTLIERS,
    preparation.group_drift_report: preparation_sql.GROUP_DRIFT_REPORT,
    streams.stream_daily_outliers: streams_sql.STREAM_DAILY_OUTLIERS,
    streams.stream_running_zscore: streams_sql.STREAM_RUNNING_ZSCORE,
    streams.stream_group_statistics: streams_sql.STREAM_GROUP_STATISTICS,
}
# Dividing by this factor keeps the squares from overflowing, so plain SQL can compute expected results.
SCALE_FACTOR = 2.0**130
X_SCALED_COLUMNS = {"x", "feature_value", "mean_x", "stddev_x", "min_x", "max_x"}


def write_tables(folder, scale):
    """Write two groups of 40 points, with one point at x = 1e160, dividing every x by ``scale``."""
    positions = np.random.default_rng(0).normal(size=(80, 2))
    positions[70, 0] = 1e160
    points = [(n, n % 2, x / scale, y) for n, (x, y) in enumerate(positions.tolist())]
    times = [datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=n) for n in range(80)]
    rows = {
        "group_points": points,
        "wide_points": [(n, group, [x] * 8) for n, group, x, _ in points],
        "point_feed": [(*point, time, time) for point, time in zip(points, times)],
    }
    return odd_tables.write(folder, rows)


def test_queries_handle_extreme_value_without_overflow(spark, tmp_path_factory):
    extreme_dir, scaled_dir = (
        write_tables(tmp_path_factory.mktemp("extreme"), scale)
        for scale in (1, SCALE_FACTOR)
    )

    def run_and_rescale(query):
        result = query(spark, extreme_dir)
        scaled = {
            name: F.col(name) / SCALE_FACTOR
            for name in X_SCALED_COLUMNS.intersection(result.columns)
        }
        return result.withColumns(scaled).toArrow()

    with ThreadPoolExecutor(4) as pool:
        for query, result in zip(EXPECTED_SQL, pool.map(run_and_rescale, EXPECTED_SQL)):
            near_zero = query in (zscores.group_zscores, preparation.group_drift_report)
            assert result.num_rows > 0
            assert_same_rows(
                result, run_sql(EXPECTED_SQL[query], scaled_dir), atol=1e-9 * near_zero
            )


def test_zscores_are_scale_invariant_at_extreme_magnitudes(spark):
    values = np.array([-1, 1, 1, 1, 0.5, 0])
    groups = [
        values * scale for scale in (1e-280, 1e-160, 1e-100, 1, 1e100, 1e160, 1.7e308)
    ]
    scores = column(with_zscores(make_points_df(spark, *groups), GROUP_KEY), "z_x")
    expected = (values - values.mean()) / values.std(ddof=1)
    assert scores == pytest.approx(np.tile(expected, len(groups)), rel=1e-12)


def test_merged_group_stats_match_full_aggregation(spark):
    points = make_points_df(spark, [1, 1e160, 3, -1e300], [0.1] * 5, [2, 7], [4])
    new_stats, existing_stats, expected = (
        describe_groups(points.filter(predicate), GROUP_KEY, ["x"]).drop("pop_stddev_x")
        for predicate in ("point_id % 2 = 1", "point_id % 2 = 0", "true")
    )
    assert_same_rows(
        merge_group_stats(new_stats, existing_stats, GROUP_KEY, ["x"]), expected, atol=0
    )
