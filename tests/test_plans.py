"""Tests for skew handling, partitioning, scratch storage and physical query plans."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.operators.density import with_roles
from outskirts.operators.zscore import flag_by_shape
from outskirts.plans import limits, scratch
from outskirts.plans.bundles import map_bundles
from outskirts.plans.ordering import with_row_number, with_prefix_sums
from outskirts.plans.skew import KeySalter, join_lookup
from outskirts.plans.tiling import Tiling
from outskirts.queries import clusters, zscores
from outskirts.sources.csv_points import with_point_ids
from tests.comparing import assert_same_rows
from tests.frames import make_edge_case_groups, make_points_df


@pytest.fixture
def skewed(cramped):
    """Return 3,000 rows in which hot keys 0 and 1 each account for about a third."""
    return cramped.range(3000).selectExpr(
        "id", "if(id % 3 < 2, id % 3, id % 97) AS key"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(cramped, skewed, how):
    lookup = cramped.range(1, 60).selectExpr("id AS key", "id * 2 AS value")
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(
        joined
    ) and "BroadcastHashJoin" in get_executed_plan(joined)
    assert_same_rows(joined, skewed.join(lookup, "key", how))


def test_lookup_with_few_wide_rows_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES_KEY, 10_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = session.range(5).selectExpr(
        "id", "transform(sequence(1, 999), i -> rand()) AS noise"
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookup(session.range(9), lookup, ["id"])
    )


def test_lookup_join_spreads_hot_keys_across_partitions(cramped, skewed):
    joined = join_lookup(skewed, cramped.range(60).toDF("key"), ["key"])
    assert (
        largest(joined.withColumn("task", F.spark_partition_id()), "task", "key") < 1000
    )


def test_salting_bounds_shard_size_and_joins_each_row_once(cramped, skewed):
    salter = KeySalter(skewed, ["key"], max_rows=100)
    salted = salter.deal(skewed, by=["id"])
    lookup = cramped.range(97).toDF("key")
    assert largest(salted, "key", "_shard") < 150
    joined = salted.join(salter.copy(lookup), ["key", "_shard"])
    assert_same_rows(joined.select("id", "key"), skewed)


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_sums_and_row_numbers_match_window_functions(skewed, keys):
    df = skewed.selectExpr("*", "id % 7 AS amount")
    window = Window.partitionBy(*keys).orderBy("amount", "id")
    expected = df.withColumn(
        "amount_before", F.sum("amount").over(window) - F.col("amount")
    )
    assert_same_rows(with_prefix_sums(df, keys, ["amount", "id"], ["amount"]), expected)
    expected = df.withColumn("place", F.row_number().over(window).cast("bigint"))
    assert_same_rows(
        with_row_number(df, keys, ["amount", "id"], "place", start=1), expected
    )


def test_key_is_never_split_across_bundles(skewed):
    def count_by_key(bundle: pa.Table) -> pa.Table:
        return bundle.group_by("key").aggregate([("id", "count")])

    counts = map_bundles(skewed, ["key"], count_by_key, ["key"], "id_count bigint")
    assert_same_rows(counts, skewed.groupBy("key").agg(F.count("id").alias("id_count")))


def test_tile_size_is_bounded_regardless_of_point_distribution(cramped):
    multiscale = (
        np.random.default_rng(0).normal(size=(3000, 2))
        * np.logspace(-12, 0, 3000)[:, None]
    )
    points = make_points_df(cramped, multiscale, *make_edge_case_groups(12))
    positions = points.selectExpr("group_id", "x AS _x", "y AS _y").distinct()
    assert (
        largest(
            Tiling.fit(positions, GROUP_KEY).with_home_tile(positions),
            "group_id",
            "_tile",
        )
        <= 100
    )


def test_points_in_dense_cells_are_not_shuffled_or_materialized(cramped):
    roles = with_roles(make_points_df(cramped, [0.5] * 5000 + [0.53, 0.9]), GROUP_KEY)
    materialized = (
        cramped.read.schema("point_id bigint").parquet(*roles.inputFiles()).dropna()
    )
    assert sorted(row.point_id for row in materialized.collect()) == [5000, 5001]


def test_results_are_complete_after_task_retries(cramped):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    points = make_points_df(cramped, *make_edge_case_groups(13)).coalesce(3)
    flaky_points = points.mapInArrow(fail_first_attempt, points.schema)
    assert scratch.store(flaky_points).n_rows == points.count()
    assert (
        with_point_ids(flaky_points).frame.select("point_id").distinct().count()
        == points.count()
    )
    assert_same_rows(
        flag_by_shape(flaky_points, GROUP_KEY),
        flag_by_shape(points, GROUP_KEY),
        atol=1e-9,
    )


def test_scoring_avoids_shuffle_and_pushes_down_filters(spark, odd_dir):
    plan = get_executed_plan(zscores.adaptive_zscore_outliers(spark, odd_dir))
    assert "Exchange hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(x)" in plan


def test_top_outliers_applies_partial_limit_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(zscores.top_outliers_per_group(spark, odd_dir))
    assert "row_number(), 20, Partial" in plan


def test_labeling_evaluates_nearest_center_udf_once(spark, odd_dir):
    assert (
        get_executed_plan(clusters.merged_cluster_labels(spark, odd_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_scratch_scope_in_shared_dir_deletes_only_its_own_files(
    spark, monkeypatch, tmp_path
):
    session = spark.newSession()
    monkeypatch.setattr(
        session.conf, "get", {scratch.CHECKPOINT_DIR: str(tmp_path)}.get
    )
    unscoped = scratch.store(session.range(3))
    with scratch.scratch_scope(session):
        scope_dir = Path(scratch.new_scratch_path(session)).parent
        assert scope_dir.is_dir() and scope_dir.parent == tmp_path
    assert not scope_dir.exists()
    assert unscoped.frame.count() == unscoped.n_rows == 3


def test_non_local_master_requires_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", {}.get)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_scratch_path(session)
