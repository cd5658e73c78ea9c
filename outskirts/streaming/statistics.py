"""Running per-cluster statistics over the feed, and z-score alerts based on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.defaults import AXES, FIXED_CUTOFF, GROUP_KEY
from outskirts.operators.groups import describe_groups, merge_group_stats
from outskirts.operators.running_zscore import HISTORY_SCHEMA, score_against_history
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.sources.versions import UpsertTable
from outskirts.streaming.base import FeedJob
from outskirts.streaming.replay import ReplayJob


class GroupStatistics(FeedJob):
    """Maintain each cluster's count, means, sample standard deviations and bounding box."""

    SCHEMA = (
        "group_id bigint, n_points bigint, mean_x double, mean_y double, stddev_x double, "
        "stddev_y double, min_x double, max_x double, min_y double, max_y double"
    )

    def __init__(self, spark: SparkSession, folder: str, disorder: str | None = None):
        super().__init__(spark, folder, disorder)
        self._table = UpsertTable(spark, f"{folder}/statistics", self.SCHEMA, GROUP_KEY)

    def result(self) -> DataFrame:
        return self._table.read()

    def _process(self, points: MaterializedTable, batch_id: int) -> None:
        existing_df = self._table.read(before=batch_id)
        batch_stats_df = describe_groups(points.frame, GROUP_KEY, AXES).select(
            existing_df.columns
        )
        self._table.upsert(
            merge_group_stats(batch_stats_df, existing_df, GROUP_KEY, AXES), batch_id
        )


class RunningZScoreAlerts(ReplayJob):
    """Flag points that are z-score outliers relative to all earlier points in their cluster."""

    SCHEMA = "point_id bigint, group_id bigint, n_history bigint, max_abs_z double"
    MIN_HISTORY = 30

    def __init__(self, spark: SparkSession, folder: str, step_rows: int = 10**9):
        super().__init__(spark, folder, step_rows)

    def result(self) -> DataFrame:
        alert_paths = [f"{folder}/alerts" for folder in self._step_folders()]
        return self.spark.read.load(alert_paths, "parquet", self.SCHEMA)

    def _advance(
        self, points: DataFrame, day: date, prev_folder: str | None, folder: str
    ) -> None:
        history_paths = [f"{prev_folder}/history"] if prev_folder else []
        history_df = self.spark.read.load(
            history_paths, "parquet", f"group_id bigint, {HISTORY_SCHEMA}"
        )
        scored_df, history_df = score_against_history(
            store(points).frame, history_df, GROUP_KEY, "micros"
        )
        is_outlier = (F.col("n_history") >= self.MIN_HISTORY) & (
            F.col("max_abs_z") > FIXED_CUTOFF
        )
        alerts_df = scored_df.filter(is_outlier).select(
            StructType.fromDDL(self.SCHEMA).names
        )
        alerts_df.write.parquet(f"{folder}/alerts")
        history_df.write.parquet(f"{folder}/history")
