"""Streaming jobs that aggregate the feed by event time (``measured_at``).

Lateness is determined from each point's event and arrival timestamps rather than a watermark, so
results are independent of row order and batch size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import GROUP_KEY
from outskirts.functions.utc import DAY_SECONDS, HOUR_SECONDS, utc_date, utc_hour
from outskirts.operators.zscore import (
    apply_shape_rules,
    fit_shape_rules,
    flag_by_fixed_cutoff,
)
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup
from outskirts.sources.tables import SCHEMAS
from outskirts.sources.versions import UpsertTable, VersionStore
from outskirts.streaming.base import Baseline, FeedJob

MAX_DELAY_SECONDS = DAY_SECONDS


class LatePoints:
    """Side output for points that have a null event time or exceed the allowed lateness."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionStore(
            spark, folder, f"{SCHEMAS['point_feed']}, reason string"
        )

    def divert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's late points to the side output and return the remaining rows."""
        late_df = batch_df.withColumn("reason", self._reason()).filter(
            "reason IS NOT NULL"
        )
        self._table.write(late_df, batch_id)
        return batch_df.filter(self._reason().isNull())

    def read(self) -> DataFrame:
        """Return the rejected points with their ``reason``: ``untimed`` or ``too_late``."""
        return self._table.read_all()

    @staticmethod
    def _reason() -> Column:
        cutoff_micros = F.unix_micros("arrived_at") - MAX_DELAY_SECONDS * 1_000_000
        return F.when(F.isnull("measured_at"), "untimed").when(
            F.unix_micros("measured_at") < cutoff_micros, "too_late"
        )


class HourlyOutlierRates(FeedJob):
    """Compute the outlier rate per cluster and UTC hour using the baseline z-score rules."""

    KEY = ("group_id", "hour_start")
    SCHEMA = (
        "group_id bigint, hour_start timestamp, n_points bigint, n_outliers bigint, "
        "outlier_rate double"
    )

    def __init__(self, baseline: DataFrame, folder: str, disorder: str | None = None):
        super().__init__(baseline.sparkSession, folder, disorder)
        self.baseline = Baseline(baseline)
        self.late_points = LatePoints(self.spark, f"{folder}/late")
        self._rates = UpsertTable(self.spark, f"{folder}/rates", self.SCHEMA, self.KEY)
        self._rules = store(fit_shape_rules(self.baseline.points, GROUP_KEY))

    def result(self) -> DataFrame:
        return self._rates.read()

    def _process(self, points: MaterializedTable, batch_id: int) -> None:
        on_time_df = self.baseline.scale(
            self.late_points.divert(points.frame, batch_id)
        )
        batch_counts_df = (
            apply_shape_rules(on_time_df, self._rules, GROUP_KEY, new_points=True)
            .groupBy("group_id", utc_hour("measured_at").alias("hour_start"))
            .agg(
                F.expr("count(1) AS _points"),
                F.expr("count_if(is_outlier) AS _outliers"),
            )
        )
        cutoff_seconds = F.lit(
            points.metrics["first"] - MAX_DELAY_SECONDS - HOUR_SECONDS
        )
        existing_df = self._rates.read(before=batch_id)
        open_windows_df = existing_df.filter(
            F.col("hour_start") >= F.timestamp_seconds(cutoff_seconds)
        )
        totals_df = batch_counts_df.join(
            open_windows_df, list(self.KEY), "left"
        ).select(
            *self.KEY,
            F.expr("_points + zeroifnull(n_points) AS n_points"),
            F.expr("_outliers + zeroifnull(n_outliers) AS n_outliers"),
        )
        self._rates.upsert(
            totals_df.selectExpr("*", "n_outliers / n_points AS outlier_rate"), batch_id
        )


class DailyOutliers(FeedJob):
    """Detect z-score outliers within each cluster and UTC event date.

    Micro-batches only stage their points. Dates with new points are rescored in full whenever the
    feed reaches a new day and at the end of :meth:`catch_up`. The result contains the latest
    scoring version (``verdict``) for each date.
    """

    POINTS_SCHEMA = (
        "point_id bigint, group_id bigint, measured_on date, x double, y double"
    )
    DATES_SCHEMA = "measured_on date, batch bigint"

    def __init__(self, spark: SparkSession, folder: str, disorder: str | None = None):
        super().__init__(spark, folder, disorder)
        self.late_points = LatePoints(spark, f"{folder}/late")
        self._points = VersionStore(spark, f"{folder}/points", self.POINTS_SCHEMA)
        # For each date, track the batches that contain its points and the last batch scored.
        self._filed = VersionStore(spark, f"{folder}/filed", self.DATES_SCHEMA)
        self._judged = VersionStore(
            spark, f"{folder}/judged", f"{self.DATES_SCHEMA}, verdict bigint"
        )
        outliers_schema = f"{self.POINTS_SCHEMA}, max_abs_z double, verdict bigint"
        self._outliers = VersionStore(spark, f"{folder}/outliers", outliers_schema)
        self._today: int | None = None

    def catch_up(self, stream: DataFrame) -> DataFrame:
        super().catch_up(stream)
        self.judge_changed_dates()
        return self.result()

    def result(self) -> DataFrame:
        scored_dates_df = self._judged.read_all()
        outliers_df = self._outliers.read_all()
        latest_df = scored_dates_df.groupBy("measured_on").agg(
            F.max("verdict").alias("verdict")
        )
        current_df = join_lookup(
            outliers_df, latest_df, ["measured_on", "verdict"], "left_semi"
        )
        return current_df.select(outliers_df.columns).drop("verdict")

    def judge_changed_dates(self) -> None:
        """Recompute and write outliers for each date with new points since it was last scored."""
        staged_dates_df = self._filed.read_all()
        latest_df = staged_dates_df.groupBy("measured_on").agg(
            F.max("batch").alias("batch")
        )
        pending = store(
            latest_df.join(
                self._judged.read_all(), ["measured_on", "batch"], "left_anti"
            )
        )
        if pending.n_rows == 0:
            return
        (min_batch_id,) = (
            staged_dates_df.join(pending.frame, "measured_on", "left_semi")
            .agg(F.min("batch"))
            .first()
        )
        paths = [
            path
            for batch_id, path in self._points.finished().items()
            if batch_id >= min_batch_id
        ]
        points = join_lookup(
            self._points.read_paths(paths), pending, ["measured_on"], "left_semi"
        )

        version_col = (
            F.lit(self._outliers.next_number()).cast("bigint").alias("verdict")
        )
        outliers_df = flag_by_fixed_cutoff(points, [*GROUP_KEY, "measured_on"]).filter(
            "is_outlier"
        )
        self._outliers.write(
            outliers_df.select(*points.columns, "max_abs_z", version_col)
        )
        self._judged.write(pending.frame.select("*", version_col))

    def _process(self, points: MaterializedTable, batch_id: int) -> None:
        on_time_df = self.late_points.divert(points.frame, batch_id)
        dated_df = on_time_df.withColumn("measured_on", utc_date("measured_at"))
        self._points.write(dated_df.drop("measured_at", "arrived_at"), batch_id)
        event_dates_df = dated_df.select("measured_on").distinct()
        self._filed.write(
            event_dates_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

        prev_day, self._today = self._today, points.metrics["last"] // DAY_SECONDS
        if prev_day is not None and self._today > prev_day:
            self.judge_changed_dates()
