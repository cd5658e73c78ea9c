"""Alerts for incoming points that are outliers relative to their cluster's static baseline.

The stream is stateless. Each micro-batch is scored as a static DataFrame, so skewed clusters are
detected per batch. New alerts are deduplicated against those already written.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from outskirts.defaults import EPS, GROUP_KEY, POINT_ID
from outskirts.operators.dense_regions import DenseRegions
from outskirts.operators.density import with_roles
from outskirts.operators.reconstruction import ReconstructionDetector
from outskirts.operators.zscore import apply_shape_rules, fit_shape_rules
from outskirts.plans.scratch import scratch_scope, store
from outskirts.sources.versions import VersionStore
from outskirts.streaming.base import Baseline, StreamJob

POINT_SCHEMA = "point_id bigint, group_id bigint, x double, y double"


class _AlertJob(StreamJob):
    """Base class for jobs that append each micro-batch's alerts, exactly once per outlier."""

    SCHEMA: str

    def __init__(self, baseline: DataFrame, folder: str):
        super().__init__(baseline.sparkSession, folder)
        self.baseline = Baseline(baseline)
        self._schema = StructType.fromDDL(f"{self.SCHEMA}, arrived_second bigint")
        self._alerts = VersionStore(self.spark, f"{folder}/alerts", self._schema)

    def result(self) -> DataFrame:
        return self._alerts.read_all().drop("arrived_second")

    @abstractmethod
    def _outliers(self, points: DataFrame) -> DataFrame:
        """Return the points that should trigger an alert."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        points = self.baseline.scale(stream).drop("measured_at")
        timestamped = points.withColumn("arrived_second", F.unix_seconds("arrived_at"))
        return timestamped.drop("arrived_at").writeStream.foreachBatch(self._append)

    def _append(self, points: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            alerts = self._outliers(points).select(self._schema.names).distinct()
            if self._alerts.finished():
                # Duplicates share an arrival time, so skip files outside this batch's time range.
                arrived_second = F.col("arrived_second")
                materialized = store(
                    alerts, first=F.min(arrived_second), last=F.max(arrived_second)
                )
                existing_alerts = self._alerts.read_all().filter(
                    arrived_second.between(
                        materialized.metrics["first"], materialized.metrics["last"]
                    )
                )
                alerts = materialized.frame.join(existing_alerts, POINT_ID, "left_anti")
            self._alerts.write(alerts, batch_id)


class ZScoreAlerts(_AlertJob):
    """Alerts on points that exceed the shape-aware z-score cutoff of their cluster's baseline."""

    SCHEMA = f"{POINT_SCHEMA}, cutoff double"

    def __init__(self, baseline: DataFrame, folder: str):
        super().__init__(baseline, folder)
        self._rules = store(fit_shape_rules(self.baseline.points, GROUP_KEY))

    def _outliers(self, points: DataFrame) -> DataFrame:
        flagged = apply_shape_rules(points, self._rules, GROUP_KEY, new_points=True)
        return flagged.filter("is_outlier")


class ReconstructionAlerts(_AlertJob):
    """Alerts on points whose reconstruction error exceeds their cluster's baseline threshold."""

    SCHEMA = f"{POINT_SCHEMA}, recon_error double, threshold double"

    def __init__(self, baseline: DataFrame, folder: str):
        super().__init__(baseline, folder)
        self._detector = ReconstructionDetector.fit(self.baseline.points, GROUP_KEY)

    def _outliers(self, points: DataFrame) -> DataFrame:
        return self._detector.flag(points, new_points=True).filter("is_recon_outlier")


class DensityAlerts(_AlertJob):
    """Alerts on points with no core point from their cluster's baseline within ``EPS``."""

    SCHEMA = f"{POINT_SCHEMA}, has_core boolean"

    def __init__(self, baseline: DataFrame, folder: str):
        super().__init__(baseline, folder)
        core_points = with_roles(self.baseline.points, GROUP_KEY).filter(
            "point_role = 'core'"
        )
        self._regions = DenseRegions.of(core_points, GROUP_KEY)

    def _outliers(self, points: DataFrame) -> DataFrame:
        candidates = self._regions.outside_cells(points).distinct()
        outliers = self._regions.with_distance(candidates, within=EPS).filter(
            "distance IS NULL"
        )
        return self._regions.with_has_core(outliers)
