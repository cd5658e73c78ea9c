"""Ordered replay for jobs that depend on arrival order but may receive files out of order.

Micro-batches only stage their points, partitioned by UTC arrival date. Staged points are then
processed in order, in steps that each persist their state and output. A late point at or before
the end of a completed step triggers reprocessing from that step onward. Duplicates never do.
"""

from abc import abstractmethod
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outskirts.defaults import AXES, GROUP_KEY, POINT_ID
from outskirts.functions.utc import utc_date
from outskirts.operators.cleaning import filter_valid_points
from outskirts.plans.scratch import scratch_scope
from outskirts.sources.paths import HadoopPath
from outskirts.sources.versions import VersionStore
from outskirts.streaming.base import StreamJob

STAGED_SCHEMA = (
    "point_id bigint, group_id bigint, x double, y double, micros bigint, day date"
)
MIN_TIMESTAMP_MICROS = -(2**63)


class ReplayProgress(NamedTuple):
    """A completed step's end time (microseconds), end date, last staged batch ID and version."""

    until: int
    day: date
    batch: int
    number: int


class ReplayJob(StreamJob):
    """Base class for jobs that process each valid point once, in ``arrived_at`` order.

    Args:
        step_rows: Maximum total row count for combining several dates into one step. Otherwise,
            each step covers a single date.
    """

    def __init__(self, spark: SparkSession, folder: str, step_rows: int):
        super().__init__(spark, folder)
        self.step_rows = step_rows
        self._filed = VersionStore(spark, f"{folder}/filed", STAGED_SCHEMA)
        self._steps = VersionStore(spark, f"{folder}/steps")
        self._is_live = False

    def catch_up(self, stream: DataFrame) -> DataFrame:
        # Stage the entire backlog first so that none of it has to be reprocessed.
        self._is_live = False
        self._launch(stream, availableNow=True).awaitTermination()
        self._replay()
        return self.result()

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        self._is_live = True
        return super().start(stream, interval)

    @abstractmethod
    def _advance(
        self, points: DataFrame, day: date, prev_folder: str | None, folder: str
    ) -> None:
        """Apply points up to ``day`` to the state in ``prev_folder`` and save it to ``folder``."""

    def _step_folders(self) -> list[str]:
        """Return the folders of the steps that make up the current result, in order."""
        steps = self._current_steps()
        folders = self._steps.finished()
        return [folders[step.number] for step in steps]

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id not in self._filed.finished():
                with self._filed.attempt(batch_id) as path:
                    batch_df.withColumn("on", F.col("day")).write.parquet(
                        path, partitionBy="on"
                    )
            if self._is_live:
                self._replay()

        arrival_cols = F.unix_micros("arrived_at").alias("micros"), utc_date(
            "arrived_at"
        ).alias("day")
        points = filter_valid_points(stream, GROUP_KEY).select(
            POINT_ID, *GROUP_KEY, *AXES, *arrival_cols
        )
        return points.writeStream.foreachBatch(stage_batch)

    def _replay(self) -> None:
        batch_paths = self._filed.finished()
        prev_steps = self._current_steps()
        steps = self._still_valid(prev_steps, batch_paths)
        processed_until, start_day = (
            (steps[-1].until, steps[-1].day)
            if steps
            else (MIN_TIMESTAMP_MICROS, date.min)
        )
        pending_df = self._read(batch_paths.values(), start_day, date.max).filter(
            F.col("micros") > processed_until
        )
        # Separate reprocessed rows from new rows so that a reprocessed step does not keep growing.
        is_new = F.col("micros") > (
            prev_steps[-1].until if prev_steps else MIN_TIMESTAMP_MICROS
        )
        periods_df = pending_df.groupBy("day", is_new.alias("is_new")).agg(
            F.expr("max(micros) AS until"), F.expr("count(1) AS n_rows")
        )
        for first, last in self._join_periods(sorted(periods_df.collect())):
            points = self._read(batch_paths.values(), first.day, last.day)
            points = points.filter(
                F.col("micros").between(processed_until + 1, last.until)
            ).distinct()
            prev_folder = self._steps.finished()[steps[-1].number] if steps else None
            steps.append(
                ReplayProgress(
                    last.until, last.day, max(batch_paths), self._steps.next_number()
                )
            )
            with self._steps.attempt(steps[-1].number) as folder, scratch_scope(
                self.spark
            ):
                self._advance(points, last.day, prev_folder, folder)
                manifest = pa.Table.from_pylist([step._asdict() for step in steps])
                self.spark.createDataFrame(manifest).coalesce(1).write.parquet(
                    f"{folder}/steps"
                )
            processed_until = last.until

    def _current_steps(self) -> list[ReplayProgress]:
        """Read the active steps from the latest manifest, which lists a step and its ancestors."""
        for folder in reversed(self._steps.finished().values()):
            return sorted(
                map(
                    ReplayProgress._make,
                    self.spark.read.parquet(f"{folder}/steps").collect(),
                )
            )
        return []

    def _still_valid(
        self, steps: list[ReplayProgress], batch_paths: dict[int, str]
    ) -> list[ReplayProgress]:
        """Return the steps that end before the earliest unprocessed point."""
        if not steps:
            return []
        last_step = steps[-1]
        processed_paths = [
            path
            for batch_id, path in batch_paths.items()
            if batch_id <= last_step.batch
        ]
        new_paths = [
            path for batch_id, path in batch_paths.items() if batch_id > last_step.batch
        ]
        late_df = self._read(new_paths, date.min, last_step.day).filter(
            F.col("micros") <= last_step.until
        )
        (first_day,) = late_df.agg(F.min("day")).first()
        if first_day is None:
            return list(steps)
        seen_ids_df = (
            self._read(processed_paths, first_day, last_step.day)
            .select(POINT_ID)
            .distinct()
        )
        unprocessed_df = late_df.distinct().join(seen_ids_df, POINT_ID, "left_anti")
        (earliest_micros,) = unprocessed_df.agg(F.min("micros")).first()
        return [
            step
            for step in steps
            if earliest_micros is None or step.until < earliest_micros
        ]

    def _join_periods(self, periods: list[Row]) -> Iterator[tuple[Row, Row]]:
        """Group consecutive periods into steps and yield each step's first and last period."""
        step_periods = []
        for period in periods:
            n_rows = period.n_rows + sum(
                prev_period.n_rows for prev_period in step_periods
            )
            if step_periods and (
                n_rows > self.step_rows or period.is_new != step_periods[0].is_new
            ):
                yield step_periods[0], step_periods[-1]
                step_periods = []
            step_periods.append(period)
        if step_periods:
            yield step_periods[0], step_periods[-1]

    def _read(
        self, batch_paths: Iterable[str], start_day: date, end_day: date
    ) -> DataFrame:
        """Read the given batches' staged partitions within an inclusive date range."""
        return self._filed.read_paths(
            f"{batch_path}/{partition}"
            for batch_path in batch_paths
            for partition in HadoopPath(self.spark, batch_path).child_names()
            if f"on={start_day}" <= partition <= f"on={end_day}"
        )
