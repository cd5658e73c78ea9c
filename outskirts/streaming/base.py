"""Base classes and helpers for streaming jobs: storage layout, triggers and restart safety."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outskirts.defaults import GROUP_KEY, POINT_ID
from outskirts.operators.cleaning import filter_valid_points
from outskirts.operators.scaling import Bounds
from outskirts.plans.scratch import MaterializedTable, scratch_scope, store
from outskirts.session import SETTINGS, STATE_PROVIDER_KEY, default_setting
from outskirts.sources.tables import SCHEMAS
from outskirts.sources.versions import VersionStore


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in ``folder``. Reuse that path to resume it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new input since the last run, then stop and return :meth:`result`."""
        self._launch(stream, availableNow=True).awaitTermination()
        return self.result()

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, with at most one micro-batch per interval."""
        return self._launch(stream, processingTime=interval)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query plan and sink."""

    def _launch(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()


class FeedJob(StreamJob):
    """A job that processes all valid points in a feed that may contain exact duplicates.

    By default, deduplication state retains every ID, so rows may arrive in any order. State is
    stored in RocksDB unless the session configures a provider. If first deliveries are at most
    ``disorder`` (such as ``"2 hours"``) out of order by ``arrived_at``, pass that watermark delay
    to bound the state by evicting older IDs. Rows behind the watermark cannot be distinguished
    from duplicates and are available from :meth:`set_aside`.
    """

    def __init__(self, spark: SparkSession, folder: str, disorder: str | None = None):
        super().__init__(spark, folder)
        self.disorder = disorder
        self._set_aside = VersionStore(
            spark, f"{folder}/set_aside", SCHEMAS["point_feed"]
        )

    def set_aside(self) -> DataFrame:
        """Return the rows excluded as late or duplicate when ``disorder`` is set."""
        return self._set_aside.read_all()

    @abstractmethod
    def _process(self, points: MaterializedTable, batch_id: int) -> None:
        """Process a deduplicated batch with ``first``/``last`` arrival metrics in epoch seconds."""

    def _launch(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        with default_setting(
            stream.sparkSession, STATE_PROVIDER_KEY, SETTINGS[STATE_PROVIDER_KEY]
        ):
            return super()._launch(stream, **trigger)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        points = _deduplicate_locally(filter_valid_points(stream, GROUP_KEY))
        dedup_keys = [POINT_ID, "arrived_at"]
        arrived_second = F.unix_seconds("arrived_at")
        metrics = {"first": F.min(arrived_second), "last": F.max(arrived_second)}
        if not self.disorder:
            return for_each_batch(
                points.dropDuplicates(dedup_keys), self._process, **metrics
            )

        def route_batch(batch: MaterializedTable, batch_id: int) -> None:
            accepted, raw = (
                batch.frame.filter(c).drop("_first") for c in ("_first", "NOT _first")
            )
            self._set_aside.write(
                raw.distinct().join(accepted, POINT_ID, "left_anti"), batch_id
            )
            if (accepted := store(accepted, **metrics)).n_rows:
                self._process(accepted, batch_id)

        watermarked = points.withWatermark("arrived_at", self.disorder)
        deduped = watermarked.dropDuplicates(dedup_keys).withColumn(
            "_first", F.lit(True)
        )
        return for_each_batch(
            deduped.union(points.withColumn("_first", F.lit(False))), route_batch
        )


class Baseline:
    """The valid ``points`` of a static table, whose bounds are used to scale incoming points."""

    def __init__(self, table: DataFrame):
        self.bounds = Bounds.fit(filter_valid_points(table, GROUP_KEY))
        self.points = self.scale(table)

    def scale(self, df: DataFrame) -> DataFrame:
        """Return the valid rows of a batch or streaming DataFrame with scaled coordinates."""
        return self.bounds.scale(filter_valid_points(df, GROUP_KEY))


def for_each_batch(
    stream: DataFrame,
    process: Callable[[MaterializedTable, int], None],
    **metrics: Column,
) -> DataStreamWriter:
    """Build a writer that calls ``process`` with each non-empty micro-batch and its batch ID.

    The batch is materialized first, so streaming state is updated once even if it is read several
    times. A batch may be replayed after a restart, so ``process`` must key its writes by batch ID
    to stay idempotent.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            materialized = store(batch, **metrics)
            if materialized.n_rows:
                process(materialized, batch_id)

    return stream.writeStream.foreachBatch(handle_batch)


def _deduplicate_locally(points: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch to reduce the shuffle in streaming deduplication."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[POINT_ID].to_numpy(), return_index=True)[1]
            )

    return points.mapInArrow(deduplicate_batches, points.schema)
