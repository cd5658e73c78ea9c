"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

import itertools
import os
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.scaling import Bounds
from outskirts.plans.scratch import store
from outskirts.queries import files_sql, inputs, shared_sql, streams_sql
from outskirts.session import STATE_PROVIDER_KEY
from outskirts.sources.line_archive import UnpackedFiles
from outskirts.sources.paths import HadoopPath
from outskirts.sources.tables import read_table, stream_table
from outskirts.streaming.alerts import DensityAlerts, ReconstructionAlerts, ZScoreAlerts
from outskirts.streaming.base import StreamJob
from outskirts.streaming.clustering import DailyKMeans, TwoLevelClustering
from outskirts.streaming.event_time import DailyOutliers, HourlyOutlierRates
from outskirts.streaming.ingest import PointIngest
from outskirts.streaming.statistics import GroupStatistics, RunningZScoreAlerts
from tests.comparing import assert_same_rows, run_sql
from tests.frames import make_points_df

EXPECTED_SQL = {
    ZScoreAlerts: streams_sql.STREAM_ZSCORE_ALERTS,
    DensityAlerts: streams_sql.STREAM_DENSITY_ALERTS,
    ReconstructionAlerts: streams_sql.STREAM_RECONSTRUCTION_ALERTS,
    GroupStatistics: streams_sql.STREAM_GROUP_STATISTICS,
    HourlyOutlierRates: streams_sql.STREAM_HOURLY_OUTLIER_RATES,
    DailyOutliers: streams_sql.STREAM_DAILY_OUTLIERS,
    RunningZScoreAlerts: streams_sql.STREAM_RUNNING_ZSCORE,
    DailyKMeans: streams_sql.STREAM_KMEANS_UPDATE,
}
JOBS_WITHOUT_BASELINE = (GroupStatistics, DailyOutliers, RunningZScoreAlerts)


class Feed:
    """The edge-case feed split into three files; the last includes duplicates from the first."""

    def __init__(self, spark, data_dir: str, folder: Path, in_order: bool):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        table = pq.read_table(f"{data_dir}/point_feed.parquet")
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        table = table.sort_by("arrived_at") if in_order else table
        first, second, third = map(table.take, np.array_split(np.arange(len(table)), 3))
        self.parts = [first, second, pa.concat_tables([third, first[:200]])]
        (folder / "point_feed.parquet").mkdir()

    def deliver(self, *part_indices: int) -> DataFrame:
        for index in part_indices:
            path = self.folder / "point_feed.parquet" / f"{index}.parquet"
            pq.write_table(self.parts[index], path)
            os.utime(path, (1e9 + index, 1e9 + index))
        return stream_table(
            self.spark, str(self.folder), "point_feed", files_per_batch=1
        )

    def job(self, kind: type[StreamJob], **options) -> StreamJob:
        """Create a new job instance, simulating an application restart."""
        args = [self.spark]
        if kind not in JOBS_WITHOUT_BASELINE:
            args = [read_table(self.spark, self.data_dir, "group_points")]
        if kind is DailyKMeans:
            args.append(inputs.start_centers(self.spark, self.data_dir))
        return kind(*args, str(self.folder / "job"), **options)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("kind", EXPECTED_SQL)
def test_results_match_reference_sql_after_restart_and_batch_replay(
    spark, odd_dir, tmp_path, kind
):
    feed = Feed(spark, odd_dir, tmp_path, in_order=False)
    feed.job(kind).catch_up(feed.deliver(0, 1))
    delete_last_commit(tmp_path / "job")
    job = feed.job(kind)
    assert_same_rows(
        job.catch_up(feed.deliver(2)), run_sql(EXPECTED_SQL[kind], odd_dir)
    )

    if kind in (HourlyOutlierRates, DailyOutliers):
        late_points_sql = f"""WITH {shared_sql.valid_points_cte("feed", "point_feed")}
            SELECT *, if(measured_at IS NULL, 'untimed', 'too_late') AS reason FROM feed
            WHERE measured_at IS NULL OR arrived_at > measured_at + INTERVAL 24 HOURS"""
        assert_same_rows(job.late_points.read(), run_sql(late_points_sql, odd_dir))


@pytest.mark.parametrize(
    ("kind", "failing_write"),
    [
        *[(HourlyOutlierRates, 4), (DailyOutliers, 6), (RunningZScoreAlerts, 4)],
        *[(DailyKMeans, 2), (DailyKMeans, 5)],
    ],
)
def test_recovers_from_failure_between_writes_in_a_batch(
    spark, odd_dir, tmp_path, monkeypatch, kind, failing_write
):
    feed = Feed(spark, odd_dir, tmp_path, in_order=True)
    write_marker = HadoopPath.make_empty_file
    write_counter = itertools.count(1)

    def write_marker_or_fail(marker: HadoopPath) -> None:
        if next(write_counter) == failing_write:
            raise InterruptedError("made-up stop")
        write_marker(marker)

    monkeypatch.setattr(HadoopPath, "make_empty_file", write_marker_or_fail)
    with pytest.raises(
        (StreamingQueryException, InterruptedError), match="made-up stop"
    ):
        feed.job(kind).catch_up(feed.deliver(0, 1, 2))
    assert_same_rows(
        feed.job(kind).catch_up(feed.deliver()), run_sql(EXPECTED_SQL[kind], odd_dir)
    )


def test_watermark_bounds_state_size(spark, odd_dir, tmp_path):
    feed = Feed(spark, odd_dir, tmp_path, in_order=True)
    job = feed.job(GroupStatistics, disorder="2 hours")
    query = job.start(feed.deliver(0, 1, 2), interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job.result(), run_sql(EXPECTED_SQL[GroupStatistics], odd_dir))
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) < 100


def test_rows_behind_watermark_are_quarantined(spark, odd_dir, tmp_path):
    feed = Feed(spark, odd_dir, tmp_path, in_order=False)
    job = feed.job(GroupStatistics, disorder="2 hours")
    n_counted = job.catch_up(feed.deliver(0, 1, 2)).agg(F.sum("n_points")).first()[0]
    earlier_ids = {
        point_id for part in feed.parts[:2] for point_id in part["point_id"].to_pylist()
    }
    n_late = len({row.point_id for row in job.set_aside().collect()} - earlier_ids)
    n_total = sum(
        run_sql(EXPECTED_SQL[GroupStatistics], odd_dir)["n_points"].to_pylist()
    )
    assert n_late > 0 and n_counted + n_late == n_total


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset(STATE_PROVIDER_KEY)
    feed = Feed(session, odd_dir, tmp_path, in_order=True)
    query = feed.job(GroupStatistics).start(feed.deliver(0), interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert session.conf.get(STATE_PROVIDER_KEY, None) is None


def test_live_replay_uses_bounded_steps_and_duplicates_trigger_no_recompute(
    spark, odd_dir, tmp_path
):
    feed = Feed(spark, odd_dir, tmp_path, in_order=True)
    job = feed.job(RunningZScoreAlerts, step_rows=1)
    query = job.start(feed.deliver(0, 1, 2), interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job.result(), run_sql(EXPECTED_SQL[RunningZScoreAlerts], odd_dir))
    active_versions = {Path(file).parents[1].name for file in job.result().inputFiles()}
    assert len(active_versions) > 3 and min(active_versions).startswith("000000-")


@pytest.mark.parametrize("kind", [ZScoreAlerts, ReconstructionAlerts])
def test_stream_only_hot_key_is_spread_across_partitions(cramped, tmp_path, kind):
    baseline = make_points_df(cramped, *np.random.default_rng(0).random((40, 5, 2)))
    job = kind(baseline, str(tmp_path))
    skewed_batch = cramped.range(4000).selectExpr(
        "id AS point_id", "7L AS group_id", "9D AS x", "5D AS y"
    )
    alerts = job._outliers(job.baseline.scale(store(skewed_batch).frame))
    partition_sizes = [
        n for _, n in alerts.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2000


def test_each_csv_file_is_ingested_once(spark, odd_dir, tmp_path):
    job = PointIngest(
        spark, str(tmp_path / "job"), "file_id bigint, x double, y double"
    )
    ingested = run_with_restart(job, inputs.headed_files(spark, odd_dir), tmp_path)
    assert_same_rows(ingested, run_sql(files_sql.CSV_HEADER_LOAD, odd_dir))


def test_each_csv_file_is_clustered_once(spark, odd_dir, tmp_path):
    bounds = Bounds.fit(inputs.points(spark, odd_dir))
    centers = inputs.start_centers(spark, odd_dir)
    job = TwoLevelClustering(spark, str(tmp_path / "job"), bounds, centers)
    clusters = run_with_restart(job, inputs.plain_files(spark, odd_dir), tmp_path)
    assert_same_rows(
        clusters, run_sql(streams_sql.STREAM_TWO_LEVEL_CLUSTERING, odd_dir)
    )


def run_with_restart(job: StreamJob, files: UnpackedFiles, folder: Path) -> DataFrame:
    """Process one file, simulate a crash before commit, then restart with the remaining files."""
    source = replace(files, folder=str(folder / "inbox"))
    first_dir, *remaining_dirs = sorted(Path(files.folder).glob("file_id=*"))
    shutil.copytree(first_dir, Path(source.folder, first_dir.name))
    job.catch_up(source.stream())
    delete_last_commit(Path(job.folder))
    for partition_dir in remaining_dirs:
        shutil.copytree(partition_dir, Path(source.folder, partition_dir.name))
    return job.catch_up(source.stream(files_per_batch=2))
