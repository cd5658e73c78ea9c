"""Tests for batch job outputs, recovery after interruption and reruns."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from outskirts import cli
from outskirts.defaults import GROUP_KEY
from outskirts.jobs import zscore_model
from outskirts.jobs.export import export_inliers
from outskirts.jobs.loading import quarantine_lines
from outskirts.jobs.outlier_search import trained_autoencoder_job
from outskirts.jobs.point_table import PointTable
from outskirts.jobs.review_tuning import DetectorSettings, review_tuned_job
from outskirts.operators.evaluation import choose_density_setting
from outskirts.plans import scratch
from outskirts.queries import files, files_sql, inputs, preparation_sql
from outskirts.sources.tables import read_table
from outskirts.sources.versions import VersionStore
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.frames import make_edge_case_groups, column, make_points_df
from tests.reading import count_input_rows


def stop(*_):
    raise InterruptedError


def test_interrupted_run_resumes_without_recomputing_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    arguments = (
        inputs.points(spark, odd_dir),
        inputs.start_centers(spark, odd_dir),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(zscore_model, "merge_clusters", stop)
        zscore_model.flag_resumably(*arguments)
    with pytest.raises(InterruptedError), VersionStore(
        spark, f"{tmp_path}/mapping"
    ).attempt() as path:
        spark.range(1).write.parquet(path)
        stop()
    with pytest.raises(FileNotFoundError):
        zscore_model.ZScoreModel.load(spark, str(tmp_path))

    monkeypatch.setattr(zscore_model.Bounds, "fit", stop)
    monkeypatch.setattr(zscore_model, "summarize", stop)
    expected = run_sql(files_sql.RESUMABLE_ZSCORE_JOB, odd_dir)
    assert_same_rows(zscore_model.flag_resumably(*arguments), expected)

    written_paths = set(tmp_path.rglob("*"))
    assert_same_rows(zscore_model.flag_resumably(*arguments), expected)
    assert set(tmp_path.rglob("*")) == written_paths


def test_model_directory_rejects_mismatched_settings(spark, odd_dir, tmp_path):
    points = inputs.points(spark, odd_dir)
    centers = inputs.start_centers(spark, odd_dir)
    zscore_model.flag_resumably(points, centers, str(tmp_path))
    with pytest.raises(ValueError, match="other n_clusters"):
        zscore_model.flag_resumably(points, centers, str(tmp_path), n_clusters=4)
    with pytest.raises(ValueError, match="other centers"):
        shifted_centers = replace(centers, positions=centers.positions + 1e-9)
        zscore_model.ZScoreModel.fit(points, shifted_centers, str(tmp_path))


def test_completed_job_leaves_only_output_tables(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    assert files.csv_dbscan_outlier_job(spark, odd_dir).count() > 0
    tables = {file.parent.name for file in tmp_path.rglob("part-*")}
    assert tables == {"points", "density_outliers"}


def test_manual_settings_are_saved_and_applied_with_tuned_settings(spark, tmp_path):
    points = make_points_df(spark, [*np.linspace(0, 0.01, 30), 0.02, 0.03])
    labels = points.where("x > 0.01").selectExpr("point_id", "x > 0.025 AS label")
    manual_settings = DetectorSettings(wide_cutoff=9.0, min_samples=20)
    flagged = review_tuned_job(points, labels, str(tmp_path), manual_settings)
    assert DetectorSettings.load(spark, str(tmp_path)) == DetectorSettings(
        9.0, 2.35, 0.01, 20
    )
    for flag in ("by_zscore", "by_dbscan"):
        assert column(flagged.where(flag), "point_id") == [31]


def test_tuning_and_detection_scan_points_four_times(spark, tmp_path):
    points = scratch.store(make_points_df(spark, *make_edge_case_groups(3)))
    labels = spark.range(0, points.n_rows, 20).selectExpr(
        "id AS point_id", "id % 3 = 0 AS label"
    )
    n_read = count_input_rows(
        spark, lambda: review_tuned_job(points.frame, labels, str(tmp_path))
    )
    assert n_read // points.n_rows == 4


def test_null_duplicate_and_unmatched_labels_and_ids_preserve_neighbor_counts(session):
    points = make_points_df(session, [0, 0, 0.5, 0.5, 0.5], [0.9])
    ids = F.expr("CASE point_id WHEN 3 THEN 2 WHEN 4 THEN NULL ELSE point_id END")
    points = points.withColumn("point_id", ids)
    label_rows = [(0, True), (0, True), (1, None), (2, False), (None, True), (99, True)]
    labels = session.createDataFrame(label_rows, "point_id bigint, label boolean")
    scores = choose_density_setting(points, labels, GROUP_KEY, [0.01], [3])
    assert scores.select(
        "n_hits", "n_false_alarms", "n_misses", "n_passes"
    ).first() == (2, 0, 0, 2)


def test_autoencoders_reach_near_optimal_error_on_large_clusters(spark, tmp_path):
    rng = np.random.default_rng(1)
    blobs = [
        rng.normal(mean, (3, 1), (size, 2)) for mean, size in ((0, 5000), (40, 20_000))
    ]
    points = make_points_df(spark, *blobs).select("x", "y")
    rows = trained_autoencoder_job(
        points, str(tmp_path), k=10, n_clusters=2
    ).points.toPandas()
    scaled = brute_force.scale(rows[["x", "y"]].values)
    for indices in rows.groupby("cluster_id").indices.values():
        optimal_error = brute_force.reconstruction_errors(scaled[indices]).mean()
        assert (
            rows.recon_error[indices].mean() - optimal_error
            < {5000: 0.02, 20_000: 0.001}[len(indices)]
        )


def test_export_preserves_all_rows_and_rerun_replaces_output(spark, odd_dir, tmp_path):
    points = read_table(spark, odd_dir, "group_points")
    export_inliers(points.where("group_id = 2"), GROUP_KEY, str(tmp_path))
    export_inliers(points, GROUP_KEY, str(tmp_path))
    latest_df = VersionStore(spark, str(tmp_path)).read_latest()
    assert_same_rows(latest_df.drop("destination"), points)
    partitions = {Path(file).parent.name for file in latest_df.inputFiles()}
    assert partitions == {
        "destination=inliers",
        "destination=outliers",
        "destination=incomplete",
    }


def test_quarantine_counts_match_loaded_rows(spark, odd_dir, tmp_path):
    headerless, with_header = (
        read_table(spark, odd_dir, f"{k}_csv_lines") for k in ("plain", "headed")
    )
    counts = quarantine_lines(headerless, with_header, str(tmp_path)).file_counts
    expected = run_sql(
        f"""SELECT file_kind, file_id, count(*) AS n_accepted FROM (
            SELECT 'plain' AS file_kind, * FROM ({files_sql.CSV_HEADERLESS_LOAD})
            UNION ALL SELECT 'headed', * FROM ({files_sql.CSV_HEADER_LOAD})) GROUP BY ALL""",
        odd_dir,
    )
    assert_same_rows(
        counts.where("n_accepted > 0").select(expected.column_names), expected
    )
    assert (
        counts.agg(F.sum("n_lines")).first()[0]
        == headerless.count() + with_header.count()
    )


def test_change_merge_is_independent_of_order_and_batching(spark, odd_dir, tmp_path):
    changes = read_table(spark, odd_dir, "point_changes")
    table = PointTable(spark, str(tmp_path))
    table.create(read_table(spark, odd_dir, "group_points"))
    for predicate in (
        "second(changed_at) = 2",
        "change_id % 2 = 0",
        "change_id % 2 = 1",
    ):
        assert table.merge(changes.where(predicate)) > 0
    assert table.merge(changes) == 0
    table.create(read_table(spark, odd_dir, "group_points"))
    assert_same_rows(
        table.read(), run_sql(preparation_sql.APPLY_POINT_CHANGES, odd_dir)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        *(
            "",
            "zscore",
            "zscore a.csv b.csv",
            "dbscan a.csv --k 0",
            "zscore missing.csv",
        ),
        *(
            "zscore a.csv --eps 1",
            "dbscan a.csv --eps nan",
            "autoencoder a.csv --percentile 101",
        ),
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_1(spark, arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("usage: outskirts")


@pytest.fixture
def two_clouds(spark, tmp_path):
    """Write a CSV with two compact uniform blobs and one outlier near the first, and return its path."""
    rng = np.random.default_rng(0)
    points = [*rng.uniform(0, 1, (80, 2)), *rng.uniform(99, 100, (80, 2)), (0.5, 9)]
    np.savetxt(tmp_path / "points.csv", points, delimiter=",")
    return str(tmp_path / "points.csv")


def test_cli_prints_outliers_and_run_time(two_clouds, capsys):
    assert cli.main(["zscore", two_clouds, "--n-clusters", "2"]) == 0
    *report, run_time = capsys.readouterr().out.splitlines()
    assert report == ["zscore_outliers:", "0.5,9.0"]
    assert run_time.startswith("Run time: ")


def test_density_report_includes_clusters_without_outliers(two_clouds, capsys):
    cli.main(["dbscan", two_clouds, "--no-header", "--k", "200", "--n-clusters", "2"])
    report = capsys.readouterr().out.splitlines()[:-1]
    assert report[0] == "density_outliers:"
    assert report[1:] == ["Cluster 0, outliers: 1", "0.5,9.0", "Cluster 1, outliers: 0"]


@pytest.mark.parametrize(
    ("arguments", "n_outliers"),
    [
        ("zscore --other 9", 0),
        ("zscore --aspect-ratio 0.01 --wide 1e-9", 161),
        ("inspect --cutoff 1e-9", 161),
        ("dbscan --eps 0.1", 0),
        ("dbscan --min-samples 81", 161),
        ("self-tuned-dbscan --min-samples 82", 161),
        ("self-tuned-dbscan --eps 0.1", 0),
        ("autoencoder --percentile 50", 80),
        ("trained-autoencoder --percentile 75", 40),
    ],
)
def test_each_detector_option_takes_effect(two_clouds, capsys, arguments, n_outliers):
    assert (
        cli.main([*arguments.split(), two_clouds, "--no-header", "--n-clusters", "2"])
        == 0
    )
    assert (
        sum(line[0].isdigit() for line in capsys.readouterr().out.splitlines())
        == n_outliers
    )


def test_cli_saves_tables_when_output_is_set(spark, two_clouds, tmp_path):
    cli.main(["two-detectors", two_clouds, "--output", str(tmp_path / "out")])
    (version_dir,) = VersionStore(spark, str(tmp_path / "out")).finished().values()
    names = {table.name for table in Path(version_dir).iterdir()}
    assert names == {"points", "density_outliers", "autoencoder_outliers"}
    assert spark.read.parquet(f"{version_dir}/points").count() == 160
