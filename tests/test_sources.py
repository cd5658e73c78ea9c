"""Tests for CSV sources and versioned output."""

from pathlib import Path

import pytest

from outskirts.sources.csv_points import read_csv_points, stream_csv_points
from outskirts.sources.line_archive import unpack_files
from outskirts.sources.versions import UpsertTable, VersionStore


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_skips_header_and_malformed_lines_in_each_file(spark, tmp_path, line_end):
    # Synthetic lines, some deliberately malformed.
    lines = ["0,1", "1.5,2", "10,", "NA,3", '"9","4",more', "inf,5"]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
    with_header, without_header = (
        read_csv_points(spark, str(tmp_path), header=h) for h in (True, False)
    )
    assert collect_sorted_rows(with_header.drop("file")) == [
        (1.5, 2),
        (1.5, 2),
        (9, 4),
        (9, 4),
    ]
    assert collect_sorted_rows(
        without_header.filter("file LIKE '%/a.csv'").drop("file")
    ) == [(0, 1), (1.5, 2), (9, 4)]


@pytest.mark.parametrize("streaming", [False, True])
def test_skips_only_first_line_and_malformed_lines_in_edge_case_files(
    spark, tmp_path, streaming
):
    # Synthetic files, some deliberately malformed.
    files = {
        "blank_header": "\n1,2\n3,4\n",
        "nul": "0,0\n\x001\x00,2\n5,6",
        "surplus": "0,0\n7,8" + "," * 300_000,
        "only_header": "0,0",
        "empty": "",
        "split_into_blocks": "9,9\n" * 50_001,
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    session = spark.newSession()
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    session.conf.set("spark.sql.files.maxPartitionBytes", 60_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    if streaming:
        writer = stream_csv_points(session, input_dir, header=True).writeStream
        query = writer.trigger(availableNow=True).start(
            output_dir, checkpointLocation=f"{output_dir}.log"
        )
        query.awaitTermination()
        points = session.read.parquet(output_dir)
    else:
        points = read_csv_points(session, input_dir, header=True)
    expected_counts = [(1, 2, 1), (3, 4, 1), (5, 6, 1), (7, 8, 1), (9, 9, 50_000)]
    assert collect_sorted_rows(points.groupBy("x", "y").count()) == expected_counts


def make_archive_df(spark, n_lines):
    lines = spark.range(n_lines).repartition(4)
    return lines.selectExpr(
        "id AS line_id", "7L AS file_id", "concat(id, ',0') AS line_text"
    )


def test_unpack_restores_all_lines_in_order(spark, tmp_path):
    unpack_files(make_archive_df(spark, 500), str(tmp_path / "csv"), header=False)
    (file,) = tmp_path.glob("csv/file_id=7/*/part-*")
    assert file.read_text().splitlines() == [f"{n},0" for n in range(500)]


def test_unpack_splits_large_file_and_repeats_header_in_each_part(cramped, tmp_path):
    files = unpack_files(
        make_archive_df(cramped, 500), str(tmp_path / "csv"), header=True
    )
    parts = [file.read_text() for file in tmp_path.glob("csv/file_id=7/*/part-*")]
    assert len(parts) == 5 and all(part.startswith("0,0\n") for part in parts)
    assert collect_sorted_rows(files.read()) == [(7, n, 0) for n in range(1, 500)]


def test_uncommitted_version_is_never_read(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError), versions.attempt() as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        versions.read_latest()
    versions.write(spark.range(1))
    assert collect_sorted_rows(versions.read_all()) == [(0,)]
    assert Path(path).exists()


def test_writes_are_idempotent_per_version_number(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    for version, value in [(9, 1), (10**7, 2), (9, 3)]:
        versions.write(spark.range(value, value + 1), version)
    assert collect_sorted_rows(versions.read_all()) == [(1,), (2,)]
    assert collect_sorted_rows(versions.read_latest()) == [(2,)]


def test_upserts_replace_rows_across_full_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], max_changes=2
    )
    expected_states = [{}]
    for step in range(7):
        changed_ids = range(step % 4, step % 4 + 2)
        updates = spark.range(changed_ids.start, changed_ids.stop).selectExpr(
            "id", f"{step} AS value"
        )
        table.upsert(updates, number=2 * step)
        expected_states.append(expected_states[-1] | dict.fromkeys(changed_ids, step))
    table.upsert(spark.range(9).selectExpr("id", "-1 AS value"), number=12)
    assert [
        dict(table.read(before=2 * step).collect()) for step in range(8)
    ] == expected_states
