"""Tests for WARC archives stored as seekable Zstandard bundles."""

import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from outskirts.llm.seekable_zstd import FrameReader, write_frame, write_seek_table
from outskirts.llm.warc import read_index, read_records, write_archive
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
LARGE = "é" * 500
SMALL = "x" * 999
TIED = "t" * 2000
ROWS = [
    *(
        (n, f"http://example.org/{n}", generate_text(random.Random(n), n))
        for n in range(150)
    ),
    *((200 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (210, "http://example.org/a: b", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"),
    (211, "http://example.org/é", "y" * 3_000_000),
    *((n, f"http://example.org/{n}", LARGE) for n in [None, *range(300, 450)]),
    *((n, "", SMALL) for n in (500, 501)),
    *((n, "http://example.org/tied", TIED) for n in (600, 601, 601)),
]


def pages(spark, rows):
    table = pa.Table.from_pylist([dict(zip(PAGES.names, row)) for row in rows], PAGES)
    return with_conflicting_columns(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def archive(cramped, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    settings = {"captured_at": CAPTURED_AT, "frame_bytes": 4000, "frames_per_bundle": 5}
    write_archive(pages(cramped, ROWS), str(archive_dir), **settings)
    return archive_dir


def test_pages_round_trip_and_revisit_records_refer_to_max_page_id(spark, archive):
    records = (
        read_records(str(archive), read_index(spark, str(archive)))
        .toArrow()
        .to_pylist()
    )
    records_by_id = {record["record_id"]: record for record in records}
    originals = [
        records_by_id[record["refers_to"] or record["record_id"]] for record in records
    ]
    restored = [
        (r["page_id"], r["url"], original["payload"].decode())
        for r, original in zip(records, originals)
    ]
    assert Counter(restored) == Counter(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )

    revisits = {
        r["page_id"]: original["page_id"]
        for r, original in zip(records, originals)
        if r["refers_to"]
    }
    assert revisits == dict.fromkeys([None, *range(300, 449)], 449) | {600: 601}
    types_and_payloads = {
        (r["record_type"], r["payload"]) for r in records if r["refers_to"]
    }
    assert types_and_payloads == {("revisit", b"")} and {
        r["date"] for r in records
    } == {CAPTURED_AT}


def test_standard_zstd_decompressor_reads_bundles_as_valid_warc_records(archive):
    n_records = 0
    for bundle in archive.glob("bundles/*.warc.zst"):
        data = bundle.read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1 and 1 <= n_frames <= 5
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            headers = dict(
                line.split(b": ", 1) for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers[b"Content-Length"]))
            assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1 200")
            assert stream.read(4) == b"\r\n\r\n"
            n_records += 1
    assert n_records == len(ROWS)


def test_reads_single_record_by_id(spark, archive):
    index_df = read_index(spark, str(archive))
    entry = index_df.filter("frame > 0 AND offset > 0 AND page_id < 150").first()
    filtered_index_df = index_df.filter(index_df.record_id == entry.record_id)
    (record,) = read_records(str(archive), filtered_index_df).collect()
    assert record.payload.decode() == ROWS[entry.page_id][2]


def test_frames_are_independent_and_corruption_is_detected():
    sink = pa.BufferOutputStream()
    compressor = zstandard.ZstdCompressor()
    write_seek_table(
        sink,
        [write_frame(sink, payload, compressor) for payload in (b"first", b"second")],
    )
    data = sink.getvalue().to_pybytes().replace(b"first", b"worst")
    reader = FrameReader(pa.BufferReader(data))
    assert reader.read(1) == b"second"
    with pytest.raises(ValueError, match="checksum"):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))


def test_task_retries_do_not_duplicate_records_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    pages_df = pages(
        spark, [(n, "u\r\nWARC-Type: revisit", f"page {n}") for n in range(40)]
    )
    pages_df = pages_df.select(PAGES.names).coalesce(2)
    write_archive(
        pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema),
        str(tmp_path),
        frame_bytes=1,
    )
    records = read_records(str(tmp_path), read_index(spark, str(tmp_path))).collect()
    assert sorted(record.page_id for record in records) == list(range(40))
    assert {(r.url, r.record_type) for r in records} == {
        ("u%0D%0AWARC-Type: revisit", "response")
    }
