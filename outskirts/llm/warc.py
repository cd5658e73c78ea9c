"""WARC archives stored as seekable Zstandard bundles with a record index.

An archive is a directory. ``bundles`` contains ``.warc.zst`` files, whose records are grouped into
independent frames. ``index`` is a Parquet table mapping each record id to its bundle, frame and
offset within the frame, so any record can be read by decompressing one frame.

Each task attempt writes bundles under unique names, and only the committed index determines which
belong to the archive. Orphaned files from a lost executor are never read.
"""

import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.batches import Columns, map_slices, lengths_to_offsets
from outskirts.llm.seekable_zstd import FrameReader, write_frame, write_seek_table
from outskirts.plans.skew import join_lookup
from outskirts.sources.paths import HadoopPath

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset int, length int"
)
FRAME_BYTES = 2**18
FRAMES_PER_BUNDLE = 2**12
# Reads are partitioned by runs of consecutive frames, with a target of record bytes per task.
FRAMES_PER_RUN = 8
BYTES_PER_TASK = 2**27

CRLF = "\r\n"
HTTP_HEADER = (
    f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since every record requires a target URI.
NO_URL = "urn:unknown"


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    frames_per_bundle: int = FRAMES_PER_BUNDLE,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response record and
    the rest get revisit records. If that id is duplicated, or all ids are null, each such row is a
    response; identical rows also share a record id. Line breaks in URLs are percent-encoded, and
    other columns are ignored. A record larger than ``frame_bytes`` is not split.

    Args:
        folder: Output directory, accessible to both Spark and PyArrow from every executor.
        captured_at: Capture timestamp for the records. Defaults to the current time.
    """
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_revisit_originals(pages, min_revisit_bytes)
    write_partition = partial(
        _write_bundles,
        folder=_bundle_folder(pages.sparkSession, folder),
        frame_bytes=frame_bytes,
        frames_per_bundle=frames_per_bundle,
    )
    input_col = F.struct("record_id", "page_id", _format_record(date).alias("record"))
    map_slices(records, input_col, write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index of record locations."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(folder: str, index: DataFrame) -> DataFrame:
    """Read the records for all or a subset of :func:`read_index` rows, skipping other frames.

    Returns:
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``stated_digest`` (from
        the header), ``payload`` (empty for revisits) and ``refers_to`` (set only for revisits).
    """
    spark = index.sparkSession
    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BYTES_PER_TASK)
    )
    partitioned = index.repartition(
        n_partitions, "bundle", F.expr(f"frame div {FRAMES_PER_RUN}")
    )
    records = map_slices(
        partitioned.sortWithinPartitions("bundle", "frame"),
        F.struct("bundle", "frame", "offset", "length"),
        partial(_read_bundles, folder=_bundle_folder(spark, folder)),
        "header string, payload binary",
    )
    fields = F.col("fields")
    return records.withColumn(
        "fields", F.str_to_map("header", F.lit(CRLF), F.lit(": "))
    ).select(
        fields["WARC-Record-ID"].alias("record_id"),
        fields["WARC-Type"].alias("record_type"),
        fields["WARC-Page-ID"].cast("long").alias("page_id"),
        F.nullif(fields["WARC-Target-URI"], F.lit(NO_URL)).alias("url"),
        fields["WARC-Date"].cast("timestamp").alias("date"),
        fields["WARC-Payload-Digest"].alias("stated_digest"),
        "payload",
        fields["WARC-Refers-To"].alias("refers_to"),
    )


def _with_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Compute each page's payload, record id and, for revisits, the ``original`` it refers to."""
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(NO_URL))
    for char in CRLF:
        url = F.replace(url, F.lit(char), F.lit(quote(char)))
    record_hash = F.md5(
        F.concat_ws(" ", "fingerprint", F.format_string("%d", "page_id"), "url")
    )
    # Format the hash as a name-based UUID (version 3, standard variant).
    uuid_format = "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    records = (
        pages.select(
            F.col("page_id").cast("long"),
            url.alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("fingerprint", F.sha2("payload", 256))
        .withColumn("record_id", F.regexp_replace(record_hash, *uuid_format))
    )
    originals = (
        records.filter(F.length("payload") >= min_bytes)
        .groupBy("fingerprint")
        .agg(
            F.expr("max(struct(page_id, record_id, url)) AS original"),
            F.expr("count(1) AS n"),
        )
        .filter("n > 1")
    )
    revisit_target = F.expr("IF(page_id <=> original.page_id, NULL, original)")
    joined = join_lookup(records, originals, ["fingerprint"], "left", size_col="n")
    return joined.withColumn("original", revisit_target)


def _format_record(date: str) -> Column:
    """Serialise a complete WARC 1.1 record. Revisits include the HTTP header but no payload."""
    is_revisit = F.col("original").isNotNull()
    http_header = F.concat(F.lit(HTTP_HEADER), F.length("payload"), F.lit(2 * CRLF))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    headers = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), body, F.lit(2 * CRLF.encode()))


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    """Return the bundle directory URI for PyArrow, which uses ``s3`` for Hadoop's ``s3a`` scheme."""
    return re.sub("^s3a:", "s3:", HadoopPath(spark, f"{folder}/bundles").uri())


def _write_bundles(
    pieces: Iterator[pa.StructArray],
    folder: str,
    frame_bytes: int,
    frames_per_bundle: int,
) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(folder)
    compressor = zstandard.ZstdCompressor()
    frames = _group_into_frames(pieces, frame_bytes)
    for first_frame in frames:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        seek_entries = []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:
            for rows in chain([first_frame], islice(frames, frames_per_bundle - 1)):
                lengths = [len(row["record"]) for row in rows]
                yield {
                    "record_id": [row["record_id"] for row in rows],
                    "page_id": [row["page_id"] for row in rows],
                    "bundle": [filename] * len(rows),
                    "frame": [len(seek_entries)] * len(rows),
                    "offset": lengths_to_offsets(lengths)[:-1],
                    "length": lengths,
                }
                content = b"".join(row["record"] for row in rows)
                seek_entries.append(write_frame(file, content, compressor))
            write_seek_table(file, seek_entries)


def _group_into_frames(
    pieces: Iterator[pa.StructArray], frame_bytes: int
) -> Iterator[list[dict]]:
    rows, n_bytes = [], 0
    for row in chain.from_iterable(batch.to_pylist() for batch in pieces):
        if rows and n_bytes + len(row["record"]) > frame_bytes:
            yield rows
            rows, n_bytes = [], 0
        rows.append(row)
        n_bytes += len(row["record"])
    if rows:
        yield rows


def _read_bundles(pieces: Iterator[pa.StructArray], folder: str) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(folder)
    blank_line = 2 * CRLF.encode()
    index_rows = chain.from_iterable(batch.to_pylist() for batch in pieces)
    for bundle, bundle_rows in groupby(index_rows, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as file:
            reader = FrameReader(file)
            for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                content = reader.read(frame)
                records = (
                    content[row["offset"] : row["offset"] + row["length"]]
                    for row in frame_rows
                )
                parts = (
                    record.removesuffix(blank_line).split(blank_line, 2)
                    for record in records
                )
                headers, _, payloads = zip(*parts)
                yield {"header": headers, "payload": payloads}
