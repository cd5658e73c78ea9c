"""Turning CSV input into a typed table, and keeping the lines that do not make it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.csv_fields import reject_reason
from outskirts.plans.ordering import with_prefix_sums
from outskirts.sources.versions import VersionStore, write_table

FILE_KEY = ("file_kind", "file_id")


def load_points(points: DataFrame, folder: str) -> DataFrame:
    """Make the points the current version of the table in ``folder``, and read that back."""
    table = VersionStore(points.sparkSession, folder, points.schema)
    table.write(points)
    return table.read_latest()


@dataclass(frozen=True)
class QuarantineResult:
    """The rejected lines, and for each file how many lines were headers, accepted and rejected."""

    rejected: DataFrame
    file_counts: DataFrame


def quarantine_lines(
    plain: DataFrame, headed: DataFrame, folder: str
) -> QuarantineResult:
    """Check two line archives, without and with headers, and write out what loading would drop.

    Each rejected line comes with its ``file_kind``, its ``line_no`` in the file and a ``reason``.
    """
    lines = plain.withColumn("file_kind", F.lit("plain"))
    lines = lines.unionByName(headed.withColumn("file_kind", F.lit("headed")))
    lines = lines.selectExpr("*", "line_id >> 6 AS _block", "int(line_id & 63) AS _bit")

    # Line numbers come from bitmaps of 64 ids each, so the lines themselves are never sorted.
    blocks = lines.groupBy(*FILE_KEY, "_block").agg(
        F.expr("bit_or(1L << _bit) AS _bits"), F.expr("count(1) AS n_lines")
    )
    blocks = with_prefix_sums(blocks, FILE_KEY, ["_block"], ["n_lines"])
    # The generator keeps the filter below from splitting each line once per use of a field.
    rejected = (
        lines.selectExpr("*", "explode(array(split(line_text, ',', 3))) AS _fields")
        .withColumn("reason", reject_reason(F.get("_fields", 0), F.get("_fields", 1)))
        .filter("reason IS NOT NULL")
        .join(blocks, [*FILE_KEY, "_block"])
        .withColumn(
            "line_no", F.expr("n_lines_before + bit_count(_bits << (63 - _bit))")
        )
        .filter("file_kind = 'plain' OR line_no > 1")
        .select("file_kind", "line_id", "file_id", "line_no", "line_text", "reason")
    )
    with VersionStore(plain.sparkSession, folder).attempt() as path:
        rejected = write_table(rejected, f"{path}/rejected")
        file_counts = write_table(
            _count_per_file(blocks, rejected), f"{path}/file_counts"
        )
    return QuarantineResult(rejected, file_counts)


def _count_per_file(blocks: DataFrame, rejected: DataFrame) -> DataFrame:
    rejects = rejected.select(*FILE_KEY, "line_id")
    return (
        blocks.unionByName(rejects, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(F.expr("sum(n_lines) AS n_lines"), F.expr("count(line_id) AS n_rejected"))
        .withColumn("n_headers", F.expr("bigint(file_kind = 'headed')"))
        .withColumn("n_accepted", F.expr("n_lines - n_headers - n_rejected"))
        .select(*FILE_KEY, "n_lines", "n_headers", "n_accepted", "n_rejected")
    )
