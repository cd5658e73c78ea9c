"""Versioned Parquet writes that can be retried without data loss, duplicates or deletes."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.sources.paths import HadoopPath


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Write Parquet to a path that must not exist yet and return the written table."""
    df.write.options(**(options or {})).parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionStore:
    """A directory of numbered versions that become visible to readers only once committed.

    Each attempt writes to a new subdirectory, then creates a commit marker in ``_finished``.
    Nothing is renamed or overwritten, so this is also safe on object stores. Concurrent writers
    are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def finished(self) -> dict[int, str]:
        """Return a mapping of committed version numbers to paths, in ascending order."""
        names = HadoopPath(self.spark, f"{self.folder}/_finished").child_names()
        versions = sorted(
            (int(name.split("-")[0]), name) for name in names if name[0].isdigit()
        )
        return {number: f"{self.folder}/{name}" for number, name in versions}

    def next_number(self) -> int:
        """Return the version number after the latest commit, or 0 if there is none."""
        return max(self.finished(), default=-1) + 1

    @contextmanager
    def attempt(self, number: int | None = None) -> Iterator[str]:
        """Yield an output path and, on success, commit it as the given or next version."""
        if number is None:
            number = self.next_number()
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.folder}/{name}"
        HadoopPath(self.spark, f"{self.folder}/_finished/{name}").make_empty_file()

    def write(self, df: DataFrame, number: int | None = None) -> None:
        """Write the given or next version, skipping it if it is already committed."""
        if number is None or number not in self.finished():
            with self.attempt(number) as path:
                df.write.parquet(path)

    def read_latest(self) -> DataFrame:
        """Read the latest committed version as a full snapshot of the table."""
        return self.read_paths(list(self.finished().values())[-1:])

    def read_all(self) -> DataFrame:
        """Read all committed versions as an append-only table."""
        return self.read_paths(self.finished().values())

    def read_paths(self, paths: Iterable[str]) -> DataFrame:
        """Read the given version paths. With no paths, return an empty table if a schema is set."""
        paths = list(paths)
        if not paths and self.schema is None:
            raise FileNotFoundError(
                f"Nothing has been written to {self.folder} in full."
            )
        return self.spark.read.load(paths, "parquet", self.schema)


class UpsertTable:
    """A merge-on-read table with one row per key, whose write cost scales with the changed rows.

    Each upsert writes a delta to ``changes``, and reads merge the deltas into the latest snapshot
    in ``copies``. After ``max_changes`` deltas, the next upsert compacts them into a new snapshot
    to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 32,
    ):
        self.keys = list(keys)
        self.max_changes = max_changes
        self._copies = VersionStore(spark, f"{folder}/copies", schema)
        self._changes = VersionStore(
            spark, f"{folder}/changes", f"{schema}, _version bigint"
        )

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert rows, one per key. Version numbers must increase; stale versions are skipped."""
        next_number = max(self._copies.next_number(), self._changes.next_number())
        number = next_number if number is None else number
        if number < next_number:
            return
        snapshot_paths, delta_paths = self._current_paths(number)
        if not snapshot_paths:
            self._copies.write(df, number)
        elif len(delta_paths) >= self.max_changes:
            self._copies.write(self._overlay(self.read(), df), number)
        else:
            self._changes.write(
                df.withColumn("_version", F.lit(number).cast("bigint")), number
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``."""
        snapshot_paths, delta_paths = self._current_paths(before)
        snapshot = self._copies.read_paths(snapshot_paths)
        if not delta_paths:
            return snapshot
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        updates = (
            self._changes.read_paths(delta_paths)
            .withColumn("_age", rank)
            .filter("_age = 1")
        )
        return self._overlay(snapshot, updates.drop("_version", "_age"))

    def _current_paths(self, before: float) -> tuple[list[str], list[str]]:
        """Return paths of the latest snapshot (if any) and its deltas, all prior to ``before``."""
        snapshots = {
            n: path for n, path in self._copies.finished().items() if n < before
        }
        base_version = max(snapshots, default=-1)
        deltas = [
            path
            for n, path in self._changes.finished().items()
            if base_version < n < before
        ]
        return list(snapshots.values())[-1:], deltas

    def _overlay(self, table: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = table.join(updates, self.keys, "left_anti")
        return unchanged.unionByName(updates).select(*table.columns)
