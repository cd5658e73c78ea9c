"""A persistent point table that supports merging inserts, updates and soft deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import POINT_ID
from outskirts.operators.changes import get_latest_changes
from outskirts.plans.scratch import store
from outskirts.sources.tables import SCHEMAS
from outskirts.sources.versions import UpsertTable


class PointTable:
    """A table storing the latest change for each point, including tombstones for deleted points.

    This lets merges ignore stale, late-arriving changes, so the final state is the same however
    the changes are ordered, batched or replayed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, SCHEMAS["point_changes"], [POINT_ID])

    def create(self, points: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists."""
        snapshot = points.selectExpr(
            "*",
            "bigint(NULL) AS change_id",
            "timestamp(NULL) AS changed_at",
            "false AS withdrawn",
        )
        self._table.upsert(snapshot, number=0)

    def merge(self, changes: DataFrame) -> int:
        """Upsert changes that are newer than the stored rows and return the number applied."""
        change_version = F.struct("changed_at", "change_id")
        applied_changes = self._table.read().filter("changed_at IS NOT NULL")
        new_changes = store(
            get_latest_changes(changes)
            .join(
                applied_changes.select(POINT_ID, change_version.alias("_applied")),
                POINT_ID,
                "left",
            )
            .filter(F.col("_applied").isNull() | (F.col("_applied") < change_version))
            .drop("_applied")
        )
        if new_changes.n_rows:
            self._table.upsert(new_changes.frame)
        return new_changes.n_rows

    def read(self) -> DataFrame:
        """Return the active points; ``changed_at`` is null for those that were never changed."""
        active_points = self._table.read().filter("NOT withdrawn")
        return active_points.select(POINT_ID, "group_id", "x", "y", "changed_at")
