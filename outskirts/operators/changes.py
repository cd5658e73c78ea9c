"""Apply point upserts and deletes, and report their effect on the outlier flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.defaults import POINT_ID
from outskirts.operators.cleaning import is_valid_point, filter_valid_points
from outskirts.operators.scaling import with_scaled
from outskirts.operators.zscore import flag_by_shape
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per point by ``changed_at``, breaking ties by highest ``change_id``.

    Each task keeps only its latest row per point before the shuffle, however often it changed.
    """
    latest_first = Window.partitionBy(POINT_ID).orderBy(
        F.desc("changed_at"), F.desc("change_id")
    )
    return (
        changes.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def apply_latest_changes(
    points: DataFrame, latest_changes: MaterializedTable
) -> DataFrame:
    """Apply the upserts and deletes from :func:`get_latest_changes` to ``points``."""
    unchanged = join_lookup(points, latest_changes, [POINT_ID], "left_anti")
    return unchanged.unionByName(
        latest_changes.frame.filter("NOT withdrawn").select(*points.columns)
    )


def diff_outlier_flags(
    points: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the points that are z-score outliers before or after the changes, but not both.

    ``outcome`` is ``flagged`` for a new outlier, ``cleared`` for a point that is no longer an
    outlier, and ``gone`` for an outlier that was deleted or became invalid.
    """

    def find_outliers(snapshot: DataFrame, flag_col: str) -> DataFrame:
        flagged = flag_by_shape(with_scaled(filter_valid_points(snapshot, keys)), keys)
        return flagged.filter("is_outlier").select(
            POINT_ID, F.lit(True).alias(flag_col)
        )

    latest_changes = store(get_latest_changes(changes))
    before = find_outliers(points, "_before")
    after = find_outliers(apply_latest_changes(points, latest_changes), "_after")
    diff = before.join(after, POINT_ID, "full").filter(
        "_before IS NULL OR _after IS NULL"
    )

    is_removed = F.col("withdrawn") | ~is_valid_point(keys).eqNullSafe(True)
    diff = diff.join(
        latest_changes.frame.select(POINT_ID, is_removed.alias("_gone")),
        POINT_ID,
        "left",
    )
    outcome = F.expr(
        "CASE WHEN _after THEN 'flagged' WHEN _gone THEN 'gone' ELSE 'cleared' END"
    )
    return diff.select(POINT_ID, outcome.alias("outcome"))
