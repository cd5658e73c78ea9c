"""Row numbers and running totals for keys that may be too large for a single window task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.plans import limits
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Add ``<col>_before``, each value column's exclusive prefix sum per key, starting at 0.

    A large table is range-partitioned by ``keys`` and ``order_cols``. Each partition is summed
    independently, and a key that spans several partitions adds the subtotals of its earlier ones.

    Args:
        order_cols: Columns that order the rows within a key. There must be no ties.
        max_key_rows: An upper bound on the row count per key, if known without counting.
    """
    max_task_rows = limits.get_max_task_rows(df)
    if max_key_rows is None or max_key_rows > max_task_rows:
        materialized = store(df)
        df = materialized.frame
        if materialized.n_rows > max_task_rows:
            return _prefix_sums_by_range(
                df, keys, order_cols, value_cols, _count_ranges(df, materialized.n_rows)
            )
    return df.withColumns(
        {
            f"{name}_before": _sum_preceding(name, keys, order_cols)
            for name in value_cols
        }
    )


def with_row_number(
    df: DataFrame | MaterializedTable,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    start: int = 0,
    *,
    sizes: MaterializedTable | None = None,
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_cols``, per key or across the whole table.

    Only keys too large for a single task are range-partitioned and materialized. ``df`` is read
    several times, so materialize it first if it is expensive to compute.

    Args:
        sizes: All keys with their ``n_points`` and the ``largest`` metric, to avoid recounting.
    """
    n_rows, df = (
        (df.n_rows, df.frame) if isinstance(df, MaterializedTable) else (math.inf, df)
    )
    max_task_rows = limits.get_max_task_rows(df)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_cols))
        .cast("bigint")
    )
    row_number = (row_number - 1 + start).alias(output_col)
    if sizes is None:
        max_key_rows = n_rows
        counts = df.groupBy(*keys).agg(F.expr("count(1) AS _size"))
    else:
        max_key_rows = sizes.metrics["largest"]
        counts = sizes.frame.select(*keys, F.expr("n_points AS _size"))
    if max_key_rows <= max_task_rows:
        return df.select("*", row_number)
    hot_keys = store(
        counts.filter(F.col("_size") > max_task_rows), total=F.sum("_size")
    )
    if hot_keys.n_rows == 0:
        return df.select("*", row_number)

    n_ranges = _count_ranges(df, hot_keys.metrics["total"])
    if not keys:
        return _row_number_by_range(df, keys, order_cols, output_col, start, n_ranges)
    hot_df, other_df = (
        join_lookup(df, hot_keys, keys, how) for how in ("left_semi", "left_anti")
    )
    numbered = _row_number_by_range(
        hot_df, keys, order_cols, output_col, start, n_ranges
    )
    return numbered.unionByName(other_df.select("*", row_number)).select(
        *df.columns, output_col
    )


def _count_ranges(df: DataFrame, n_rows: int) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(n_rows / limits.get_max_task_rows(df)))


def _row_number_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    start: int,
    n_ranges: int,
) -> DataFrame:
    """Compute row numbers by offsetting the consecutive ids within each sorted range partition."""
    partitioned = df.repartitionByRange(
        n_ranges, *keys, *order_cols
    ).sortWithinPartitions(*keys, *order_cols)
    id_exprs = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = store(partitioned.withColumns(id_exprs)).frame
    range_keys = [*keys, "_range"]
    range_stats = partitioned.groupBy(range_keys).agg(
        F.expr("count(1) AS _n"), F.expr("min(_row) AS _first")
    )
    offset = _sum_preceding("_n", keys, ["_range"]) - F.col("_first") + start
    joined = join_lookup(
        partitioned,
        range_stats.withColumn("_offset", offset),
        range_keys,
        size_col="_n",
    )
    return joined.select(*df.columns, F.expr("_row + _offset").alias(output_col))


def _prefix_sums_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    n_ranges: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep them identical across both reads.
    partitioned = df.repartitionByRange(n_ranges, *keys, *order_cols)
    partitioned = store(partitioned.withColumn("_range", F.spark_partition_id())).frame
    range_keys = [*keys, "_range"]

    # Only a partition's first key can start in an earlier one, so each has at most one offset row.
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        *range_keys,
        F.row_number().over(Window.partitionBy(*keys).orderBy("_range")).alias("_nth"),
        *(
            _sum_preceding(name, keys, ["_range"]).alias(f"_carry_{name}")
            for name in value_cols
        ),
    )
    offsets = offsets.filter("_nth > 1").drop("_nth")

    prefix_sums = {
        f"{name}_before": _sum_preceding(name, range_keys, order_cols)
        + F.zeroifnull(f"_carry_{name}")
        for name in value_cols
    }
    joined = join_lookup(partitioned, offsets, range_keys, "left")
    return joined.withColumns(prefix_sums).select(*df.columns, *prefix_sums)


def _sum_preceding(
    value_col: str, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
