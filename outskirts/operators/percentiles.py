"""Percentiles per cluster, for clusters of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.plans.ordering import with_prefix_sums
from outskirts.plans.scratch import store
from outskirts.plans.skew import join_lookup

# Log-scale buckets, two per power of two, numbered in value order. Doubles span about 2,100
# powers of two, which bounds the number of buckets.
LOG_BUCKET_EXPR = (
    "if(_value = 0, 0, sign(_value) * (floor(2 * log2(abs(_value))) + 2200))"
)


def exact_percentile(
    df: DataFrame, keys: Sequence[str], col: str, quantile: float
) -> DataFrame:
    """Compute ``n_points``, ``max_value`` and the linearly interpolated ``percentile`` per cluster.

    Spark's built-in ``percentile`` holds all of a cluster's values in one task. This instead uses
    a histogram to find the buckets around the target rank, and ranks only the values in them.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"quantile must be between 0 and 1, not {quantile}.")
    values = df.select(*keys, F.col(col).alias("_value"))
    buckets = store(
        _find_percentile_buckets(values, keys, quantile), largest=F.max("_band_size")
    )
    group_cols = [*keys, "n_points", "max_value", "_position"]
    candidates = (
        join_lookup(values, buckets, keys, size_col="n_points")
        .filter("_value BETWEEN _from AND _to")
        .groupBy(*group_cols, "_value")
        .agg(F.expr("count(1) AS _copies"))
    )
    ranked = with_prefix_sums(
        candidates,
        keys,
        ["_value"],
        ["_copies"],
        max_key_rows=buckets.metrics["largest"],
    )
    bounds = ranked.groupBy(*group_cols).agg(
        F.expr("max(if(_copies_before <= floor(_position), _value, NULL)) AS _lower"),
        F.expr("max(if(_copies_before <= ceil(_position), _value, NULL)) AS _upper"),
    )
    interpolated = F.expr(
        "least(_lower + (_upper - _lower) * (_position - floor(_position)), _upper)"
    )
    return bounds.select(
        *keys, "n_points", interpolated.alias("percentile"), "max_value"
    )


def approximate_percentile(
    df: DataFrame, keys: Sequence[str], col: str, quantile: float, accuracy: int = 10000
) -> DataFrame:
    """Compute ``n_points`` and an approximate ``percentile`` per cluster in a single pass.

    The relative rank error is at most ``1 / accuracy``.
    """
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.percentile_approx(col, quantile, accuracy).alias("percentile"),
    )


def _find_percentile_buckets(
    values: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    """Find the value range, ``_from`` to ``_to``, that contains each cluster's percentile.

    ``_position`` is the percentile's fractional rank within that range.
    """
    histogram = values.groupBy(*keys, F.expr(LOG_BUCKET_EXPR).alias("_band")).agg(
        F.expr("count(1) AS _size"),
        F.expr("min(_value) AS _from"),
        F.expr("max(_value) AS _to"),
    )
    running_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = histogram.withColumns(
        {
            "n_points": F.sum("_size").over(full_window),
            "max_value": F.max("_to").over(full_window),
            "_start": F.sum("_size").over(running_window) - F.col("_size"),
        }
    )
    return (
        bucket_offsets.withColumn(
            "_position", (F.col("n_points") - 1) * float(quantile)
        )
        .filter("_start <= ceil(_position) AND floor(_position) < _start + _size")
        .groupBy(*keys, "n_points", "max_value")
        .agg(
            F.expr("min(_from) AS _from"),
            F.expr("max(_to) AS _to"),
            F.expr("sum(_size) AS _band_size"),
            F.expr("max(_position) - min(_start) AS _position"),
        )
    )
