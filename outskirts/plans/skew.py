"""Joins for skewed data, where a single key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.plans import limits
from outskirts.plans.scratch import MaterializedTable, ensure_materialized, store

# Expected number of sampled rows for a key right at the hot key threshold.
SAMPLES_PER_HOT_KEY = 200


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    *,
    select: Sequence[str] | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row, or a small fixed number of rows, per key.

    A lookup within the row and byte limits is broadcast. Otherwise only its hot key entries are
    broadcast, which avoids shuffling the skewed rows, and the other rows use a shuffle join.
    That reads ``df`` twice, so avoid long chains of large lookups.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        select: The lookup columns to add, as SQL expressions. Defaults to all columns.
        size_col: For a lookup with one row per key, the column holding each key's row count.
            Without it, hot keys are detected by sampling ``df``, which rules out streaming input.
    """
    keys = list(keys)
    lookup = ensure_materialized(lookup)
    lookup_df = lookup.frame
    if select is not None:
        lookup_df = lookup_df.select(*keys, *map(F.expr, select))
    row_bytes = max(1, lookup.n_bytes // max(lookup.n_rows, 1))
    max_broadcast_rows = min(
        limits.get_max_broadcast_rows(df),
        limits.get_max_broadcast_bytes(df) // row_bytes,
    )
    if lookup.n_rows <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), keys, how)

    hot_threshold = limits.get_max_task_rows(df)
    if size_col is None:
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_threshold)
        sample = df.select(*keys).sample(fraction, seed=0)
        sizes = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_size"))
        # Expand to one row per lookup entry, so the row limit also bounds the broadcast entries.
        sizes = sizes.join(lookup_df.select(*keys), keys, "left")
    else:
        sizes = lookup.frame.select(*keys, F.col(size_col).alias("_size"))
    hot_key_sizes = _find_hot_keys(sizes, hot_threshold, max_broadcast_rows)
    if hot_key_sizes.n_rows == 0:
        return df.join(lookup_df, keys, how)

    hot_keys = F.broadcast(hot_key_sizes.frame.select(*keys))
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys, keys, "left_semi"))
    broadcast_joined = df.join(hot_keys, keys, "left_semi").join(
        hot_lookup_df, keys, how
    )
    shuffle_joined = df.join(hot_keys, keys, "left_anti").join(lookup_df, keys, how)
    return broadcast_joined.unionByName(shuffle_joined)


def fits_broadcast(lookup: MaterializedTable) -> bool:
    """Return whether a lookup is within both broadcast limits, so a join reads its input once."""
    within_row_limit = lookup.n_rows <= limits.get_max_broadcast_rows(lookup.frame)
    return within_row_limit and lookup.n_bytes <= limits.get_max_broadcast_bytes(
        lookup.frame
    )


class KeySalter:
    """Salt hot keys by hashing one side of a join into shards and replicating the other side.

    ``deal`` and ``copy`` both add a ``_shard`` column. Joining on it along with the keys matches
    every pair of rows exactly once, with at most about ``max_rows`` hashed rows per shard.
    ``n_rows`` is an optional upper bound on the size of ``df`` that avoids counting a small table.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_rows: int,
        n_rows: int | None = None,
    ):
        self._keys = list(keys)
        self._counts = None
        if n_rows is None or n_rows > max_rows:
            sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
            hot_key_sizes = _find_hot_keys(
                sizes, max_rows, limits.get_max_broadcast_rows(df)
            )
            if hot_key_sizes.n_rows:
                n_shards = F.ceil(F.col("_size") / max_rows).cast("int")
                self._counts = F.broadcast(
                    hot_key_sizes.frame.select(*keys, n_shards.alias("_n_shards"))
                )

    def deal(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row to one shard of its key by hashing the ``by`` columns."""
        shard = F.pmod(F.xxhash64(*by), F.col("_n_shards")).cast("int")
        return self._with_counts(df).withColumn("_shard", shard).drop("_n_shards")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        shard = F.expr("explode(sequence(0, _n_shards - 1))")
        return self._with_counts(df).withColumn("_shard", shard).drop("_n_shards")

    def _with_counts(self, df: DataFrame) -> DataFrame:
        if self._counts is None:
            return df.withColumn("_n_shards", F.lit(1))
        return df.join(self._counts, self._keys, "left").fillna({"_n_shards": 1})


def _find_hot_keys(
    sizes: DataFrame, hot_threshold: int, max_keys: int
) -> MaterializedTable:
    """Return the keys above ``hot_threshold``, doubling it until the result can be broadcast."""
    while True:
        hot_key_sizes = store(sizes.filter(F.col("_size") > hot_threshold))
        if hot_key_sizes.n_rows <= max_keys:
            return hot_key_sizes
        sizes = hot_key_sizes.frame
        hot_threshold = 2 * hot_threshold
