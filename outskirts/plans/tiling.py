"""Spatial partitioning of large keys into rectangular tiles with a bounded number of positions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.plans import limits
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup

# Maximum slabs per tile split, and each slab's target size as a fraction of tile capacity.
MAX_SLABS = 16
TARGET_FILL = 0.7
# Number of hash sample quantiles to choose split points from, and the sample size per full tile.
N_QUANTILES = 128
SAMPLES_PER_TILE = 256

SPLIT_COLS = tuple(f"_cut_{index}" for index in range(1, MAX_SLABS))


@dataclass(frozen=True)
class Tiling:
    """Hierarchical, density-adaptive partitioning of rows by their ``_x``, ``_y`` position.

    Each level is a table of the tiles that were still over capacity, with their split points
    along the longer axis. A key that fits in a single tile appears in no level, and only such
    keys have tile id 0.
    """

    keys: tuple[str, ...]
    levels: tuple[MaterializedTable, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str]) -> "Tiling":
        """Split tiles until none holds more distinct positions than the session's tile size."""
        capacity = limits.tile_rows(df)
        stride = max(1, capacity // SAMPLES_PER_TILE)
        sampled_df = df.filter(f"pmod(xxhash64(_x, _y, 'tile'), {stride}) = 0")
        sample = store(sampled_df.select(*keys, "_x", "_y").distinct()).frame
        tiling = cls(tuple(keys))
        while tiling._has_tile_over(sample, capacity // stride):
            tiled_sample = tiling.with_home_tile(sample)
            level = store(
                _compute_tile_splits(tiled_sample, tiling.tile_keys, stride, capacity)
            )
            tiling = replace(tiling, levels=(*tiling.levels, level))
        return tiling

    @property
    def tile_keys(self) -> list[str]:
        """The columns that identify a tile."""
        return [*self.keys, "_tile"]

    def with_home_tile(self, df: DataFrame) -> DataFrame:
        """Add ``_tile``, the id of the tile that contains the row's position."""
        df = df.selectExpr("*", "0L AS _tile")
        tile_id = F.expr(_tile_id_expr(_slab_index_expr("_along")))
        for level in self.levels:
            df = (
                self._with_cuts(df, level)
                .withColumn("_tile", tile_id)
                .select(df.columns)
            )
        return df

    def with_tiles_in_reach(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``_tile`` within distance ``_reach`` of it on both axes.

        ``_crosses`` is true for all copies of a row that is replicated to more than one tile.
        """
        df = df.selectExpr("*", "0L AS _tile", "false AS _crosses")
        margin = "_reach * 1.000001D"
        child_tile_exprs = {
            "_tile": F.expr(_tile_id_expr("_slab")),
            "_crosses": F.expr("_crosses OR _slab > _first OR _slab < _last"),
        }
        for level in self.levels:
            df = (
                self._with_cuts(df, level)
                .selectExpr(
                    "*", f"_along - {margin} AS _from", f"_along + {margin} AS _to"
                )
                .selectExpr(
                    "*",
                    f"{_slab_index_expr('_from')} AS _first",
                    f"{_slab_index_expr('_to')} AS _last",
                )
                .selectExpr("*", "explode(sequence(_first, _last)) AS _slab")
                .withColumns(child_tile_exprs)
                .select(df.columns)
            )
        return df

    def _has_tile_over(self, df: DataFrame, max_rows: int) -> bool:
        sizes = self.with_home_tile(df).groupBy(self.tile_keys).count()
        return not sizes.filter(F.col("count") > max_rows).isEmpty()

    def _with_cuts(self, df: DataFrame, level: MaterializedTable) -> DataFrame:
        joined = join_lookup(
            df,
            level,
            self.tile_keys,
            "left",
            select=["_cuts_x", *SPLIT_COLS],
            size_col="_size",
        )
        return joined.selectExpr("*", "if(_cuts_x, _x, _y) AS _along")


def _compute_tile_splits(
    sample: DataFrame, tile_keys: list[str], stride: int, capacity: int
) -> DataFrame:
    """Return the split axis and ascending split points of each oversized tile, padded with nulls.

    Split points come from the distinct values above the minimum, so even tiles with many ties split.
    """
    quantiles = [(index + 0.5) / N_QUANTILES for index in range(N_QUANTILES)]
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in quantiles)
    n_tiles = f"ceil(_size / {capacity * TARGET_FILL}D)"
    n_slabs = f"if({n_tiles} <= {MAX_SLABS}, {n_tiles}, least({MAX_SLABS}, ceil(sqrt({n_tiles}))))"
    split_expr = "_values[int(greatest(1, i * size(_values) DIV _n))]"
    return (
        sample.groupBy(tile_keys)
        .agg(
            F.expr(f"count(1) * {stride} AS _size"),
            *(
                F.expr(
                    f"percentile_approx(_{axis}, array({quantiles_sql}), 1000) AS _{axis}s"
                )
                for axis in "xy"
            ),
        )
        .filter(f"_size > {capacity}")
        .selectExpr(
            "*", "array_max(_xs) - _xs[0] >= array_max(_ys) - _ys[0] AS _cuts_x"
        )
        .selectExpr(
            "*", "array_distinct(if(_cuts_x, _xs, _ys)) AS _values", f"{n_slabs} AS _n"
        )
        .selectExpr("*", f"transform(sequence(1, _n - 1), i -> {split_expr}) AS _cuts")
        .select(
            *tile_keys,
            "_size",
            "_cuts_x",
            *(
                F.expr(f"get(_cuts, {index}) AS {name}")
                for index, name in enumerate(SPLIT_COLS)
            ),
        )
    )


def _tile_id_expr(slab_index: str) -> str:
    """Build the SQL for a child tile id, numbered like a heap node. Unsplit tiles keep their id."""
    return f"if(_cuts_x IS NULL, _tile, _tile * {MAX_SLABS} + 1 + {slab_index})"


def _slab_index_expr(value: str) -> str:
    return (
        "("
        + " + ".join(f"if({split_col} <= {value}, 1, 0)" for split_col in SPLIT_COLS)
        + ")"
    )
