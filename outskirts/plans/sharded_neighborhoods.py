"""Neighbourhood queries for a ``min_samples`` so large that nearby cells alone overload a task.

The query points in each small square, and the target points in and around it, are both salted
into shards of bounded size. Each shard pair is one unit of work, and the results are aggregated
per point. Cell bounding boxes are enough to classify most points; only the rest need exact counts.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.kernels.arrays import factorize_keys, columns_to_matrix
from outskirts.kernels.density import CellIndex, GridPoints
from outskirts.plans import limits
from outskirts.plans.bundles import map_bundles
from outskirts.plans.grid import CELL_COLS, NEIGHBOR_OFFSETS
from outskirts.plans.scratch import store
from outskirts.plans.skew import KeySalter, join_lookup

SQUARE = ("_square_x", "_square_y")
# The side length of a square and the maximum distance to a neighbour, both in cells.
SQUARE_CELLS, REACH_CELLS = 6, 2

# Computes result columns for the query points from a target shard's cell index and rows.
ShardQueryFn = Callable[[GridPoints, CellIndex, pa.Table], Sequence[np.ndarray]]


def classify_in_shards(
    df: DataFrame,
    dense_cells: DataFrame,
    keys: Sequence[str],
    levels: list[str],
    id_col: str,
    trace_cells: bool,
) -> DataFrame:
    """Add the density columns described in ``plans.neighborhoods``, given the ``dense_cells``."""

    def compute_bounds(
        queries: GridPoints, index: CellIndex, _: pa.Table
    ) -> Sequence[np.ndarray]:
        return index.bounds(queries)

    def count_neighbors(
        queries: GridPoints, index: CellIndex, _: pa.Table
    ) -> Sequence[np.ndarray]:
        return [index.count_all(queries)]

    def compute_reachability(
        queries: GridPoints, index: CellIndex, targets: pa.Table
    ) -> Sequence[np.ndarray]:
        n_reachable_levels = np.zeros(len(queries.x), dtype=np.int64)
        for level in range(len(levels)):
            is_core = targets["_core_under"].to_numpy() > level
            core_index = CellIndex(index.targets[is_core], index.steps)
            n_reachable_levels += (
                core_index.count(queries, [np.ones(len(queries.x))]) > 0
            )
        bits = targets["_bit"].to_numpy()[is_core]
        return n_reachable_levels, (
            core_index.touched(queries, bits) if trace_cells else 0 * n_reachable_levels
        )

    def run_query(
        df: DataFrame,
        query_filter: str,
        target_filter: str,
        query_fn: ShardQueryFn,
        **agg_fns: str,
    ) -> DataFrame:
        shard_results = _query_shards(
            df.filter(query_filter),
            df.filter(target_filter),
            keys,
            id_col,
            query_fn,
            list(agg_fns),
        )
        aggregates = (
            F.expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in agg_fns.items()
        )
        point_keys = [*keys, id_col]
        joined = df.join(
            shard_results.groupBy(point_keys).agg(*aggregates), point_keys, "left"
        )
        return store(joined.fillna(0, list(agg_fns))).frame

    flag_exprs = ["true AS _dense"]
    df = join_lookup(
        df,
        dense_cells,
        [*keys, *CELL_COLS],
        "left",
        select=flag_exprs,
        size_col="_size",
    )
    df = df.fillna({"_dense": False}).withColumn("_core_under", F.lit(0))
    df = run_query(df, "NOT _dense", "true", compute_bounds, _least="sum", _most="sum")
    needs_exact_count = " OR ".join(
        f"_least < {level} AND {level} <= _most" for level in levels
    )
    df = run_query(df, needs_exact_count, "true", count_neighbors, _count="sum")

    is_core_exprs = (
        f"int(_dense OR greatest(_least, _count) >= {level})" for level in levels
    )
    df = df.withColumn("_core_under", F.expr(" + ".join(is_core_exprs)))
    needs_reachability = "NOT _dense" if trace_cells else f"_core_under < {len(levels)}"
    df = run_query(
        df,
        needs_reachability,
        "_core_under > 0",
        compute_reachability,
        _reached="max",
        _bits="bit_or",
    )
    return df.selectExpr(
        "*",
        "int(greatest(_reached, _core_under)) AS _reached_under",
        "int(_bits) AS _touched",
    )


def _query_shards(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    id_col: str,
    query_fn: ShardQueryFn,
    output_cols: list[str],
) -> DataFrame:
    """Return the ``output_cols`` of ``query_fn``, with one row per query point and target shard."""
    square_keys = [*keys, *SQUARE]
    width = SQUARE_CELLS + 2 * REACH_CELLS
    shard_pair_keys = [*square_keys, "_asking_shard", "_shard"]
    cell_offsets = np.array([dx * width + dy for dx, dy in NEIGHBOR_OFFSETS])

    def process_batch(batch: pa.Table) -> pa.Table:
        local_coords = (
            columns_to_matrix(batch, CELL_COLS)
            + REACH_CELLS
            - columns_to_matrix(batch, SQUARE) * SQUARE_CELLS
        )
        cell_ids = (
            factorize_keys(batch, shard_pair_keys) * width + local_coords[:, 0]
        ) * width + local_coords[:, 1]
        batch = batch.append_column("_cell", [cell_ids]).sort_by("_cell")
        is_query = batch["_asks"].to_numpy()
        result, target_table = batch.filter(is_query), batch.filter(~is_query)
        query_points, target_points = (
            GridPoints(
                *(table[name].to_numpy() for name in ("_cell", "_x", "_y", "_eps"))
            )
            for table in (result, target_table)
        )
        for name, values in zip(
            output_cols,
            query_fn(
                query_points, CellIndex(target_points, cell_offsets), target_table
            ),
        ):
            result = result.append_column(name, [values])
        return result

    def assign_squares(df: DataFrame, margin: int) -> DataFrame:
        df = df.select(
            *keys, id_col, *CELL_COLS, "_x", "_y", "_eps", "_bit", "_core_under"
        )
        for axis in "xy":
            bounds = (
                f"floor((_cell_{axis} + {n}) / {SQUARE_CELLS})"
                for n in (-margin, margin)
            )
            df = df.withColumn(
                f"_square_{axis}", F.explode(F.sequence(*map(F.expr, bounds)))
            )
        return df.withColumn("_asks", F.lit(margin == 0))

    queries, targets = assign_squares(queries, 0), assign_squares(targets, REACH_CELLS)
    query_salter, target_salter = (
        KeySalter(df, square_keys, limits.tile_rows(df)) for df in (queries, targets)
    )
    queries = query_salter.deal(queries, [id_col]).withColumnRenamed(
        "_shard", "_asking_shard"
    )
    targets = query_salter.copy(targets).withColumnRenamed("_shard", "_asking_shard")
    combined = target_salter.copy(queries).unionByName(
        target_salter.deal(targets, [id_col])
    )
    added_schema = ", ".join(f"{name} bigint" for name in output_cols)
    return map_bundles(
        combined, shard_pair_keys, process_batch, [*keys, id_col], added_schema
    )
