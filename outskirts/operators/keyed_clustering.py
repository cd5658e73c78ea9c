"""Per-key clustering: fit k-means and merge micro-clusters independently for each key.

There may be too many keys to collect their centers to the driver, so the centers stay in a
DataFrame. Points are packed into shards once, with large keys salted across several shards. Each
iteration scans the shards and shuffles only per-center sums. Points are labeled once at the end.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.defaults import FINE_K, N_CLUSTERS, POINT_ID, SCALED_AXES, SEED
from outskirts.functions.numeric import squared_norm
from outskirts.kernels.arrays import (
    lists_to_matrix,
    ragged_rows,
    row_indices_by_key,
    columns_to_matrix,
)
from outskirts.kernels.centers import member_sums, nearest_center, init_centers
from outskirts.kernels.linkage import agglomerative_labels
from outskirts.operators import kmeans
from outskirts.plans import limits
from outskirts.plans.bundles import map_bundles
from outskirts.plans.scratch import store
from outskirts.plans.skew import KeySalter, join_lookup


def with_clusters_per_key(
    points: DataFrame,
    keys: Sequence[str],
    k: int = FINE_K,
    n_clusters: int = N_CLUSTERS,
    cols: Sequence[str] = SCALED_AXES,
    seed: int = SEED,
    tolerance: float = kmeans.TOLERANCE,
    id_col: str = POINT_ID,
) -> DataFrame:
    """Cluster each key separately and add ``micro_cluster``, ``center`` and ``cluster_id``.

    Keys that have converged are excluded from later iterations.
    """
    salter = KeySalter(points, keys, limits.tile_rows(points))
    salted = salter.deal(points, by=[id_col])
    shard_keys = [*keys, "_shard"]
    coordinates = F.flatten(F.collect_list(F.array(*cols))).alias("_points")
    shards = store(
        salted.repartition(*shard_keys).groupBy(shard_keys).agg(coordinates)
    ).frame

    centers = _init_centers(points, keys, cols, k, seed)
    converged = []
    for _ in range(kmeans.MAX_STEPS):
        summary = _summarize_micro_clusters(shards, centers, keys, len(cols))
        summary = summary.withColumn(
            "_settled", _has_converged(keys, len(cols), tolerance)
        )
        summary = store(summary, left=F.expr("count_if(NOT _settled)"))
        converged.append(summary.frame.filter("_settled"))
        if not summary.metrics["left"]:
            break
        centers = summary.frame.filter("NOT _settled").select(
            *keys,
            "micro_cluster",
            F.expr("mean AS center"),
            F.expr("false AS _from_sample"),
        )
    else:
        raise kmeans.ConvergenceError

    mapping = store(
        _merge_clusters_per_key(reduce(DataFrame.union, converged), keys, n_clusters)
    )
    assigned = _assign_nearest_center(salted, salter.copy(mapping.frame), keys, cols)
    join_keys = [*keys, "micro_cluster"]
    added_cols = ["center", "cluster_id"]
    labeled = join_lookup(
        assigned, mapping, join_keys, select=added_cols, size_col="n_points"
    )
    return labeled.select(*points.columns, "micro_cluster", *added_cols)


def _summarize_micro_clusters(
    shards: DataFrame, centers: DataFrame, keys: Sequence[str], n_dims: int
) -> DataFrame:
    """Compute ``n_points``, ``mean`` and ``cost`` for each non-empty micro-cluster."""
    group_cols = [*keys, "_from_sample"]
    sum_cols = [f"_sum_{index}" for index in range(n_dims)]
    stat_cols = ["n_points", "cost", *sum_cols]

    def sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            center_lists = batch["_centers"]
            points = (
                flat.values.to_numpy().reshape(-1, n_dims) for flat in batch["_points"]
            )
            positions = (
                lists_to_matrix(row.values.field("center")) for row in center_lists
            )
            totals = list(map(member_sums, points, positions))
            key_rows = batch.select(group_cols).take(
                center_lists.value_parent_indices()
            )
            columns = [
                *key_rows.columns,
                *center_lists.flatten().flatten(),
                *np.concatenate(totals).T,
            ]
            yield pa.record_batch(
                columns, [*group_cols, "micro_cluster", "center", *stat_cols]
            )

    centers_agg = F.expr(
        "sort_array(collect_list(struct(micro_cluster, center))) AS _centers"
    )
    key_schema = centers.select(
        *group_cols, "micro_cluster", "center"
    ).schema.toNullable()
    schema = StructType(
        [*key_schema, *StructType.fromDDL(", ".join(f"{c} double" for c in stat_cols))]
    )
    return (
        join_lookup(shards, centers.groupBy(group_cols).agg(centers_agg), keys)
        .mapInArrow(sum_shards, schema)
        .filter("n_points > 0")
        .groupBy(key_schema.names)
        .agg(
            F.expr("bigint(sum(n_points)) AS n_points"),
            F.expr("sum(cost) AS cost"),
            F.array(*(F.sum(name) / F.sum("n_points") for name in sum_cols)).alias(
                "mean"
            ),
        )
    )


def _init_centers(
    points: DataFrame, keys: Sequence[str], cols: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Initialize each key's centers; ``_from_sample`` marks keys whose points were subsampled."""

    def init_group(sample: pa.Table) -> pa.Table:
        centers = init_centers(
            columns_to_matrix(sample, cols), sample["count"].to_numpy(), k, seed
        )
        key_rows = sample.select([*keys, "_from_sample"]).slice(0, len(centers))
        columns = [
            *key_rows.columns,
            np.arange(len(centers), dtype=np.int32),
            ragged_rows(centers),
        ]
        return pa.table(columns, [*key_rows.column_names, "micro_cluster", "center"])

    sizes = points.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        kmeans.approx_count_positions(cols).alias("_n_distinct"),
    )
    n_distinct = F.col("_n_distinct")
    joined = join_lookup(points, sizes, keys, size_col="_size")
    joined = joined.withColumn(
        "_from_sample", n_distinct > k * kmeans.SAMPLED_PER_CENTER
    )
    sample = kmeans.sample_for_init(
        joined, [*keys, "_from_sample"], cols, n_distinct, k, seed
    )
    center_fields = StructType.fromDDL("micro_cluster int, center array<double>")
    schema = StructType([*sample.drop(*cols, "count").schema, *center_fields])
    return sample.groupBy(*keys).applyInArrow(init_group, schema)


def _assign_nearest_center(
    points: DataFrame, centers: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Add ``micro_cluster``, the id of the nearest center in each point's shard."""
    shard_keys = [*keys, "_shard"]

    def assign(bundle: pa.Table) -> pa.Table:
        ids = bundle["micro_cluster"].fill_null(-1).to_numpy().copy()
        positions = columns_to_matrix(bundle, cols)
        is_point = ids < 0
        for rows in row_indices_by_key(bundle, shard_keys):
            point_idx = rows[is_point[rows]]
            center_idx = rows[~is_point[rows]]
            center_idx = center_idx[np.argsort(ids[center_idx])]
            ids[point_idx] = ids[center_idx][
                nearest_center(positions[point_idx], positions[center_idx])[0]
            ]
        assigned = bundle.drop_columns("micro_cluster").append_column(
            "micro_cluster", [ids]
        )
        return assigned.filter(is_point)

    coordinates = (F.col("center")[index].alias(col) for index, col in enumerate(cols))
    centers = centers.select(*shard_keys, *coordinates, "micro_cluster")
    combined = points.unionByName(centers, allowMissingColumns=True)
    return map_bundles(
        combined, shard_keys, assign, points.columns, "micro_cluster int"
    )


def _has_converged(keys: Sequence[str], n_dims: int, tolerance: float) -> Column:
    """Build a predicate on summary rows that is true when the row's key has converged."""
    shifts = [F.col("mean")[index] - F.col("center")[index] for index in range(n_dims)]
    key_window = Window.partitionBy(*keys)
    cost_reduction = F.sum(F.col("n_points") * squared_norm(shifts)).over(key_window)
    cost = F.sum("cost").over(key_window)
    n_points = F.sum("n_points").over(key_window)
    step_tolerance = F.when(F.col("_from_sample"), 0.0).otherwise(tolerance)
    return kmeans.has_converged(cost_reduction, cost, n_points, step_tolerance)


def _merge_clusters_per_key(
    summary: DataFrame, keys: Sequence[str], n_clusters: int
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("micro_cluster")
        centers = lists_to_matrix(group["center"])
        means = lists_to_matrix(group["mean"])
        labels = agglomerative_labels(
            centers, means, group["n_points"].to_numpy(), n_clusters
        )
        return group.append_column("cluster_id", group["micro_cluster"].take(labels))

    schema = StructType([*summary.schema, *StructType.fromDDL("cluster_id int")])
    return summary.groupBy(*keys).applyInArrow(merge_group, schema)
