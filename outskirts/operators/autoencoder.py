"""Train a deep linear autoencoder per cluster with mini-batch gradient descent.

All clusters follow the same procedure. Points are split into shards, each shard trains a replica
of the network, and every few epochs the replicas are averaged (McDonald, Hall and Mann, 2010)
along with Adam's moment estimates. With a single shard this reduces to plain Adam, so the cluster
is trained without synchronization and the task emits only the final model.

The last shard is padded with points from the previous shard but weighted by its unpadded size.
Every replica therefore runs the full number of steps, and a new shard gains weight gradually.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts import defaults
from outskirts.defaults import POINT_ID, SCALED_AXES
from outskirts.kernels.arrays import iter_bounded_batches, lists_to_matrix, ragged_rows
from outskirts.kernels.networks import Architecture, train
from outskirts.operators.reconstruction import MODEL_PARTS
from outskirts.plans.ordering import with_row_number
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup
from outskirts.session import default_setting

# Each row holds an entire shard, so use smaller Arrow batches unless the session sets a size.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 10 * 2**20
# Limits on the networks and bytes trained at once, regardless of the Arrow batch size.
MAX_NETWORKS, MAX_BYTES = 256, 16 * 2**20
UNTRAINED = "CAST(NULL AS array<double>) AS _state"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Training:
    """Layer widths and training hyperparameters. Training is deterministic for a given seed.

    ``shard_rows`` is a hyperparameter rather than a session limit because it affects results:
    the number of steps per epoch grows with cluster size up to this value, then stays constant.
    """

    widths: tuple[int, ...] = defaults.LAYER_WIDTHS
    epochs: int = defaults.EPOCHS
    batch_size: int = defaults.BATCH_SIZE
    learning_rate: float = defaults.LEARNING_RATE
    shard_rows: int = 50_000
    epochs_between_averages: int = 5
    seed: int = defaults.SEED


def train_autoencoders(
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = SCALED_AXES,
    training: Training = Training(),
    id_col: str = POINT_ID,
) -> DataFrame:
    """Train one model per cluster, in the format expected by ``operators.reconstruction``."""
    if training.widths[-1] != len(cols) or 1 not in training.widths[:-1]:
        raise ValueError(
            "The layers must narrow to width 1 and end as wide as the input."
        )
    if training.epochs < 1:
        raise ValueError("Training takes at least one epoch.")
    for key in keys:
        points = points.filter(F.col(key).isNotNull())
    id_hash = F.xxhash64(id_col, F.lit(training.seed)).alias("_ticket")
    samples = points.select(*keys, id_hash, F.array(*cols).alias("_point"))
    cluster_sizes = points.groupBy(*keys).agg(F.expr("count(1) AS n_points"))
    large_clusters = store(
        cluster_sizes.filter(F.col("n_points") > training.shard_rows)
    )
    with default_setting(points.sparkSession, BATCH_SETTING, str(BATCH_BYTES)):
        models = _train_single_shard(
            join_lookup(samples, large_clusters, keys, "left_anti"), keys, training
        )
        if large_clusters.n_rows:
            shards = store(
                _build_shards(
                    join_lookup(samples, large_clusters, keys),
                    keys,
                    training.shard_rows,
                )
            )
            models = models.unionByName(_train_multi_shard(shards, keys, training))
        return store(models).frame


def _train_single_shard(
    samples: DataFrame, keys: Sequence[str], training: Training
) -> DataFrame:
    """Train models for clusters that fit in one shard and need no parameter averaging."""
    shards = _aggregate_shards(samples, keys).selectExpr(
        "*", "bigint(size(_tickets)) AS n_points", UNTRAINED
    )
    trainer = _make_trainer([*keys, "n_points"], training, range(training.epochs))
    return _states_to_models(shards, keys, Architecture(training.widths), trainer)


def _train_multi_shard(
    shards: MaterializedTable, keys: Sequence[str], training: Training
) -> DataFrame:
    """Train models for multi-shard clusters, averaging the replicas every few epochs."""
    sync_interval = training.epochs_between_averages
    passthrough_cols = [*keys, "n_points", "_share"]
    inputs = shards.frame.selectExpr("*", UNTRAINED)
    states = None
    for start in range(0, training.epochs, sync_interval):
        if states is not None:
            inputs = join_lookup(shards.frame, states, keys, select=["_state"])
        trainer = _make_trainer(
            passthrough_cols,
            training,
            range(start, min(start + sync_interval, training.epochs)),
        )
        states = _average(
            inputs.mapInArrow(
                trainer, inputs.select(*passthrough_cols, "_state").schema
            ),
            keys,
        )
    return _states_to_models(states, keys, Architecture(training.widths))


def _build_shards(samples: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Split clusters into shards of ``size`` points, one row each, weighted by ``_share``."""
    numbered = with_row_number(samples, keys, ["_ticket"], "_place")
    base_shard = f"_place DIV {size}"
    last_shard = f"(n_points - 1) DIV {size}"
    shard_ids = f"array_distinct(array({base_shard}, if(_place >= n_points - {size}, {last_shard}, {base_shard})))"
    sharded = numbered.select(
        *samples.columns, F.explode(F.expr(shard_ids)).alias("_shard")
    )
    weight = f"least(n_points - _shard * {size}, {size}) / n_points AS _share"
    return _aggregate_shards(sharded, keys, "n_points", "_shard").selectExpr(
        "*", weight
    )


def _aggregate_shards(
    samples: DataFrame, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Collect each shard into one row with ``_points``, ``_tickets`` and a per-cluster ``_seed``."""
    shard_keys = [*keys, *extra_keys]
    return (
        samples.repartition(*shard_keys)
        .groupBy(shard_keys)
        .agg(F.expr("collect_list(struct(_ticket, _point)) AS _members"))
        .select(
            *shard_keys,
            F.shiftrightunsigned(F.xxhash64(*keys), 1).alias("_seed"),
            F.expr("_members._ticket AS _tickets"),
            F.expr("flatten(_members._point) AS _points"),
        )
    )


def _make_trainer(
    kept: list[str], training: Training, epochs: range
) -> Callable[[Batches], Batches]:
    """Build a trainer that resumes from each shard's ``_state``, or its cluster's seed if null."""
    architecture = Architecture(training.widths)
    seed = training.seed
    batch_size = training.batch_size
    learning_rate = training.learning_rate

    def get_or_init_state(row: dict) -> np.ndarray:
        if row["_state"] is not None:
            return np.reshape(row["_state"], (3, *architecture.shape))
        network = architecture.initial(np.random.default_rng([seed, row["_seed"]]))
        return np.stack([network, *np.zeros((2, *network.shape))])

    def train_batches(batches: Batches) -> Batches:
        for batch in iter_bounded_batches(batches, MAX_NETWORKS, MAX_BYTES):
            states = np.stack(
                list(
                    map(
                        get_or_init_state, batch.select(["_seed", "_state"]).to_pylist()
                    )
                )
            )
            id_hashes = [row.values.to_numpy() for row in batch["_tickets"]]
            width = architecture.widths[-1]
            points = [
                row.values.to_numpy().reshape(-1, width) for row in batch["_points"]
            ]
            states = train(
                architecture,
                states,
                points,
                id_hashes,
                epochs,
                batch_size,
                learning_rate,
            )
            flat_states = ragged_rows(states.reshape(len(batch), -1))
            yield batch.select(kept).append_column("_state", flat_states)

    return train_batches


def _average(copies: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        copies.selectExpr("*", "posexplode(_state) AS (_index, _value)")
        .groupBy(*keys, "n_points", "_index")
        .agg(F.expr("sum(_value * _share) AS _value"))
        .groupBy(*keys, "n_points")
        .agg(
            F.expr("sort_array(collect_list(struct(_index, _value)))._value AS _state")
        )
    )


def _states_to_models(
    df: DataFrame,
    keys: Sequence[str],
    architecture: Architecture,
    trainer: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Convert each ``_state`` to a model, running ``trainer`` first in the same Python worker."""
    passthrough_cols = [*keys, "n_points"]

    def collapse_networks(batches: Batches) -> Batches:
        for batch in trainer(batches):
            networks = lists_to_matrix(batch["_state"]).reshape(
                -1, 3, *architecture.shape
            )[:, 0]
            encoders, decoders, anchors = architecture.collapse(networks)
            parts = map(
                ragged_rows, (np.zeros_like(anchors), encoders, decoders, anchors)
            )
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *parts],
                [*passthrough_cols, *MODEL_PARTS],
            )

    models = df.select(
        *passthrough_cols, *(F.col("_state").alias(name) for name in MODEL_PARTS)
    )
    return df.mapInArrow(collapse_networks, models.schema)
