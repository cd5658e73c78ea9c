"""Batched NumPy processing for a large number of bounded-size groups."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_bundles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    keep_cols: Sequence[str],
    added_ddl: str,
    post_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``func`` to bundles: Arrow tables that each hold all rows for one or more keys.

    ``applyInArrow`` makes one call per key, and for small groups that overhead far exceeds the
    computation itself. The caller must first split any group too large for a task's memory.

    Args:
        keep_cols: The columns of ``df`` that ``func`` returns.
        added_ddl: DDL schema of the columns that ``func`` adds.
        post_shuffle: Transform applied after the shuffle, to add columns that are cheaper to
            compute than to shuffle.
    """
    partitioned = df.withColumn("_hash", F.xxhash64(*keys)).repartition("_hash")
    df = post_shuffle(partitioned.sortWithinPartitions("_hash"))
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(added_ddl)]
    )
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_bundle(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        bundle = pa.Table.from_batches(batches).combine_chunks()
        if bundle.num_rows == 0:
            return []
        return (
            func(bundle)
            .select(arrow_schema.names)
            .cast(arrow_schema)
            .to_batches(10_000)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            last_hash = batch["_hash"][-1]
            if buffer and buffer[0]["_hash"][0] == last_hash:
                buffer.append(batch)
            else:
                split_idx = pc.index(batch["_hash"], last_hash).as_py()
                yield from process_bundle([*buffer, batch[:split_idx]])
                buffer = [batch[split_idx:]]
        if buffer:
            yield from process_bundle(buffer)

    return df.mapInArrow(process_partition, schema)
