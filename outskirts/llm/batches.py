"""Apply Arrow and NumPy functions to a column in size-limited slices."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.llm.documents import unique_column_name

# Chosen so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Spark sends Arrow batches of up to 64 MiB, and the JVM and Python each keep several off-heap
# copies. Use this smaller limit unless the session already sets one.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

Columns = Mapping[str, Any]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    output_schema: StructType | str,
) -> DataFrame:
    """Add the columns in ``output_schema``, replacing existing columns with the same names.

    ``func`` takes a slice of ``input_col`` and maps each output column name to one value per row.
    The other columns never leave the JVM.
    """
    struct = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(struct)

    @F.arrow_udf(struct)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, SLICE_BYTES):
                yield to_batch(func(chunk), arrow_schema).to_struct_array()

    _set_default_batch_bytes(df)
    temp_col = unique_column_name(df, *struct.names)
    fields = {name: F.col(temp_col)[name] for name in struct.names}
    return (
        df.withColumn(temp_col, compute_columns(input_col))
        .withColumns(fields)
        .drop(temp_col)
    )


def map_slices(
    df: DataFrame,
    input_col: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's slices and return a DataFrame with ``output_schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.column(0), SLICE_BYTES)
        )
        for columns in func(chunks):
            yield to_batch(columns, arrow_schema)

    _set_default_batch_bytes(df)
    return df.select(input_col.alias("source")).mapInArrow(
        process_partition, output_schema
    )


def iter_slices(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. A single row may exceed the limit."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from iter_slices(values[:mid], max_bytes)
        yield from iter_slices(values[mid:], max_bytes)
    elif len(values):
        yield values


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def strings_to_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the string data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _set_default_batch_bytes(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
