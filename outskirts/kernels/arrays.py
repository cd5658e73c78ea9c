"""Conversions between Arrow and NumPy, and the distance computation shared by all kernels."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, cols: Sequence[str]
) -> np.ndarray:
    """Stack the given columns into a matrix with one row per table row."""
    return np.column_stack([table[name].to_numpy() for name in cols])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def ragged_rows(values: np.ndarray, keep: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to a list, optionally filtered by the boolean mask ``keep``."""
    if keep is None:
        keep = np.ones(values.shape, dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(keep.sum(axis=1))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values[keep])


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to fit both limits, preserving order. A single row may exceed ``max_bytes``."""
    for batch in filter(len, batches):
        if len(batch) > max_rows or (len(batch) > 1 and batch.nbytes > max_bytes):
            mid = len(batch) // 2
            yield from iter_bounded_batches(
                [batch[:mid], batch[mid:]], max_rows, max_bytes
            )
        else:
            yield batch


def factorize_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a dense integer group id for each row, with one id per distinct key."""
    group_ids = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys:
        codes = pc.dictionary_encode(table[key].combine_chunks()).indices.to_numpy()
        combined_codes = pa.array(group_ids * table.num_rows + codes)
        group_ids = (
            pc.dictionary_encode(combined_codes).indices.to_numpy().astype(np.int64)
        )
    return group_ids


def row_indices_by_key(table: pa.Table, keys: Sequence[str]) -> list[np.ndarray]:
    """Return the row indices for each distinct key."""
    group_ids = factorize_keys(table, keys)
    return np.split(
        np.argsort(group_ids, kind="stable"), np.cumsum(np.bincount(group_ids))[:-1]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distance matrix, matching Spark's rounding exactly."""
    differences = map(np.subtract.outer, left.T, np.ascontiguousarray(right.T))
    result = np.square(next(differences))
    for difference in differences:
        result += np.square(difference, out=difference)
    return result
