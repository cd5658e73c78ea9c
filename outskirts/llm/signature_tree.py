"""Signature trees over bounded blocks of token sets, with dual-tree traversal for similarity joins."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.kernels.components import connected_component_roots
from outskirts.llm.batches import Columns

FANOUT = 4
# Width of a block's hashed root bitmap, which Spark uses to prune block pairs.
ROOT_BITS = 8192
# Maximum number of 64-bit words compared in one traversal step.
WORDS_PER_STEP = 2**16


class Level(NamedTuple):
    """One tree level: for each node, the OR of its leaf bitmaps and their min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def root_signatures(blocks: pa.ListArray) -> Columns:
    """Compute each block's ``bitmap`` and ``slack`` (max tokens a set loses to hash collisions)."""
    bitmaps, slacks = [], []
    for block in blocks:
        set_indices, tokens = _flat_tokens(block.values)
        leaves = _bitmaps(set_indices, tokens % ROOT_BITS, len(block), ROOT_BITS)
        n_bits = np.bitwise_count(leaves).sum(axis=1, dtype=np.int64)
        bitmaps.append(np.bitwise_or.reduce(leaves).view(np.int64))
        slacks.append((np.bincount(set_indices, minlength=len(block)) - n_bits).max())
    return {"bitmap": bitmaps, "slack": slacks}


def link_blocks(pairs: Iterator[pa.StructArray], percent: int) -> Iterator[Columns]:
    """Link similar sets across blocks ``left`` and ``right``, or within ``left`` if ``right`` is null.

    Matching pairs are never output. Each linked set gets one row with ``n_links``, the number of
    documents it matches in this block pair, and ``root``, the root of its connected component.
    """
    for batch in pairs:
        results = [
            _link_blocks(pair["left"].values, pair["right"].values, percent)
            for pair in batch
        ]
        yield dict(
            zip(("set_id", "root", "n_links"), map(np.concatenate, zip(*results)))
        )


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[Level]:
    """Build the tree levels bottom-up, grouping children in input order."""
    levels = [Level(bitmaps, sizes, sizes)]
    for _ in range(height):
        starts = np.arange(0, len(levels[-1].bitmaps), FANOUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[-1])
        levels.append(
            Level(*(ufunc.reduceat(values, starts) for ufunc, values in reductions))
        )
    return levels


def find_similar_leaf_pairs(
    left: list[Level], right: list[Level], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar leaf pairs from two trees of equal height, or within one tree."""
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, root, root)]
    batch_size = max(1, WORDS_PER_STEP // left[0].bitmaps.shape[1])
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    while stack:
        depth, a, b = stack.pop()
        is_candidate = _may_link(left[depth], a, right[depth], b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if depth == 0:
            yield (a[a < b], b[a < b]) if left is right else (a, b)
            continue
        a = np.add.outer(a * FANOUT, left_offsets).ravel()
        b = np.add.outer(b * FANOUT, right_offsets).ravel()
        is_valid = (a < len(left[depth - 1].bitmaps)) & (
            b < len(right[depth - 1].bitmaps)
        )
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    depth - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )


def _may_link(
    left: Level, a: np.ndarray, right: Level, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether the upper bound on Jaccard similarity meets the threshold. Exact for leaves."""
    overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(overlap, np.minimum(left.largest[a], right.largest[b]))
    sizes = np.maximum(left.smallest[a], overlap) + np.maximum(
        right.smallest[b], overlap
    )
    return 100 * overlap >= percent * (sizes - overlap)


def _link_blocks(
    left: pa.StructArray, right: pa.StructArray | None, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = left if right is None else pa.concat_arrays([left, right])
    ids, sizes, copies = (
        sets.field(name).to_numpy() for name in ("set_id", "size", "copies")
    )
    bitmaps = _exact_bitmaps(sets, len(left))
    height = next(h for h in range(64) if FANOUT**h >= len(sets))
    offset = 0 if right is None else len(left)
    left_tree = build_tree(bitmaps[: len(left)], sizes[: len(left)], height)
    right_tree = (
        left_tree
        if right is None
        else build_tree(bitmaps[offset:], sizes[offset:], height)
    )

    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for a, b in find_similar_leaf_pairs(left_tree, right_tree, percent):
        b = b + offset
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = connected_component_roots(
            len(roots), np.column_stack([roots[a], roots[b]])
        )[roots]
    is_linked = n_links > 0
    return ids[is_linked], ids[roots[is_linked]], n_links[is_linked]


def _exact_bitmaps(sets: pa.StructArray, n_left: int) -> np.ndarray:
    """Build bitmaps with one bit per token shared by both blocks, or by two sets in a self-join."""
    set_indices, tokens = _flat_tokens(sets)
    codes = pc.dictionary_encode(tokens).indices.to_numpy()
    total_counts = np.bincount(codes)
    if n_left == len(sets):
        is_shared = total_counts > 1
    else:
        left_counts = np.bincount(
            codes[set_indices < n_left], minlength=len(total_counts)
        )
        is_shared = (0 < left_counts) & (left_counts < total_counts)
    token_mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[token_mask]]
    return _bitmaps(set_indices[token_mask], bits, len(sets), is_shared.sum())


def _flat_tokens(sets: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    tokens = sets.field("tokens")
    set_indices = np.repeat(np.arange(len(sets)), tokens.value_lengths().to_numpy())
    return set_indices, tokens.flatten().to_numpy()


def _bitmaps(
    set_indices: np.ndarray, bits: np.ndarray, n_sets: int, n_bits: int
) -> np.ndarray:
    n_words = max(1, -(-n_bits // 64))
    words = np.zeros(n_sets * n_words, np.uint64)
    np.bitwise_or.at(
        words, set_indices * n_words + (bits >> 6), (1 << (bits & 63)).view(np.uint64)
    )
    return words.reshape(n_sets, n_words)
