"""Byte-pair encoding (BPE) as a streaming transducer (after Berglund and van der Merwe, 2023).

Input after a position in a word can only affect earlier tokens through a chain of merges of
increasing rank. The longest such chain determines the merge list's *lookahead*. A token that ends
at least that far before the unread input is stable and can be emitted, so a word of any length
can be encoded with a fixed-size buffer.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from outskirts.llm.batches import ranges
from outskirts.llm.words import GOLDEN_RATIO_64

NO_MERGE = np.iinfo(np.int32).max
# Multiplier on the minimum buffer size, so that each step emits most of the buffer.
BUFFER_FACTOR = 8

# A merge rule as (left, right, merged) token IDs. Merge lists are ordered by rank.
Merge = tuple[int, int, int]


def token_lengths(merges: Sequence[Merge]) -> dict[int, int]:
    """Return the length, in symbols, of each merged token."""
    lengths, used = {}, set()
    for left, right, merged in merges:
        used |= {left, right}
        if merged in used:
            raise ValueError(
                "A token is used by a merge that ranks before the one that makes it."
            )
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
    return lengths


def required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of trailing symbols in a buffer whose tokenization can still change."""
    lengths, lookaheads = token_lengths(merges), {}
    for left, right, merged in merges:
        # If `right` can be unstable this far from the end, this rule makes `left` unstable too.
        distance = lengths.get(left, 1) + lookaheads.get(right, 0)
        for token in (left, merged):
            lookaheads[token] = max(lookaheads.get(token, 0), distance)
    return max(lookaheads.values(), default=0)


class MergeTransducer:
    """Encodes word bytes as BPE tokens, vectorized across words with one buffer per word.

    Args:
        symbols: Byte-to-token lookup table. Row 0 is for non-final bytes, and row 1 for the last
            byte of a word.
    """

    def __init__(self, symbols: np.ndarray, merges: Sequence[Merge]):
        self.lookahead = required_lookahead(merges)
        self.longest_token = max(token_lengths(merges).values(), default=1)
        self.buffer_size = BUFFER_FACTOR * (self.lookahead + self.longest_token)
        self._symbols = symbols
        lefts, rights, self._merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()

        # Open-addressing hash table from pair to rank, with a low load factor to limit collisions.
        self._bits = (8 * len(merges) + 1).bit_length()
        self._pairs = np.full(2**self._bits + len(merges), -1, np.int64)
        self._ranks = np.full(len(self._pairs), NO_MERGE, np.int32)
        for rank, (pair, slot) in enumerate(
            zip(*map(list, self._hash_pairs(lefts, rights)))
        ):
            while self._pairs[slot] >= 0:
                slot += 1
            self._pairs[slot], self._ranks[slot] = pair, rank

    def run(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (word indices, stable tokens) for the words delimited by ``offsets``."""
        data = np.frombuffer(data, np.uint8)
        word_ids = np.arange(len(offsets) - 1)
        cursors = offsets[:-1]
        ends = offsets[1:]
        while (unfinished := cursors < ends).any():
            word_ids = word_ids[unfinished]
            cursors = cursors[unfinished]
            ends = ends[unfinished]
            sizes = np.minimum(ends - cursors, self.buffer_size)
            buf_ids = np.repeat(np.arange(len(word_ids), dtype=np.int32), sizes)
            byte_idx = ranges(cursors, sizes)
            tokens = self._symbols[
                (byte_idx + 1 == ends[buf_ids]).view(np.uint8), data[byte_idx]
            ]

            last_idx = self._merge(tokens, buf_ids)
            buf_ids = buf_ids[last_idx]
            token_ends = byte_idx[last_idx] + 1
            limits = np.where(
                cursors + sizes == ends, ends, cursors + sizes - self.lookahead
            )
            stable = token_ends <= limits[buf_ids]
            yield word_ids[buf_ids[stable]], tokens[last_idx[stable]]
            np.maximum.at(cursors, buf_ids[stable], token_ends[stable])

    def _merge(self, result: np.ndarray, buf_ids: np.ndarray) -> np.ndarray:
        """Merge all occurrences of each buffer's lowest-rank pair until no rule applies.

        Returns the index of each token's last symbol. The token IDs are written in place to those
        indices of ``result``.
        """
        is_last = np.ones(len(result), bool)
        indices = np.arange(len(result))
        tokens = result.copy()
        ranks = self._ranks_after(indices, tokens, buf_ids)
        while len(indices):
            starts = np.flatnonzero(np.diff(buf_ids, prepend=-1))
            best = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            active = best != NO_MERGE
            left_idx = _leftmost_disjoint(np.flatnonzero(active & (ranks == best)))
            result[indices[left_idx + 1]] = tokens[left_idx + 1] = self._merged[
                ranks[left_idx]
            ]
            is_last[indices[left_idx]] = active[left_idx] = False
            # Invalidate the cached ranks of the pairs on both sides of each merged token.
            ranks[left_idx + 1] = ranks[left_idx - 1] = -1
            keep = np.flatnonzero(active)
            indices = indices[keep]
            tokens = tokens[keep]
            buf_ids = buf_ids[keep]
            ranks = ranks[keep]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_after(stale, tokens, buf_ids)
        return np.flatnonzero(is_last)

    def _ranks_after(
        self, idx: np.ndarray, tokens: np.ndarray, buf_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each token at ``idx`` with the next token in its buffer."""
        next_idx = np.minimum(idx + 1, len(tokens) - 1)
        pairs, slots = self._hash_pairs(tokens[idx], tokens[next_idx])
        stored_pairs = self._pairs[slots]
        colliding = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(colliding):
            slots[colliding] += 1
            stored_pairs = self._pairs[slots[colliding]]
            colliding = colliding[
                (stored_pairs != pairs[colliding]) & (stored_pairs >= 0)
            ]
        has_next = (next_idx > idx) & (buf_ids[idx] == buf_ids[next_idx])
        return np.where(has_next, self._ranks[slots], NO_MERGE)

    def _hash_pairs(
        self, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = lefts.astype(np.int64) << 32 | rights
        return pairs, (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)
        ).view(np.int64)


def _leftmost_disjoint(left_idx: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of overlapping pairs, starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_starts) & 1 == 0]
