"""Vectorised splitting of texts into words, represented as byte spans and 64-bit hashes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm.batches import (
    strings_from_buffer,
    lengths_to_offsets,
    ranges,
    strings_to_buffer,
)


def byte_classes(separators: str, punctuation: str = "") -> bytes:
    """Build a byte lookup table to split on ASCII ``separators`` and around ``punctuation`` runs."""
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in punctuation else 1
        for b in range(256)
    )


NON_SPACES = byte_classes(string.whitespace)
ALPHANUMERICS = byte_classes(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)
WORDS_AND_MARKS = byte_classes(string.whitespace, string.punctuation)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    Attributes:
        data: UTF-8 bytes of all texts, each followed by a newline.
        offsets: Start offset of each text in ``data``, plus the end offset of the last.
        starts, ends: Each word's span in ``data``.
        hashes: Each word's hash.
        owners: Index of the text containing each word.
        firsts, counts: Each text's first word index and word count.
    """

    def __init__(self, texts: pa.Array, classes: bytes, *, lower_ascii: bool):
        empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
        data, self.offsets = strings_to_buffer(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self.data = data.lower() if lower_ascii else data

        class_ids = np.frombuffer(b"\0" + self.data.translate(classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1])
        start_indices = np.flatnonzero(class_ids[1:][boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.hashes = hash_spans(self.data, self.starts, self.ends)

        word_offsets = np.searchsorted(self.starts, self.offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every word n-gram within each text."""
        starts = ranges(self.firsts, np.maximum(self.counts - n + 1, 0))
        return starts, self._hash_runs(starts, n)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`ngrams`, but a text with 1 to ``n - 1`` words yields a single shingle."""
        starts = ranges(self.firsts, np.maximum(self.counts - n + 1, self.counts > 0))
        return starts, self._hash_runs(
            starts, np.minimum(self.counts, n)[self.owners[starts]]
        )

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            strings_from_buffer(self.data, boundaries)
            .take(2 * indices)
            .cast(pa.string())
        )

    def _hash_runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a polynomial rolling hash of each run of words, in O(1) per run via prefix sums."""
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        powers, inv_powers = (
            np.cumprod(np.full(len(self.hashes), b)) for b in (GOLDEN_RATIO_64, inverse)
        )
        sums = _prefix_sums(self.hashes * powers)
        return mix64((sums[starts + lengths] - sums[starts]) * inv_powers[starts])


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    n_chunks = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(n_chunks)
    positions = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], n_chunks
    )
    remaining = (np.repeat(ends, n_chunks) - positions).view(np.uint64)
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))[positions]
    chunks <<= 64 - 8 * np.minimum(remaining, 8)
    return np.diff(_prefix_sums(mix64(chunks + remaining * GOLDEN_RATIO_64))[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums
