"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Knuth's 32-bit multiplicative hash constant.
MULTIPLIER = np.uint32(0x9E3779B1)
# Long texts are hashed in chunks of this many characters.
PIECE_CHARS = 2**18


@dataclass(frozen=True)
class CharNgrams:
    """Hashes n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    Text is first lower-cased and normalised so that each word has one space on either side.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket index of every n-gram in the text, in size-limited chunks."""
        text = f" {' '.join(text.lower().split())} "
        for start in range(0, len(text), PIECE_CHARS):
            chunk = text[start : start + PIECE_CHARS + self.longest - 1]
            chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            hashes = np.full(len(chars), MULTIPLIER)
            ngram_hashes = []
            for n in range(1, self.longest + 1):
                next_chars = chars[n - 1 :]
                hashes = (hashes[: len(next_chars)] ^ next_chars) * MULTIPLIER
                if n >= self.shortest:
                    ngram_hashes.append(hashes[:PIECE_CHARS])
            yield (np.concatenate(ngram_hashes) >> (32 - self.bits)).view(np.int32)

    def count(
        self, text: str, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's non-empty buckets in ascending order and their n-gram counts.

        Args:
            bucket_mask: Boolean mask of the buckets to count. Defaults to all buckets.
        """
        chunks = self.buckets(text)
        if bucket_mask is not None:
            chunks = (chunk[bucket_mask.take(chunk)] for chunk in chunks)
        buckets, counts = np.unique(next(chunks), return_counts=True)
        for chunk in chunks:
            totals = np.bincount(chunk, minlength=self.n_buckets)
            totals[buckets] += counts
            buckets = np.flatnonzero(totals).astype(np.int32)
            counts = totals[buckets]
        return buckets, counts
