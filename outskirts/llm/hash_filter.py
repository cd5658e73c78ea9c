"""A Bloom filter of bounded size that tasks can probe with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MiB. Overfilling the filter raises the false positive rate but never causes false negatives.
MAX_WORDS = 2**22
# Each hash sets four bits in one 64-bit word. Its low bits select the bits, the rest the word.
BIT_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24


def build_bloom_filter(hashes: DataFrame, n_hashes: int) -> np.ndarray:
    """Build a Bloom filter from a ``hash`` column with at most ``n_hashes`` distinct values."""
    n_words = min(MAX_WORDS, 1 << (2 * n_hashes).bit_length())
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {s}) & 63))" for s in BIT_SHIFTS
    )
    word_index = F.expr(f"shiftright(hash, {WORD_SHIFT}) & {n_words - 1} AS word")
    nonzero_words = (
        hashes.groupBy(word_index).agg(F.expr(f"bit_or({bitmask}) AS bits")).toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    hashes = hashes.view(np.int64)
    words = bloom_filter[(hashes >> WORD_SHIFT) & (len(bloom_filter) - 1)]
    all_bits_set = 1
    for shift in BIT_SHIFTS:
        all_bits_set = all_bits_set & (words >> ((hashes >> shift) & 63))
    return all_bits_set == 1
