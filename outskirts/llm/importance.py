"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one to the target corpus and one to the raw corpus. A
document's importance weight is its likelihood ratio. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import Columns, map_slices, with_computed_columns
from outskirts.llm.documents import row_key, uniform, sanitize_text
from outskirts.llm.words import WORDS_AND_MARKS, Words
from outskirts.plans.scratch import store

# Number of hash buckets for unigrams and bigrams. Tokens are words or runs of punctuation.
N_BUCKETS = 2**14
# monotonically_increasing_id() stores the partition id above this many low bits.
ROW_BITS = 33


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Compute each bucket's log probability ratio of ``target`` to ``raw``.

    Every ``text`` in both inputs is counted, including duplicates. The target model is smoothed
    towards the raw model, so all ratios are 1 when there is no target text.
    """
    target_counts, raw_counts = (
        _count_buckets(docs, n_buckets) for docs in (target, raw)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


def with_importance(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add or replace ``n_grams`` and ``log_weight``. Both are 0 for null or blank text."""
    compute_weights = partial(_compute_log_weights, log_ratios=log_ratios)
    return with_computed_columns(
        docs, sanitize_text(), compute_weights, "n_grams long, log_weight double"
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample exactly ``round(share * n_rows)`` rows using Gumbel top-k.

    The noise is a hash of the seed, id and text, so the sample does not depend on partitioning.
    Duplicate rows tie, and the cutoff may fall between them. Other columns are ignored.

    Returns:
        One row per input row, with ``doc_id``, ``row_key``, ``n_grams``, ``log_weight``,
        ``gumbel_key`` (the log weight plus noise) and a ``selected`` flag.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share to draw must be between 0 and 1.")
    weighted = with_importance(
        docs.select("doc_id", row_key().alias("row_key"), "text"), log_ratios
    )
    noise = -F.log(-F.log(uniform("row_key", F.lit(seed))))
    keyed = store(
        weighted.drop("text").withColumn("gumbel_key", F.col("log_weight") + noise)
    )

    # Sorting range-partitions the rows, so the top-k cutoff id follows from the partition sizes.
    ordered = keyed.frame.orderBy(F.desc("gumbel_key"), "row_key", F.rand(seed))
    indexed = store(ordered.withColumn("place", F.monotonically_increasing_id())).frame
    cutoff, remaining = 0, round(share * keyed.n_rows)
    for partition_id, size in sorted(
        indexed.groupBy(F.shiftright("place", ROW_BITS)).count().collect()
    ):
        if remaining > 0:
            cutoff = (partition_id << ROW_BITS) + min(size, remaining)
            remaining -= size
    return indexed.withColumn("selected", F.col("place") < cutoff).drop("place")


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    count_partition = partial(_count_buckets_in_partition, n_buckets=n_buckets)
    partial_counts = map_slices(
        docs, sanitize_text(), count_partition, "bucket int, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _count_buckets_in_partition(
    pieces: Iterator[pa.Array], n_buckets: int
) -> Iterator[Columns]:
    counts = np.zeros(n_buckets, np.int64)
    for texts in pieces:
        counts += np.bincount(_hashed_ngrams(texts, n_buckets)[1], minlength=n_buckets)
    yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> Columns:
    text_indices, buckets = _hashed_ngrams(texts, len(log_ratios))
    return {
        "n_grams": np.bincount(text_indices, minlength=len(texts)),
        "log_weight": np.bincount(text_indices, log_ratios[buckets], len(texts)),
    }


def _hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's text index and bucket. Keeps case as a quality signal."""
    words = Words(texts, WORDS_AND_MARKS, lower_ascii=False)
    bigram_starts, bigram_hashes = words.ngrams(2)
    buckets = (
        (np.concatenate([words.hashes, bigram_hashes]) >> 32) * np.uint64(n_buckets)
    ) >> 32
    return np.concatenate([words.owners, words.owners[bigram_starts]]), buckets.view(
        np.int64
    )
