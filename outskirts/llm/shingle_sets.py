"""Word shingle sets and candidate generation for the Jaccard similarity join.

Each shingle is encoded as a *token*: a 56-bit hash with its inverted length in the high bits, so
that long shingles, which tend to be rare, sort first.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    Columns,
    lengths_to_offsets,
    ranges,
    to_lists,
    with_computed_columns,
)
from outskirts.llm.documents import row_key, sanitize_text
from outskirts.llm.words import NON_SPACES, Words
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup

HASH_BITS = 56
# `head` extends a set's prefix by one token per this many tokens in the set. The longer it is, the
# more text a document can share with others and still be pruned by the prefix filter alone.
TOKENS_PER_EXTRA = 25


@dataclass(frozen=True)
class Similarity:
    """Match criteria: shingle size in ``words`` and minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("A shingle needs a word, and percent must be 1 to 100.")


def compute_set_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize each row's ``row_key`` and ``row`` ID with its set's ``digest`` and ``size``.

    ``head`` is the set's extended prefix. If more than ``spare`` of its tokens appear in no other
    set's ``head``, the set cannot have a match.
    """
    signatures = with_computed_columns(
        docs.select(row_key().alias("row_key"), "text"),
        sanitize_text(),
        partial(_compute_signature_columns, similarity=similarity),
        "digest binary, size long, head array<long>, spare int",
    )
    return store(
        signatures.drop("text").withColumn("row", F.monotonically_increasing_id())
    ).frame


def distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, adding ``set_id`` (lowest row ID) and ``copies`` (row count)."""
    return (
        signatures.filter("size > 0")
        .groupBy("digest", "size", "spare")
        .agg(
            F.expr("min(row) AS set_id"),
            F.expr("min(row_key) AS row_key"),
            F.expr("count(1) AS copies"),
            F.expr("first(head) AS head"),
        )
    )


def find_candidates(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sets with enough shared tokens to have a match, with no false negatives.

    Returns:
        ``set_id``, ``size``, ``copies``, the ``tokens`` shared with other sets, the ``prefix`` of
        the rarest such tokens, and a ``pivot`` token that similar sets tend to have in common.
        Matching sets share at least one prefix token.
    """
    candidates = _recompute_tokens(docs, store(_apply_prefix_filter(sets)), similarity)
    tokens = candidates.select("set_id", F.explode("tokens").alias("token"))
    shared_tokens = (
        tokens.groupBy("token").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    )
    ranked = (
        join_lookup(tokens, shared_tokens, ["token"], size_col="n_sets")
        # A set's tokens are spread across all partitions, so map-side aggregation saves nothing.
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_list(struct(n_sets, token))) AS ranked"))
    )
    # Tokens near the median frequency are neither rare edits nor corpus-wide boilerplate.
    near_median_sql = (
        "filter(ranked, t -> t.n_sets * 2 > median AND t.n_sets <= median * 2)"
    )
    return (
        ranked.join(candidates.drop("tokens"), "set_id")
        .withColumn("required", F.expr(f"(size * {similarity.percent} + 99) div 100"))
        .filter("size(ranked) >= required")
        .withColumn("median", F.expr("ranked[int(size(ranked) div 2)].n_sets"))
        .selectExpr(
            "set_id",
            "size",
            "copies",
            "ranked.token AS tokens",
            "slice(ranked.token, 1, int(size(ranked) - required + 1)) AS prefix",
            f"array_min({near_median_sql}.token) AS pivot",
        )
    )


def _apply_prefix_filter(sets: DataFrame) -> DataFrame:
    """Prune most sets using only ``head``. Frequent tokens are counted but never joined on."""
    unique_tokens = (
        sets.select("set_id", F.explode("head").alias("token"))
        .groupBy("token")
        .agg(F.expr("min(set_id) AS set_id"), F.expr("count(1) AS n_sets"))
        .filter("n_sets = 1")
    )
    unique_counts = unique_tokens.groupBy("set_id").agg(F.count("*").alias("n_own"))
    candidates = sets.join(unique_counts, "set_id", "left").filter(
        "coalesce(n_own, 0) <= spare"
    )
    return candidates.select("row_key", "set_id", "size", "copies")


def _recompute_tokens(
    docs: DataFrame, candidates: MaterializedTable, similarity: Similarity
) -> DataFrame:
    """Recompute all ``tokens`` of each candidate set from one representative document."""
    texts = join_lookup(
        docs.select(row_key().alias("row_key"), "text"), candidates, ["row_key"]
    )
    compute_tokens = partial(_compute_token_column, n_words=similarity.words)
    sets = with_computed_columns(
        texts, sanitize_text(), compute_tokens, "tokens array<long>"
    )
    materialized = store(sets.drop("row_key", "text"))
    has_duplicates = materialized.n_rows > candidates.n_rows
    return (
        materialized.frame.dropDuplicates(["set_id"])
        if has_duplicates
        else materialized.frame
    )


def _compute_signature_columns(texts: pa.Array, similarity: Similarity) -> Columns:
    tokens, sizes = _token_sets(texts, similarity.words)
    offsets = lengths_to_offsets(sizes)
    # The j-th token shared by two matching sets is among the first size - min_overlap + j of each.
    # A match has at least `min_overlap` tokens, which gives a lower bound on its prefix extension.
    min_overlap = -(-sizes * similarity.percent // 100)
    extension, min_match_extension = (
        -(-n // TOKENS_PER_EXTRA) for n in (sizes, min_overlap)
    )
    head_lengths = np.minimum(sizes - min_overlap + extension, sizes)
    return {
        "digest": [
            xxhash.xxh128_digest(tokens[a:b].tobytes()) for a, b in pairwise(offsets)
        ],
        "size": sizes,
        "head": to_lists(tokens[ranges(offsets[:-1], head_lengths)], head_lengths),
        "spare": head_lengths - min_match_extension,
    }


def _compute_token_column(texts: pa.Array, n_words: int) -> Columns:
    return {"tokens": to_lists(*_token_sets(texts, n_words))}


def _token_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens in one flat array, and the count per text."""
    words = Words(texts, NON_SPACES, lower_ascii=True)
    starts, hashes = words.shingles(n_words)
    text_ids = words.owners[starts]
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    ends = starts + np.minimum(words.counts, n_words)[text_ids]
    inverted_lengths = np.maximum(127 - (byte_offsets[ends] - byte_offsets[starts]), 0)
    tokens = (inverted_lengths << HASH_BITS) | (hashes >> (64 - HASH_BITS)).view(
        np.int64
    )

    for start, end in pairwise(np.searchsorted(text_ids, np.arange(len(texts) + 1))):
        tokens[start:end].sort()
    is_first = (np.diff(tokens, prepend=-1) != 0) | (np.diff(text_ids, prepend=-1) != 0)
    return tokens[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
