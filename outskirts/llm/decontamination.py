"""Benchmark decontamination using a prefix-filtered set join.

Items are split into sliding windows, each represented as a set of word shingles. A document span
that contains enough of that set must contain one of its rarest shingles, the window's *prefix*.
Only occurrences of prefix shingles are joined with the windows. These candidates are pruned by
length and positional filters, then verified against the actual words.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    Columns,
    map_slices,
    lengths_to_offsets,
    ranges,
    to_lists,
    with_computed_columns,
)
from outskirts.llm.documents import row_key, filter_by_row_keys, sanitize_text
from outskirts.llm.hash_filter import build_bloom_filter, might_contain
from outskirts.llm.words import ALPHANUMERICS, Words
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup

# A probe is an occurrence of a prefix shingle, its context words and, for each context word, a
# running count of the benchmark shingles that start before it.
PROBE_SCHEMA = """struct<
    hash long, position int, context_start int, context array<string>, known_before array<int>>"""


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for matching a document span to a benchmark item.

    Attributes:
        window: Number of consecutive item words per window. A shorter item is one window.
        shingle: Number of words per shingle. A shorter window is one shingle.
        percent: Percentage of a window's distinct shingles that an equally long span must contain.
        verbatim: Whether the span must also match the window word for word.
    """

    window: int = 10
    shingle: int = 5
    percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if not (0 < self.shingle <= self.window and 0 < self.percent <= 100):
            raise ValueError(
                "Shingles must fit into windows, and percent must be 1 to 100."
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Find where windows of ``items`` (``item_id``, ``text``) occur in each document.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
    Null and empty texts have no words and never match. An item with a null id still produces hits
    but is not listed. Duplicate items count once, and duplicate documents each get an output row.
    Other columns are ignored.

    Returns:
        ``doc_id``, ``row_key``, ``n_words``, ``hit_words`` (the sorted positions of the words
        covered by any match), ``item_ids`` (sorted) and ``contaminated``.
    """
    windows = _build_windows(items, settings)
    lengths = sorted(windows.metrics["shingle_lengths"])
    all_hashes = windows.frame.select(F.explode("hashes").alias("hash"))
    benchmark_filter = build_bloom_filter(all_hashes, windows.metrics["n_hashes"] or 0)

    count_shingles = partial(
        _count_benchmark_shingles, lengths=lengths, known=benchmark_filter
    )
    counts = map_slices(docs, sanitize_text(), count_shingles, "hash long, n long")
    prefixes = store(_choose_prefixes(windows.frame, counts, settings))

    probe = partial(
        _find_probes,
        # A shorter shingle is already a whole window, so it needs no context words.
        reaches={
            n: windows.metrics["longest"] - n if n == settings.shingle else 0
            for n in lengths
        },
        known=benchmark_filter,
        rare=build_bloom_filter(prefixes.frame, prefixes.n_rows),
    )
    keyed = docs.select(row_key().alias("row_key"), "text")
    probed = with_computed_columns(
        keyed, sanitize_text(), probe, f"n_words long, probes array<{PROBE_SCHEMA}>"
    )
    rows = store(
        probed.drop("text").withColumn("row", F.monotonically_increasing_id())
    ).frame

    candidates = join_lookup(
        rows.select("row", "n_words", F.inline("probes")), prefixes, ["hash"]
    )
    matches = join_lookup(
        _verify_candidates(candidates, settings), windows, ["words"], select=["item_id"]
    )
    hit_positions = F.collect_set(
        F.expr("sequence(start, least(start + size(words), n_words) - 1)")
    )
    hits = matches.groupBy("row").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return rows.join(hits, "row", "left").select(
        "row_key.doc_id",
        "row_key",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark window, preserving all columns."""
    report = find_contamination(docs, items, settings)
    return filter_by_row_keys(
        docs, report.filter("contaminated").select("row_key"), "left_anti"
    )


def _build_windows(items: DataFrame, settings: OverlapSettings) -> MaterializedTable:
    """Build one row per item window, with its ``words`` and shingle ``hashes``."""
    tokenized = with_computed_columns(
        items.select("item_id", "text"),
        sanitize_text(),
        partial(_tokenize_items, shingle=settings.shingle),
        "words array<string>, hashes array<long>",
    )
    start = F.expr(
        f"explode(sequence(1, greatest(size(words) - {settings.window}, 0) + 1))"
    )
    windows = tokenized.filter("size(words) > 0").withColumn("start", start)
    windows = windows.select(
        "item_id",
        F.slice("words", "start", settings.window).alias("words"),
        F.slice("hashes", "start", settings.window - settings.shingle + 1).alias(
            "hashes"
        ),
    )
    return store(
        windows,
        shingle_lengths=F.collect_set(
            F.least(F.size("words"), F.lit(settings.shingle))
        ),
        longest=F.max(F.size("words")),
        n_hashes=F.sum(F.size("hashes")),
    )


def _choose_prefixes(
    windows: DataFrame, counts: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Select each distinct window's rarest shingles, one more than a match is allowed to miss."""
    frequencies = counts.groupBy("hash").agg(F.sum("n").alias("frequency"))
    by_rarity = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "hash"
    )
    return (
        windows.select("words", "hashes")
        .distinct()
        .withColumn(
            "n_shingles", F.size(F.array_distinct(_shingles(F.col("words"), settings)))
        )
        .withColumn(
            "required", F.expr(f"(n_shingles * {settings.percent}L + 99) div 100")
        )
        .withColumn("hash", F.explode(F.array_distinct("hashes")))
        .join(frequencies, "hash", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter("rank <= n_shingles - required + 1")
        .select("hash", "words", "required")
    )


def _verify_candidates(candidates: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return the window-sized spans around each probe that pass both filters and verification."""
    width = F.size("words")
    n = _shingle_length(settings)
    min_start = F.greatest(F.col("position") + n - width, F.lit(0))
    max_start = F.least(
        "position", F.greatest(F.col("n_words").cast("int") - width, F.lit(0))
    )
    offset = F.col("start") - F.col("context_start")
    span = F.slice("context", offset + 1, width)

    n_positions = F.least(width, F.col("n_words").cast("int")) - n + 1
    n_known = F.get("known_before", offset + n_positions) - F.get(
        "known_before", offset
    )
    shared = F.array_intersect(
        _shingles(F.col("words"), settings), _shingles(span, settings)
    )
    is_exact_match = span == F.col("words")
    matches = (
        # Length filter: the document must be long enough for the required number of shingles.
        candidates.filter(n_positions >= F.col("required")).withColumn(
            "start", F.explode(F.sequence(min_start, max_start))
        )
        # Positional filter: enough positions in the span must start a benchmark shingle.
        .filter(n_known >= F.col("required"))
        # Containment check. Exact matches short-circuit to avoid building their shingles.
        .filter(is_exact_match | (F.size(shared) >= F.col("required")))
    )
    if settings.verbatim:
        matches = matches.filter(is_exact_match)
    return matches.select("row", "n_words", "start", "words")


def _shingle_length(settings: OverlapSettings) -> Column:
    return F.least(F.size("words"), F.lit(settings.shingle))


def _shingles(words: Column, settings: OverlapSettings) -> Column:
    n = _shingle_length(settings)
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, n), " ")
    )


def _tokenize_items(texts: pa.Array, shingle: int) -> Columns:
    words = Words(texts, ALPHANUMERICS, lower_ascii=True)
    starts, hashes = words.shingles(shingle)
    n_shingles = np.bincount(words.owners[starts], minlength=len(texts))
    return {
        "words": to_lists(words.spell(np.arange(len(words.starts))), words.counts),
        "hashes": to_lists(hashes.view(np.int64), n_shingles),
    }


def _count_benchmark_shingles(
    pieces: Iterator[pa.Array], lengths: Sequence[int], known: np.ndarray
) -> Iterator[Columns]:
    for texts in pieces:
        words = Words(texts, ALPHANUMERICS, lower_ascii=True)
        for n in lengths:
            _, hashes = words.ngrams(n)
            hashes, counts = np.unique(
                hashes[might_contain(known, hashes)], return_counts=True
            )
            yield {"hash": hashes.view(np.int64), "n": counts}


def _find_probes(
    texts: pa.Array, reaches: dict[int, int], known: np.ndarray, rare: np.ndarray
) -> Columns:
    """Find the prefix shingles in each text, with the context words a matching span could cover."""
    words = Words(texts, ALPHANUMERICS, lower_ascii=True)
    if not reaches:
        return {"n_words": words.counts, "probes": [[]] * len(texts)}
    text_indices, probes = zip(
        *(_build_probes(words, n, reaches[n], known, rare) for n in reaches)
    )
    text_indices = np.concatenate(text_indices)
    sorted_probes = pa.concat_arrays(probes).take(np.argsort(text_indices))
    n_probes = np.bincount(text_indices, minlength=len(texts))
    return {"n_words": words.counts, "probes": to_lists(sorted_probes, n_probes)}


def _build_probes(
    words: Words, n: int, radius: int, known: np.ndarray, rare: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    starts, hashes = words.ngrams(n)
    in_benchmark = might_contain(known, hashes)
    benchmark_starts = starts[in_benchmark]
    hashes = hashes[in_benchmark]
    in_prefix = might_contain(rare, hashes)
    starts = benchmark_starts[in_prefix]
    hashes = hashes[in_prefix]

    text_indices = words.owners[starts]
    text_starts = words.firsts[text_indices]
    context_starts = np.maximum(starts - radius, text_starts)
    lengths = (
        np.minimum(starts + n + radius, text_starts + words.counts[text_indices])
        - context_starts
    )
    known_before = lengths_to_offsets(
        np.bincount(benchmark_starts, minlength=len(words.starts))
    )
    fields = {
        "hash": hashes.view(np.int64),
        "position": starts - text_starts,
        "context_start": context_starts - text_starts,
        "context": to_lists(words.spell(ranges(context_starts, lengths)), lengths),
        "known_before": to_lists(
            known_before[ranges(context_starts, lengths + 1)], lengths + 1
        ),
    }
    return text_indices, pa.record_batch(fields).to_struct_array()
