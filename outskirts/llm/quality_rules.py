"""Quality filtering with fixed rules on a few text statistics and an isolation forest on many.

The forest is trained on the statistics of good documents. Its threshold is chosen to minimize
classification errors on all labelled documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import Columns, with_computed_columns
from outskirts.llm.documents import distinct_labels, unique_column_name, sanitize_text
from outskirts.llm.isolation_forest import IsolationForest
from outskirts.llm.words import GOLDEN_RATIO_64, NON_SPACES, Words, hash_spans
from outskirts.plans.scratch import store

# Fixed rules: minimum word count, and maximum percentage of words inside repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    *COUNTED_CHARACTERS,
)
# Isolation forest features, as (numerator, denominator, maximum ratio).
RATIO_FEATURES = (
    ("word_chars", "n_words", 20),
    ("n_symbols", "n_words", 1),
    ("n_punctuation", "n_words", 1),
    ("n_digits", "word_chars", 1),
    ("n_capitals", "word_chars", 1),
    ("n_lines", "n_words", 1),
    ("n_dup_lines", "n_lines", 1),
    ("n_repeat_words", "n_words", 1),
    ("n_echo_words", "n_words", 1),
)
# Candidate thresholds are spaced 1 / THRESHOLD_STEPS apart.
THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest (None without good training documents) and the maximum passing score."""

    forest: IsolationForest | None
    threshold: float = 1.0

    def judge(self, statistics: Columns) -> Columns:
        """Compute each row's ``anomaly`` score and ``kept`` flag from its rule statistics."""
        features = _compute_ratio_features(statistics)
        scores = (
            self.forest.score(features) if self.forest else np.full(len(features), 0.5)
        )
        passes_rules = ~np.asarray(statistics["base_failed"])
        return {"anomaly": scores, "kept": passes_rules & (scores <= self.threshold)}


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the :data:`STATISTICS` of ``text`` and the fixed-rule flag ``base_failed``.

    Words are split on ASCII whitespace and lines on line feeds. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words inside
    a repeated 5-gram, and ``n_echo_words`` words equal to the previous word. Null or blank text
    gets 0 for every statistic and fails the fixed rules.
    """
    ddl = ", ".join(f"{name} long" for name in STATISTICS)
    return with_computed_columns(
        docs, sanitize_text(), _measure, f"{ddl}, base_failed boolean"
    )


def fit_quality(
    statistics: DataFrame, labels: DataFrame, max_rows: int = 10_000
) -> QualityModel:
    """Fit a model on rows that pass the fixed rules and have a ``quality`` of 1 (good) or 0 (bad).

    Other labels are ignored, and both labels and rows are deduplicated. If either class is empty,
    the model rejects nothing beyond the fixed rules.

    Args:
        statistics: Output of :func:`with_rule_statistics`.
        max_rows: Maximum number of good rows in the training sample, which each tree subsamples.
    """
    targets = distinct_labels(labels, F.col("quality").cast("int")).filter(
        "label IN (0, 1)"
    )
    doc_stats = statistics.select("doc_id", *STATISTICS, "base_failed")
    labelled = store(doc_stats.distinct().join(targets, "doc_id")).frame.filter(
        "NOT base_failed"
    )
    sample = (
        labelled.filter("label = 1")
        .orderBy(F.xxhash64("doc_id"), *STATISTICS)
        .limit(max_rows)
    )
    sample = sample.toArrow()
    if sample.num_rows == 0:
        return QualityModel(None)

    forest = IsolationForest.grow(_compute_ratio_features(sample))
    scored = with_quality_predictions(labelled, QualityModel(forest))
    histogram = scored.groupBy(
        "label", F.ceil(F.col("anomaly") * THRESHOLD_STEPS)
    ).count()
    counts = np.zeros((2, THRESHOLD_STEPS + 1), np.int64)
    for label, score_bin, n_rows in histogram.collect():
        counts[label, score_bin] = n_rows
    return QualityModel(forest, _best_threshold(*counts))


def with_quality_predictions(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``anomaly`` and ``kept`` (true if the row passes both rules and forest)."""

    def predict(batch: pa.StructArray) -> Columns:
        return model.judge(pa.RecordBatch.from_struct_array(batch))

    input_col = F.struct(*STATISTICS, "base_failed")
    return with_computed_columns(
        statistics, input_col, predict, "anomaly double, kept boolean"
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on ``docs`` and return the passing rows, with their columns unchanged.

    Statistics are recomputed because joining the predictions back would shuffle the text.
    """
    model = fit_quality(with_rule_statistics(docs.select("doc_id", "text")), labels)
    flag = unique_column_name(docs)

    def predict(texts: pa.Array) -> Columns:
        return {flag: model.judge(_measure(texts))["kept"]}

    return (
        with_computed_columns(docs, sanitize_text(), predict, f"{flag} boolean")
        .filter(flag)
        .drop(flag)
    )


def _compute_ratio_features(statistics: Columns) -> np.ndarray:
    """Return one row of :data:`RATIO_FEATURES` per text, scaled and clipped to [0, 1]."""
    ratios = [
        np.asarray(statistics[numerator])
        / np.maximum(statistics[denominator], 1)
        / max_ratio
        for numerator, denominator, max_ratio in RATIO_FEATURES
    ]
    return np.minimum(np.column_stack(ratios), 1)


def _best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the minimum-error threshold for two score histograms, taking the middle of any tie."""
    if not bad_counts.any():
        return 1.0
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / THRESHOLD_STEPS)


def _measure(texts: pa.Array) -> Columns:
    words = Words(texts, NON_SPACES, lower_ascii=False)

    def sum_per_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)).astype(np.int64)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(_find_bytes(words.data, byte_values), words.offsets)
        )

    line_ends = _find_bytes(words.data, b"\n") + 1
    line_starts = np.append(0, line_ends[:-1])
    first_words = np.searchsorted(words.starts, np.append(0, line_ends))
    nonblank_lines = np.flatnonzero(np.diff(first_words))
    line_text_ids = words.owners[first_words[nonblank_lines]]
    line_hashes = hash_spans(
        words.data, line_starts[nonblank_lines], line_ends[nonblank_lines]
    )
    _, duplicate_lines = _link_duplicate_hashes(line_hashes, line_text_ids)

    starts, ngram_hashes = words.ngrams(REPEAT_WINDOW)
    dup_starts = starts[
        np.concatenate(_link_duplicate_hashes(ngram_hashes, words.owners[starts]))
    ]
    in_repeat = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[dup_starts + offset] = True

    equals_previous = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    continuation_bytes = count_bytes(bytes(range(0x80, 0xC0)))
    n_repeat_words = sum_per_text(words.owners[in_repeat])
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.owners, words.ends - words.starts)
        - continuation_bytes,
        "n_lines": sum_per_text(line_text_ids),
        "n_dup_lines": sum_per_text(line_text_ids[duplicate_lines]),
        "n_repeat_words": n_repeat_words,
        "n_echo_words": sum_per_text(words.owners[1:][equals_previous]),
        **{
            name: count_bytes(chars.encode())
            for name, chars in COUNTED_CHARACTERS.items()
        },
        "base_failed": (words.counts < MIN_WORDS) | is_repetitive,
    }


def _find_bytes(data: bytes, byte_values: bytes) -> np.ndarray:
    mask = data.translate(bytes(byte in byte_values for byte in range(256)))
    return np.flatnonzero(np.frombuffer(mask, bool))


def _link_duplicate_hashes(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays pairing each hash with its next duplicate in the same text.

    Duplicates are paired in sort order, which is not necessarily their order in the text.
    """
    keys = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_idx], order[duplicate_idx + 1]
