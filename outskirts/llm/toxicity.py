"""A toxicity classifier on character n-grams with naive Bayes features (Wang and Manning, 2012).

Each logistic regression feature is an n-gram's log-count ratio between toxic and harmless texts,
scaled by sublinear term frequency (1 + log2(count)) and divided by the square root of text length.
Only n-grams that are more common in toxic texts are used, since the rest mostly indicate topic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.llm.batches import Columns, map_slices, with_computed_columns
from outskirts.llm.char_ngrams import CharNgrams
from outskirts.llm.documents import distinct_labels, labelled_sample, sanitize_text
from outskirts.plans.scratch import store

NGRAMS = CharNgrams(shortest=3, longest=6, bits=21)
# An n-gram is selected if the G statistic of its counts exceeds this threshold (p = 0.001).
# SMOOTHING is a pseudocount of texts, split between the classes in proportion to their total counts.
MIN_G_STATISTIC = 10.8
SMOOTHING = 2.0
# Length normalisation, in characters: the reference length and the padding added to each length.
LENGTH_UNIT, LENGTH_PADDING = 1500, 100
RIDGE = 10.0
MAX_ITERATIONS = 40


class BayesFeatures:
    """The sorted hash ``buckets`` selected as features, and their log-count ``ratios``."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray):
        self.buckets, self.ratios = buckets, ratios
        self._is_feature = np.zeros(NGRAMS.n_buckets, bool)
        self._is_feature[buckets] = True

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of a text's features, and their values."""
        buckets, counts = NGRAMS.count(text, self._is_feature)
        indices = np.searchsorted(self.buckets, buckets).astype(np.int32)
        length_norm = math.sqrt(LENGTH_UNIT / (len(text) + LENGTH_PADDING))
        return indices, self.ratios[indices] * (1 + np.log2(counts)) * length_norm

    def vectors(self, texts: pa.Array) -> Columns:
        """Convert texts to a ``features`` column of sparse vectors."""
        sparse_fields = {"type": 0, "size": len(self.ratios)}
        text_features = map(self.of, texts.to_pylist())
        return {
            "features": [
                sparse_fields | {"indices": i, "values": v} for i, v in text_features
            ]
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on :class:`BayesFeatures`."""

    features: BayesFeatures
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> Columns:
        """Return the probability that each text is toxic."""
        text_features = map(self.features.of, texts.to_pylist())
        logits = np.array(
            [self.weights[indices] @ values for indices, values in text_features]
        )
        return {"score": np.exp(-np.logaddexp(0, -logits - self.intercept))}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other label values are ignored and duplicates count once. Null text is treated as empty. If no
    n-gram separates the classes, or a class is missing, every text scores the smoothed toxic rate,
    which is 0.1 when there are no labels.

    Args:
        max_rows: Size limit for the training sample. The sample is roughly class-balanced, and
            rows are weighted to restore the true class proportions.
    """
    valid_labels = distinct_labels(labels, F.col("toxic").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = labelled_sample(docs, valid_labels, max_rows)
    sizes = sample.frame.groupBy("label", "n_labelled").count().collect()
    n_labelled = {label: n for label, n, _ in sizes}
    n_total = sum(n_labelled.values())
    features = _select_features(sample.frame)
    if len(features.ratios) == 0:
        odds = (n_labelled.get(1, 0) + 0.1) / (n_labelled.get(0, 0) + 0.9)
        return ToxicityModel(features, np.zeros(0), math.log(odds))

    weights = F.array(
        *(
            F.lit(n / n_total * sample.n_rows / n_sampled)
            for _, n, n_sampled in sorted(sizes)
        )
    )
    examples = with_computed_columns(
        sample.frame,
        sanitize_text(),
        features.vectors,
        StructType().add("features", VectorUDT()),
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE / sample.n_rows,
        maxIter=MAX_ITERATIONS,
        # Standardising the features would undo the log-count ratio scaling.
        standardization=False,
    ).fit(examples.select("label", "features", F.get(weights, "label").alias("weight")))
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if score >= threshold). Null text counts as empty."""
    scored = with_computed_columns(docs, sanitize_text(), model.score, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_features(sample: DataFrame) -> BayesFeatures:
    """Compute each bucket's document frequency per class and select those that indicate toxicity."""
    input_col = F.struct("label", sanitize_text().alias("text"))
    partials = map_slices(
        sample,
        input_col,
        _count_buckets_in_partition,
        "bucket int, harmless int, toxic int",
    )
    classes = ("harmless", "toxic")
    totals = partials.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in classes)
    )
    counts = store(totals, harmless=F.sum("harmless"), toxic=F.sum("toxic"))
    if not all(counts.metrics.values()):
        return BayesFeatures(np.zeros(0, np.int32), np.zeros(0))

    priors = {
        name: n / sum(counts.metrics.values()) for name, n in counts.metrics.items()
    }
    n_texts = F.col("harmless") + F.col("toxic")
    g_stat = 2 * sum(
        F.zeroifnull(F.col(c) * F.log(F.col(c) / (n_texts * priors[c])))
        for c in classes
    )
    harmless, toxic = (
        F.log(F.col(name) / priors[name] + SMOOTHING) for name in classes
    )
    selected = counts.frame.filter(g_stat > MIN_G_STATISTIC).select(
        "bucket", (toxic - harmless).alias("ratio")
    )
    selected = selected.filter("ratio > 0").toArrow().sort_by("bucket")
    return BayesFeatures(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())


def _count_buckets_in_partition(pieces: Iterator[pa.StructArray]) -> Iterator[Columns]:
    counts = np.zeros((2, NGRAMS.n_buckets), np.int32)
    for batch in pieces:
        for row in batch.to_pylist():
            counts[row["label"]][NGRAMS.count(row["text"])[0]] += 1
    buckets = np.flatnonzero(counts.any(axis=0))
    yield {
        "bucket": buckets,
        "harmless": counts[0, buckets],
        "toxic": counts[1, buckets],
    }
