"""Tests for the toxicity classifier."""

import math
import random

import numpy as np
import pytest

from outskirts.llm.toxicity import NGRAMS, SMOOTHING, fit_toxicity, with_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults.
INSULTS = ("grumpwit", "zorkface", "flibjaw")


def make_toxicity_samples(seed, n_samples):
    rng = random.Random(seed)
    toxic_labels = [int(rng.random() < 0.2) for _ in range(n_samples)]
    parts = (
        [generate_text(rng, 30), *rng.choices(INSULTS, k=2 * y), generate_text(rng, 30)]
        for y in toxic_labels
    )
    return list(map(" ".join, parts)), toxic_labels


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_labels = make_toxicity_samples(0, 400)
    label_rows = [
        *enumerate(toxic_labels),
        *enumerate(toxic_labels[:50]),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        labels(spark, "toxic", label_rows),
    )


def test_classifies_held_out_text_with_and_without_obfuscation(spark, model):
    texts, toxic_labels = make_toxicity_samples(1, 200)
    obfuscated_texts = [
        text.replace("wit", "WITS!").replace("zork", "zorkk") for text in texts
    ]
    scored_df = with_toxicity(
        with_conflicting_columns(documents(spark, texts + obfuscated_texts)), model
    )
    assert (
        np.mean(
            np.array(collect_sorted_by_id(scored_df, "predicted")) == toxic_labels * 2
        )
        >= 0.99
    )


def test_features_are_scaled_by_log_count_ratios(model):
    counts = np.zeros((2, NGRAMS.n_buckets))
    for text, label in zip(*make_toxicity_samples(0, 400)):
        counts[label, NGRAMS.count(text)[0]] += 1
    class_fractions = counts.sum(axis=1, keepdims=True) / counts.sum()
    non_toxic_counts, toxic_counts = (
        counts[:, model.features.buckets] / class_fractions + SMOOTHING
    )
    np.testing.assert_allclose(
        model.features.ratios, np.log(toxic_counts / non_toxic_counts)
    )


def test_features_scale_logarithmically_with_term_frequency(model):
    texts = [f"{' '.join([INSULTS[0]] * n):<100}" for n in (1, 4)]
    features_1x, features_4x = (dict(zip(*model.features.of(text))) for text in texts)
    assert features_1x and min(features_1x.values()) > 0
    assert [
        features_4x[feature] / value for feature, value in features_1x.items()
    ] == pytest.approx([3] * len(features_1x))


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, model):
    long_text = generate_text(random.Random(2), 100_000)
    scored_df = with_toxicity(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} {INSULTS[0]}"]),
        model,
    )
    *edge_case_scores, non_toxic_score, toxic_score = collect_sorted_by_id(
        scored_df, "score"
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score < 0.3 for score in edge_case_scores
    )
    assert non_toxic_score < toxic_score


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = documents(spark, ["some text", None, "more"])
    model = fit_toxicity(docs, labels(spark, "toxic", [(0, 0), (1, 0)]))
    assert all(
        math.isclose(s, 0.1 / 3)
        for s in collect_sorted_by_id(with_toxicity(docs, model), "score")
    )
