"""Tests for language identification."""

import random

import numpy as np
import pytest

from outskirts.llm.language_id import fit_languages, with_language
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "es": "la de ra co mi ta ción ll",
    "pt": "la de ra co mi ta ção lh",
    "it": "la de ra co mi ta zione gli",
    "da": "sk en er be fo ti ø æ",
    "sv": "sk en er be fo ti ö ä",
    "el": "λο γο πα τη ς μα",
}


def make_language_samples(seed, counts):
    rng = random.Random(seed)
    langs = [lang for lang, count in zip(SYLLABLES, counts) for _ in range(count)]
    return [
        generate_text(rng, rng.randint(12, 60), SYLLABLES[lang]) for lang in langs
    ], langs


@pytest.fixture(scope="module")
def model(spark):
    texts, langs = make_language_samples(0, [400, 15, 40, 40, 40, 40])
    texts = [*texts, None, "123", "unlabelled", texts[0]]
    langs = [*langs, "xx", "yy", None, "sv"]
    docs = with_conflicting_columns(documents(spark, texts, lang=langs))
    return fit_languages(docs.union(docs), max_rows=300)


def test_distinguishes_related_languages_on_held_out_text(spark, model):
    texts, langs = make_language_samples(1, [40] * 6)
    predictions_df = with_language(
        with_conflicting_columns(documents(spark, texts)), model
    )
    predicted_langs, families, scores = zip(
        *collect_sorted_by_id(predictions_df, "lang_pred", "family", "score")
    )
    assert np.mean(np.array(predicted_langs) == langs) >= 0.98
    assert list(families) == ["Romance"] * 120 + ["Germanic"] * 80 + ["el"] * 40
    assert 0 <= min(scores) and max(scores) <= 1 and np.median(scores) > 0.8


def test_one_vs_one_language_classifiers_are_trained_only_within_families(model):
    classifier_counts = {
        family: len(family_model.weights)
        for family, family_model in model.languages.items()
    }
    assert classifier_counts == {"Germanic": 1, "Romance": 3, "el": 0}
    assert len(model.families.weights) == 3


def test_non_alphabetic_text_is_undetermined_and_long_text_is_not_truncated(
    spark, model
):
    rng = random.Random(2)
    long_text = f"{generate_text(rng, 2000, SYLLABLES['es'])} {generate_text(rng, 150_000, SYLLABLES['sv'])}"
    predictions_df = with_language(
        documents(spark, [None, "", "12 ?! 😀", long_text, long_text]), model
    )
    *non_alphabetic, first, second = collect_sorted_by_id(
        predictions_df, "lang_pred", "family", "score"
    )
    assert non_alphabetic == [("und", None, 0.0)] * 3
    assert first == second and first[0] == "sv"


def test_predicts_sole_training_language_or_undetermined_without_training_data(spark):
    docs = documents(spark, ["word"], lang=["fr"])
    for training_df, expected in ((docs, ("fr", 1.0)), (docs.limit(0), ("und", 0.0))):
        predictions_df = with_language(docs, fit_languages(training_df))
        assert collect_sorted_by_id(predictions_df, "lang_pred", "score") == [expected]
