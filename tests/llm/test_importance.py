"""Tests for quality selection by importance resampling."""

import math
import random
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pytest

from outskirts.llm.importance import fit_log_ratios, resample, with_importance
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def ngrams(text):
    words = (text or "").replace("!", " ! ").split()
    return [*words, *pairwise(words)]


def test_weights_match_likelihood_ratio_of_smoothed_models(spark):
    n_buckets = 2**18
    target = ["a b c"] * 4000 + [None]
    raw = ["a b c d", "A b! b", "d " * 300_000, "", None]
    log_ratios = fit_log_ratios(
        documents(spark, target), documents(spark, raw), n_buckets
    )
    weighted_df = with_importance(
        with_conflicting_columns(documents(spark, raw)), log_ratios
    )

    target_counts, raw_counts = (
        Counter(chain(*map(ngrams, texts))) for texts in (target, raw)
    )

    def compute_log_ratio(ngram):
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] / p_raw + n_buckets)
            / (target_counts.total() + n_buckets)
        )

    expected = [
        (len(ngrams(text)), sum(map(compute_log_ratio, ngrams(text)))) for text in raw
    ]
    np.testing.assert_allclose(
        collect_sorted_by_id(weighted_df, "n_grams", "log_weight"), expected
    )


def test_resample_selects_target_like_text_and_excludes_corrupted_text(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 80) for _ in range(500)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        generate_text(rng, 80).replace(" ", "### ").upper() for _ in range(100)
    ]
    raw_df = documents(spark, clean_texts + corrupted_texts)
    log_ratios = fit_log_ratios(
        documents(spark, [generate_text(rng, 80) for _ in range(500)]), raw_df
    )
    selected = collect_sorted_by_id(
        resample(raw_df, log_ratios, share=0.75), "selected"
    )
    assert sum(selected) == 450 and not any(selected[500:])


def test_resample_follows_weights_and_is_independent_of_partitioning(spark):
    docs = documents(spark, ["word", ""] * 5000)
    log_ratios = np.full(8, math.log(3))
    single_partition, multi_partition = (
        collect_sorted_by_id(
            resample(docs.repartition(n), log_ratios, 0.05), "selected"
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert sum(single_partition[::2]) / 500 == pytest.approx(3 / 4, abs=0.05)


@pytest.mark.parametrize(("share", "n_drawn"), [(0, 0), (0.5, 54), (1, 108)])
def test_resample_selects_exact_fraction_with_ties_and_edge_cases(
    spark, share, n_drawn
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(
        session, [*EDGE_CASE_TEXTS, *["same"] * 100], [*range(7), *[None] * 101]
    )
    selected = collect_sorted_by_id(
        resample(with_conflicting_columns(docs), np.zeros(8), share), "selected"
    )
    assert (len(selected), sum(selected)) == (108, n_drawn)
