"""Tests for quality rule statistics and the isolation forest."""

import random

import numpy as np

from outskirts.llm.isolation_forest import IsolationForest
from outskirts.llm.quality_rules import (
    drop_low_quality,
    fit_quality,
    with_rule_statistics,
    with_quality_predictions,
)
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)

# Deliberate synthetic corruptions, all of which pass the fixed rules.
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "\n"),
    lambda text: text.translate(str.maketrans("aeiost", "431057")),
    lambda text: " ".join(f"{word} {word}" for word in text.split()),
)


def test_rule_statistics_match_brute_force(cramped):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a",
        "A",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(400)]
    repetitive_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        repetitive_text,
        repetitive_text[:-3],
        repetitive_text,
        generate_text(rng, 100_000) * 2,
    ]
    expected = [brute_force.rule_statistics(text) for text in texts]
    stats_df = with_rule_statistics(with_conflicting_columns(documents(cramped, texts)))
    assert collect_sorted_by_id(stats_df, *expected[0]) == [
        tuple(row.values()) for row in expected
    ]


def test_drops_unlabelled_corrupted_text_and_keeps_clean_text(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(600)]
    clean_mask = [n % 6 > 0 for n in range(600)]
    texts = [
        text if is_clean else rng.choice(CORRUPTIONS)(text)
        for text, is_clean in zip(texts, clean_mask)
    ]
    label_rows = [(n, int(clean_mask[n])) for n in range(300)] * 2 + [
        (None, 0),
        (1, None),
        (2, 0),
        (3, 5),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    filtered_df = drop_low_quality(docs, labels(spark, "quality", label_rows))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_by_id(filtered_df, "doc_id", "kept") == [
        (n, "clash") for n in range(600) if clean_mask[n]
    ]


def test_falls_back_to_fixed_rules_unless_both_classes_are_labelled(spark):
    text = generate_text(random.Random(2), 50)
    stats_df = with_rule_statistics(documents(spark, [text, text.upper(), "short"]))
    for label_rows in ([], [(0, 1)], [(1, 0)]):
        model = fit_quality(stats_df, labels(spark, "quality", label_rows))
        assert collect_sorted_by_id(
            with_quality_predictions(stats_df, model), "kept"
        ) == [True, True, False]


def test_anomaly_score_increases_with_distance_along_constant_feature():
    features = np.random.default_rng(3).normal(
        [0.5, 0.2, 0], [0.02, 0.02, 0], (1000, 3)
    )
    forest = IsolationForest.grow(features)
    scores = forest.score(np.array([(0.5, 0.2, value) for value in (0, 0.1, 0.4, 1)]))
    assert abs(forest.score(features).mean() - 0.5) < 0.01
    assert (np.diff(scores) > 0).all() and scores[2] > forest.score(features).max()


def test_drop_low_quality_runs_in_single_scan_without_shuffle(cramped):
    clean_text = generate_text(random.Random(5), 80)
    docs = with_conflicting_columns(
        documents(cramped, [clean_text, *["too short"] * 100])
    )
    filtered_df = drop_low_quality(docs, labels(cramped, "quality", []))
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_by_id(
        filtered_df, "text"
    ) == [clean_text]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
