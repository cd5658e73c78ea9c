"""Tests for benchmark decontamination."""

import random

import pytest

from outskirts.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    ids, texts = zip(*items) if items else ([], [])
    return with_conflicting_columns(
        documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize(
    ("session_name", "overlap"),
    [
        ("spark", OverlapSettings()),
        ("cramped", OverlapSettings(window=6, shingle=2, percent=100, verbatim=False)),
        ("spark", OverlapSettings(window=1000, shingle=3, percent=60, verbatim=False)),
    ],
    ids=["verbatim", "any order, nothing broadcast", "most of whole items"],
)
def test_contamination_matches_brute_force(request, session_name, overlap):
    session = request.getfixturevalue(session_name)
    rng = random.Random(1)
    passages = [generate_text(rng, n) for n in (2, 4, 5, 9, 10, 11, 30, 30)]
    passages += ["Été", "la " * 14, "a b " * 7, f"{passages[6]} and more"]
    items = [
        *enumerate(passages),
        (6, passages[6]),
        (None, generate_text(rng, 12)),
        (70, None),
        (71, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 9,
        "la " * 25,
        "b a " * 6,
        "a b a " * 6,
        *passages,
    ]
    for _, passage in items[:-2]:
        for variant in (
            passage.upper(),
            apply_random_edits(rng, passage, 1),
            passage[: len(passage) * 4 // 5],
        ):
            texts += [
                variant,
                f"{generate_text(rng, 12)}_{variant.replace(' ', ' - ')}\n{generate_text(rng, 3)}",
            ]

    docs_df = with_conflicting_columns(documents(session, texts))
    result_df = find_contamination(docs_df, benchmark(session, items), overlap)
    expected = [
        brute_force.measure_contamination(text, items, overlap) for text in texts
    ]
    assert (
        collect_sorted_by_id(result_df, "n_words", "hit_words", "item_ids") == expected
    )


def test_drops_rows_based_on_full_text_regardless_of_id(cramped):
    rng = random.Random(2)
    passage = generate_text(rng, 10)
    clean_text = generate_text(rng, 200_000)
    rows = [
        (1, passage),
        (1, "fine"),
        (1, "fine"),
        (2, f"{clean_text} {passage}"),
        (3, clean_text),
    ]
    rows += [(4, passage)] * 300 + [(None, passage), (None, None)]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(cramped, texts, ids))
    clean_df = drop_contaminated(docs_df, benchmark(cramped, [(0, passage)]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_by_id(clean_df, "text") == ["fine", "fine", clean_text, None]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["a b", "a b"], [1, 1]), benchmark(spark, [])
    )
    assert (
        collect_sorted_by_id(result_df, "n_words", "item_ids", "contaminated")
        == [(2, [], False)] * 2
    )


def test_rejects_shingle_larger_than_window():
    with pytest.raises(ValueError, match="fit into windows"):
        OverlapSettings(window=3, shingle=4)
