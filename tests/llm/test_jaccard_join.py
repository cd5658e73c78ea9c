"""Tests for the Jaccard similarity join and its signature trees."""

import random

import numpy as np
import pytest

from outskirts.llm import signature_tree
from outskirts.llm.jaccard_join import drop_near_duplicates, link_similar
from outskirts.llm.shingle_sets import (
    Similarity,
    distinct_sets,
    find_candidates,
    compute_set_signatures,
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


def make_numbered_words(n_words):
    return " ".join(f"w{i}" for i in range(n_words))


def make_corpus(rng):
    """Generate exact and near duplicates, an edit chain, nested texts, a shared passage and short texts."""
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base] * 40,
        base.upper(),
        base.replace(" ", "\t "),
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)]
    texts += [make_numbered_words(n) for n in range(1, 40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session_name", "similarity", "block_tokens"),
    [("spark", Similarity(4, 85), 2000), ("cramped", Similarity(2, 50), 2**18)],
    ids=["small blocks", "low threshold, nothing broadcast"],
)
def test_components_and_link_counts_match_brute_force(
    request, session_name, similarity, block_tokens
):
    texts = make_corpus(random.Random(similarity.percent))
    docs = with_conflicting_columns(
        documents(request.getfixturevalue(session_name), texts)
    )
    linked_df = link_similar(docs, similarity, block_tokens)
    expected = brute_force.group_near_duplicates(texts, similarity)
    assert (
        collect_sorted_by_id(linked_df, "n_shingles", "n_links", "component_id")
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 60_000)
    short_text = generate_text(rng, 50)
    rows = [
        (5, long_text),
        (6, apply_random_edits(rng, long_text, 500)),
        (None, short_text),
        (2, short_text),
        (2, short_text),
    ]
    rows += [
        (7, make_numbered_words(12)),
        (8, make_numbered_words(14)),
        (9, make_numbered_words(17)),
    ]
    rows += [(3, None), (4, None), (None, "no id"), (None, "no id")]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # Documents 7 and 8 have a Jaccard similarity of exactly 80%; 8 and 9 fall just below that.
    assert collect_sorted_by_id(deduplicated_df, "doc_id") == [2, 3, 4, 5, 7, 9, None]


def test_shared_passage_alone_produces_no_candidates(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 70)
    docs = documents(spark, [f"{passage} {generate_text(rng, 30)}" for _ in range(200)])
    shingle_sets = distinct_sets(compute_set_signatures(docs, Similarity()))
    assert find_candidates(docs, shingle_sets, Similarity()).isEmpty()


def test_tree_traversal_prunes_node_pairs_without_missing_links(monkeypatch):
    group_ids = np.repeat(np.arange(16), 16)
    tree = signature_tree.build_tree(
        np.eye(16, dtype=np.uint64)[group_ids] * 255, np.full(256, 8), 4
    )
    batch_sizes = []
    original_may_link = signature_tree._may_link

    def spy_may_link(left, left_nodes, *args):
        batch_sizes.append(len(left_nodes))
        return original_may_link(left, left_nodes, *args)

    monkeypatch.setattr(signature_tree, "_may_link", spy_may_link)
    monkeypatch.setattr(signature_tree, "WORDS_PER_STEP", 1600)
    links = [
        pair
        for batch in signature_tree.find_similar_leaf_pairs(tree, tree, 80)
        for pair in zip(*batch)
    ]
    assert sorted(links) == [
        (a, b) for a in range(256) for b in range(a + 1, a // 16 * 16 + 16)
    ]
    assert max(batch_sizes) <= 100 and sum(batch_sizes) < 1.5 * len(links)
