"""Tests for the helpers shared by the text operators."""

import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from outskirts.llm import char_ngrams
from outskirts.llm.batches import iter_slices, with_computed_columns
from outskirts.llm.components import label_components
from outskirts.llm.documents import distinct_labels, labelled_sample, sanitize_text
from outskirts.llm.hash_filter import build_bloom_filter, might_contain
from outskirts.llm.secret_scan import find_secrets
from outskirts.llm.signature_tree import link_blocks
from outskirts.llm.words import ALPHANUMERICS, NON_SPACES, WORDS_AND_MARKS, Words
from tests.llm import brute_force
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    labels,
    with_conflicting_columns,
)

PUNCTUATION = r"!-/:-@\[-`{-~"
PATTERNS = {
    NON_SPACES: brute_force.NON_SPACES,
    ALPHANUMERICS: brute_force.ALPHANUMERICS,
    WORDS_AND_MARKS: rf"[{PUNCTUATION}]+|[^{PUNCTUATION}\x20\x09-\x0D]+",
}


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAb é😀\x00.\n", max_size=30), min_size=1),
    st.sampled_from(list(PATTERNS)),
)
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts, char_classes):
    words = Words(pa.array(["cut off", *texts])[1:], char_classes, lower_ascii=True)
    expected = [
        brute_force.tokenize_lowercase(text, PATTERNS[char_classes]) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spell(np.arange(len(words.starts))).to_pylist() == sum(expected, [])
    for n in (1, 3):
        shingles = [
            shingle for tokens in expected for shingle in brute_force.runs(tokens, n)
        ]
        pairs = set(zip(shingles, words.shingles(n)[1], strict=True))
        assert (
            len(pairs)
            == len(set(shingles))
            == len({hash_value for _, hash_value in pairs})
        )


def test_char_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    ngrams = char_ngrams.CharNgrams(2, 5, 16)
    text = "Été  à\n😀 la " * 9
    unchunked_counts = dict(zip(*ngrams.count(text)))
    padded = " " + re.sub(r"\s+", " ", text.lower())
    expected = Counter(
        padded[i : i + n] for n in range(2, 6) for i in range(len(padded) - n + 1)
    )
    assert sorted(unchunked_counts.values()) == sorted(expected.values())
    monkeypatch.setattr(char_ngrams, "PIECE_CHARS", 3)
    assert dict(zip(*ngrams.count(text))) == unchunked_counts


def test_slices_respect_byte_limit_and_preserve_all_values():
    values = pa.array(["a" * n for n in (1, 900, 5, 5, 0, 40, 40, 40)])
    chunks = list(iter_slices(values, 100))
    assert pa.concat_arrays(chunks) == values
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_computed_columns_overwrite_existing_columns_and_receive_valid_utf8(spark):
    docs = with_conflicting_columns(
        spark.sql("SELECT 0 AS doc_id, string(X'61FF') AS text")
    )
    result = with_computed_columns(
        docs, sanitize_text(), lambda texts: {"SCORE": texts}, "SCORE string"
    )
    assert len(result.columns) == len(docs.columns)
    assert collect_sorted_by_id(result, "score", "_work_0") == [("a\ufffd", "clash")]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(21_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = build_bloom_filter(hashes.filter("id < 1000"), 1000)
    matches = might_contain(bloom_filter, hashes.toArrow()["hash"].to_numpy())
    assert matches[:1000].all() and matches[1000:].sum() < 10


def test_labelled_sample_respects_size_limit_and_keeps_all_minority_class_rows(spark):
    label_rows = [(n, int(n < 10)) for n in range(1000)] * 2 + [(None, 1), (3, None)]
    docs = documents(spark, ["text"] * 1500, [*range(1000), *[1] * 500])
    sample = labelled_sample(
        docs, distinct_labels(labels(spark, "y", label_rows), F.col("y")), 50
    )
    assert Counter(collect_sorted_by_id(sample.frame, "label", "n_labelled")) == {
        (1, 10): 10,
        (0, 990): 40,
    }


def test_path_and_star_graphs_each_form_one_connected_component(spark):
    edges = spark.range(2000).selectExpr(
        "id AS a", "if(id <= 40, abs(id - 1), 1999) AS b"
    )
    components = (
        label_components(edges).groupBy("label").agg(F.min("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in components.collect()) == [(0, 41), (41, 1959)]


@pytest.mark.parametrize("function", [find_secrets, link_blocks])
def test_executor_code_unpickles_without_package_installed(function):
    script = "import pickle, sys; sys.modules['outskirts'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(function), check=True
    )
