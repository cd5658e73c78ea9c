"""Test BPE encoding and decoding against the ``tokenizers`` library and naive merging."""

import json
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outskirts.llm import bpe
from outskirts.llm.bpe import BpeCodec, with_decoded, with_token_ids
from outskirts.llm.merge_transducer import MergeTransducer, required_lookahead
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *(
        "the",
        "I'LL",
        "'s",
        "'",
        "12",
        "½",
        "...",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "ǅ",
        "한",
        "漢字",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "👩‍🚀",
        "\x00",
        "\x1c",
        "\ufeff",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x85",
        "\xa0",
        "\u1680",
        "\u180e",
        "\u2003",
        "\u3000",
        "€",
        "«",
    ),
]
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = get_tokenizer_path(request.param)
    return BpeCodec(path), Tokenizer.from_file(path)


def round_trip_with_reference(reference, texts):
    encoded = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [(ids, reference.decode(ids, skip_special_tokens=False)) for ids in encoded]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_token_ids_and_decoded_texts_match_reference(pair, texts):
    codec, reference = pair
    ids = codec.encode(pa.array(texts))
    assert list(
        zip(ids.to_pylist(), codec.decoder().decode(ids))
    ) == round_trip_with_reference(reference, texts)


def test_encoding_matches_reference_across_unicode_versions(pair):
    code_points = [
        *range(0x2000),
        *range(0x2000, 0xD800, 7),
        *range(0xF900, 0x34000, 23),
    ]
    texts = [
        f"a{chr(code_point)}b {chr(code_point)}\u0301\u0323"
        for code_point in code_points
    ]
    codec, reference = pair
    expected = [ids for ids, _ in round_trip_with_reference(reference, texts)]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_edge_cases_and_words_exceeding_buffer_match_reference(spark, pair):
    rng, (codec, reference) = random.Random(0), pair
    long_word = "".join(
        rng.choices(string.ascii_lowercase + "é漢", k=5 * codec.transducer.buffer_size)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        long_word,
        "=-" * 3000 + "=" * 4001,
        generate_text(rng, 50_000),
    ]
    result_df = with_decoded(
        with_token_ids(with_conflicting_columns(documents(spark, texts)), codec), codec
    )
    assert collect_sorted_by_id(
        result_df, "token_ids", "decoded"
    ) == round_trip_with_reference(reference, texts)


def test_results_are_independent_of_slice_and_block_sizes(pair, monkeypatch):
    sizes = {
        "PIECE_BYTES": 80,
        "TRANSDUCER_BYTES": 30,
        "IDS_PER_BLOCK": 1,
        "MEMO_BYTES": 99,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(bpe, name, size)
    (codec, reference), texts = pair, [
        "".join(random.Random(1).choices(TEXT_FRAGMENTS, k=300))
    ]
    ids = codec.encode(pa.array(texts))
    assert list(
        zip(ids.to_pylist(), codec.decoder().decode(ids))
    ) == round_trip_with_reference(reference, texts)


@hypothesis_settings
@given(st.randoms(use_true_random=False))
def test_lookahead_is_sufficient_for_any_merge_list(rng):
    merges = {}
    for _ in range(rng.randrange(25)):
        merges.setdefault(
            tuple(rng.choices(range(3 + len(merges) // 2), k=2)), 3 + len(merges)
        )
    word = rng.choices(range(3), k=150)
    expected = "".join(map(chr, word))
    for (left, right), merged in merges.items():
        expected = expected.replace(chr(left) + chr(right), chr(merged))

    symbols = np.array([range(3)] * 2, np.int32)
    transducer = MergeTransducer(
        symbols, [(*pair, merged) for pair, merged in merges.items()]
    )
    transducer.buffer_size = transducer.lookahead + transducer.longest_token
    steps = [
        tokens.tolist() for _, tokens in transducer.run(bytes(word), np.array([0, 150]))
    ]
    assert sum(steps, []) == list(map(ord, expected))
    assert max(map(len, steps)) <= transducer.buffer_size


def test_required_lookahead_equals_merge_chain_length():
    right_to_left_merges = [(n, n + 1, 100 + n) for n in reversed(range(20))]
    assert required_lookahead(right_to_left_merges) == 20
    assert required_lookahead(right_to_left_merges[::-1]) == 1
    with pytest.raises(ValueError, match="ranks before"):
        required_lookahead([(2, 0, 3), (0, 1, 2)])


def test_decoder_buffers_incomplete_characters_and_skips_unknown_ids():
    codec = BpeCodec(get_tokenizer_path("word_bpe_49k.json"))
    decoder, (ids,) = (
        codec.decoder(readable=True),
        codec.encode(pa.array(["A  𓀀"])).to_pylist(),
    )
    first, *intermediate, last, flushed = decoder.stream(np.array(ids)[:, None])
    assert (first, set(intermediate), last, flushed) == ("a ", {""}, "𓀀 ", "")
    rows = pa.array([None, [], [None, -1, 10**6, *ids[:2]]], pa.list_(pa.int32()))
    assert decoder.decode(rows) == ["", "", "a \ufffd"]


def test_spaces_before_end_of_text_or_special_token_are_not_split(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    model = config["model"]
    path = tmp_path / "merges_spaces.json"
    model["vocab"]["ĠĠ"] = model["vocab"].pop("".join(model["merges"].pop()))
    model["merges"].append(["Ġ", "Ġ"])
    path.write_text(json.dumps(config))
    texts = ["a  ", "b  <|endoftext|>c   d"]
    expected = [
        ids
        for ids, _ in round_trip_with_reference(Tokenizer.from_file(str(path)), texts)
    ]
    assert BpeCodec(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        BpeCodec(str(tmp_path / "other.json"))
