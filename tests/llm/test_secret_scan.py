"""Tests for secret scanning. All credentials in this module are fake."""

import base64
import bz2
import gzip
import lzma
import random
import zlib
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import secret_scan
from outskirts.llm.decoders import Decoded
from outskirts.llm.secret_scan import SCREEN, find_secrets, redact_secrets, with_secrets
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SECRETS = {
    "assign": "passwd: made-up.42",
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0badc0de" * 3,
}
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "json": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "full width": lambda data: "".join(
        chr(b + 0xFEE0 * (b > 32)) for b in data
    ).encode(),
    "zero width": lambda data: "\u200b".join(data.decode()).encode(),
    "base64": base64.b64encode,
    "mime": lambda data: base64.encodebytes(b"." * 50 + b" " + data).strip(),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    "gzip": lambda data: base64.urlsafe_b64encode(gzip.compress(data, mtime=0)).rstrip(
        b"="
    ),
    "zlib": lambda data: quote(zlib.compress(data)).encode(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}
ASCII_ENCODERS = [name for name in ENCODERS if "width" not in name]
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def matches_prefilter(text):
    return pc.match_substring_regex(pa.array([text]), SCREEN)[0].as_py()


@hypothesis_settings
@given(
    st.sampled_from(list(SECRETS)),
    st.lists(st.sampled_from(ASCII_ENCODERS), max_size=3),
    st.sampled_from(list(ENCODERS)),
)
def test_secret_in_nested_encodings_is_detected_and_removable_by_span(
    kind, inner_encodings, outer_encoding
):
    data = SECRETS[kind].encode()
    for encoding in (*inner_encodings, outer_encoding):
        data = ENCODERS[encoding](data)
    text = f"😀 é\nsee ({data.decode()}) here"
    assert matches_prefilter(text)
    secrets = [secret for secret in find_secrets(text) if secret.kind == kind]
    assert secrets and all(9 <= s.start < s.end <= len(text) - 6 for s in secrets)
    redacted_text = f"{text[: secrets[0].start]} {text[secrets[0].end :]}"
    assert kind not in [secret.kind for secret in find_secrets(redacted_text)]


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            [*"%\\u&#;x \n=0aZ\x00é１😀", "25", "00", "token", "dG9rZW49YWJj"]
        )
    )
)
def test_prefilter_has_no_false_negatives(fragments):
    text = "".join(fragments)
    assert matches_prefilter(text) or not find_secrets(text)


@pytest.mark.parametrize(
    ("text", "span", "wrappings"),
    [
        ("a%20b token%253Dabc%2564ef c%20", "abc%2564ef", ["url", "url"]),
        ("x \\u0074oken=\\u0061bcde\\u0066 y", "\\u0061bcde\\u0066", ["unicode"]),
        ("/a/b/Li4gdG9rZW49YWJjZGVmIC4u", "YWJjZGVm", ["base64"]),
        ("?q=token+%3D+%22abc%2Bdef%22", "abc%2Bdef", ["form"]),
        (r'"{\"token\": \"abc\/def\"}"', r"abc\/def", ["unicode"]),
        ("<p>token=&amp;quot;abcdef&amp;quot;", "abcdef", ["unicode", "unicode"]),
        ("1%25 token=abcdef", "abcdef", []),
    ],
)
def test_spans_map_to_exact_offsets_in_encoded_text(text, span, wrappings):
    (secret,) = find_secrets(text)
    assert (text[secret.start : secret.end], secret.wrappings) == (span, wrappings)


def test_encoding_depth_is_unlimited_and_each_occurrence_is_reported():
    encoded_secret = "token&" + "#38;" * 300 + "#61;abcdef"
    assert [
        len(s.wrappings) for s in find_secrets(f"{encoded_secret}\n{encoded_secret}\n")
    ] == [301, 301]


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(text, _):
        yield Decoded("mirror", text[::-1], lambda _: (0, len(text)))

    monkeypatch.setattr(secret_scan, "unwrap", decode_reversed)
    assert find_secrets("fedcba=nekot") == [("assign", 0, 12, ["mirror"])]


def test_reports_decompression_bomb_and_scans_truncated_stream():
    gzip_bomb = base64.b64encode(gzip.compress(b" " * 10**7, mtime=0)).decode()
    assert find_secrets(gzip_bomb, budget=1000) == [
        ("unscanned", 0, len(gzip_bomb), ["base64", "gzip"])
    ]
    truncated = gzip.compress(
        f"token=abcdef {generate_text(random.Random(0), 500)}".encode(), mtime=0
    )[:300]
    assert [s.kind for s in find_secrets(base64.b64encode(truncated).decode())] == [
        "assign"
    ]


def test_plaintext_findings_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "PASSWD",
        "AKIA",
        "Z9Z9Z9Z9",
        "abcdef12",
        *"=: '\"é😀",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 5 + [5] * 2 + [1] * 7, k=60))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(rng, 100_000)} {SECRETS['hex']}"]
    findings = collect_sorted_by_id(
        with_secrets(with_conflicting_columns(documents(spark, texts))), "secrets"
    )
    plaintext_findings = [
        [tuple(s.values())[:3] for s in row if not s["wrappings"]] for row in findings
    ]
    assert plaintext_findings == list(map(brute_force.plain_secrets, texts))


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    text_with_secrets = f"é token={SECRETS['hex']}, dG9rZW49YWJjZGVmZw== and more"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, text_with_secrets, text_with_secrets])
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected_text = "é token=[REDACTED], dG9rZW49[REDACTED] and more"
    assert collect_sorted_by_id(redacted_df, "text") == [
        *EDGE_CASE_TEXTS,
        expected_text,
        expected_text,
    ]
