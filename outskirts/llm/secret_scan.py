"""Secret scanning with support for nested encodings.

A worklist holds a document's layers, starting with the original text. Each layer is scanned and
decoded into further layers until no new ones appear, and every finding is mapped back to a span of
the original text. A linear-time prefilter skips texts that cannot produce a finding.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm import decoders
from outskirts.llm.batches import Columns, with_computed_columns
from outskirts.llm.decoders import Decoded, Span, unwrap
from outskirts.llm.documents import unique_column_name, sanitize_text

KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each kind of secret to a pattern that captures it in group 1, and its minimum length.
RULES = {
    "assign": (
        re.compile(rf"""(?ai:{KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
# Reported for a span whose decoded size exceeds the budget, so it cannot be verified as clean.
UNSCANNED = "unscanned"
KINDS = (*RULES, UNSCANNED)
# Decoding budget per text, in characters: a fixed amount plus a multiple of the text's length.
BUDGET_CHARS, BUDGET_FACTOR = 2**25, 64
MASK = "[REDACTED]"

# Prefilter for anything a rule or decoder could match. To exclude ordinary words, a base64 run
# needs 16 characters, of which at least one after the first is not a lowercase letter.
SCREEN = "|".join(
    [
        f"(?i:{KEYWORDS})|AKIA|[0-9a-f]{{24}}",
        decoders.PERCENT_ESCAPE,
        decoders.UNICODE_ESCAPE,
        decoders.COMPRESSION_MAGIC.pattern,
        *(
            f"{decoders.BASE64_CHAR}[a-z]{{{n}}}[A-Z0-9+/_-]{decoders.BASE64_CHAR}{{{14 - n}}}"
            for n in range(15)
        ),
    ]
)


class Secret(NamedTuple):
    """A finding's span in code points (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    wrappings: list[str]


def with_secrets(docs: DataFrame, *, whole_matches: bool = False) -> DataFrame:
    """Add or replace ``secrets``: the :class:`Secret` findings, sorted by start, kind and end.

    Plaintext findings have empty ``wrappings``. Null and empty texts have no findings, and each row
    is scanned independently.

    Args:
        whole_matches: Whether an assignment's span starts at its keyword instead of its value.
    """
    schema = "secrets array<struct<kind string, start int, end int, wrappings array<string>>>"
    return with_computed_columns(
        docs, sanitize_text(), partial(_find_all, whole_matches=whole_matches), schema
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Mask every finding in ``text``, merging overlapping findings. Nulls are preserved."""
    temp_col = unique_column_name(docs)
    masked = with_computed_columns(
        docs, sanitize_text(), lambda t: {temp_col: _mask_all(t)}, f"{temp_col} string"
    )
    return masked.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


def find_secrets(
    text: str, budget: int = BUDGET_CHARS, *, whole_matches: bool = False
) -> list[Secret]:
    """Scan all layers of one text, reporting each secret at its shallowest encoding depth."""
    secrets, seen = [], set()
    covered = defaultdict(lambda: np.zeros(len(text), bool))
    for layer, path in _iter_decoded_layers(text, budget + BUDGET_FACTOR * len(text)):
        if layer is None:
            findings = [(UNSCANNED, path[-1].whole(), "")]
        else:
            findings = _scan_layer(layer, whole_matches)
        for kind, span, value in findings:
            start, end = _map_span_to_source(span, path)
            if (kind, start, value) not in seen and not covered[kind][start:end].all():
                seen.add((kind, start, value))
                covered[kind][start:end] = True
                secrets.append(
                    Secret(kind, start, end, [step.wrapping for step in path])
                )
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _iter_decoded_layers(
    text: str, budget: int
) -> Iterator[tuple[str | None, tuple[Decoded, ...]]]:
    """Yield (layer, decoding path) pairs breadth-first. The layer is None if it is over budget.

    A layer already decoded from the same source span is skipped, which prevents cycles.
    """
    worklist, seen = deque([(text, ())]), set()
    while worklist:
        layer, path = worklist.popleft()
        yield layer, path
        for decoded in unwrap(layer, budget):
            decoded_path = (*path, decoded)
            dedup_key = hash(decoded.text), _map_span_to_source(
                decoded.whole(), decoded_path
            )
            if dedup_key in seen:
                continue
            if decoded.text is None or len(decoded.text) > budget:
                yield None, decoded_path
            else:
                seen.add(dedup_key)
                budget -= len(decoded.text)
                worklist.append((decoded.text, decoded_path))


def _scan_layer(layer: str, whole_matches: bool) -> Iterator[tuple[str, Span, str]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in pattern.finditer(layer):
            if len(match[1]) >= min_length:
                yield kind, match.span(0 if whole_matches else 1), match[1]


def _map_span_to_source(span: Span, path: tuple[Decoded, ...]) -> Span:
    for step in reversed(path):
        span = step.locate(span)
    return span


def _scan_with_prefilter(
    texts: pa.Array, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Secret]]]:
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, SCREEN)).to_pylist():
        text = texts[row].as_py()
        if secrets := find_secrets(text, whole_matches=whole_matches):
            yield row, text, secrets


def _find_all(texts: pa.Array, whole_matches: bool) -> Columns:
    row_secrets = {
        row: secrets for row, _, secrets in _scan_with_prefilter(texts, whole_matches)
    }
    return {"secrets": [row_secrets.get(row, []) for row in range(len(texts))]}


def _mask_all(texts: pa.Array) -> list[str | None]:
    """Return the redacted texts, with None for those that have no findings."""
    masked = [None] * len(texts)
    for row, text, secrets in _scan_with_prefilter(texts):
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                parts += text[cursor : secret.start], MASK
            cursor = max(cursor, secret.end)
        masked[row] = "".join([*parts, text[cursor:]])
    return masked
