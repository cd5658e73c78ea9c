"""Decoders for encodings that can hide a secret. Each decodes one layer and maps spans back.

Decoded bytes are stored as Latin-1 text, so byte offsets and character offsets are the same.
"""

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]

PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# NUL, the soft hyphen, zero-width characters, the word joiner and the byte order mark.
INVISIBLE = "\\x00\u00ad\u200b-\u200f\u2060\ufeff"
# Full-width and mathematical ASCII homoglyphs, and the UTF-8 bytes of these or invisible chars.
INVISIBLE_CHARS = "\uff01-\uff5e\U0001d400-\U0001d7ff"
HOMOGLYPH_BYTES = "(?:\xe2[\x80\x81]|\xef[\xbb-\xbd]|\xf0\x9d[\x90-\x9f])[\x80-\xbf]"
CODE_ESCAPE = r"[\\%]u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,5});"
# Named JSON and HTML escapes for characters that appear in secrets or in other escapes.
NAMED_ESCAPES = {
    **{r"\\": "\\", r"\"": '"', r"\'": "'", r"\/": "/", r"\n": "\n"},
    **{"&amp;": "&", "&quot;": '"', "&apos;": "'", "&equals;": "=", "&colon;": ":"},
}
UNICODE_ESCAPE = "|".join(
    [
        f"{CODE_ESCAPE}|&#([0-9]{{1,6}});|([{INVISIBLE_CHARS}])|({HOMOGLYPH_BYTES})|[{INVISIBLE}]",
        *(name.replace("\\", r"\\") for name in NAMED_ESCAPES),
    ]
)
# Standard or URL-safe base64, optionally line-wrapped. The shortest secret takes 16 characters.
BASE64_CHAR = "[A-Za-z0-9+/_-]"
BASE64_NEXT_LINE = rf"(?<={BASE64_CHAR}{{60}})\r?\n{BASE64_CHAR}++"
BASE64_RUN = re.compile(
    f"(?<!{BASE64_CHAR}){BASE64_CHAR}{{16,}}+(?:{BASE64_NEXT_LINE})*+"
)
URLSAFE_TO_STANDARD = str.maketrans("-_", "+/", "\r\n")
# Matches 12 printable ASCII characters (plain or UTF-16), or bytes the Unicode decoder handles.
READABLE_PATTERN = re.compile(rf"(?:[\t-\r -~]\x00?){{12}}|{HOMOGLYPH_BYTES}")
# Magic bytes of each supported compression format.
COMPRESSION_MAGIC = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    "|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\\(\xb5/\xfd)"
)
# Input bytes per decompression call. Kept small to bound the output of a decompression bomb.
INFLATE_STEP = 64


class Decoded(NamedTuple):
    """One decoded layer: its encoding, its text (None if too large) and a source span mapper."""

    wrapping: str
    text: str | None
    locate: Callable[[Span], Span]

    def whole(self) -> Span:
        """Return the span of the entire decoded text. The span is never empty."""
        return 0, max(len(self.text or ""), 1)


def unwrap(text: str, max_chars: int) -> Iterator[Decoded]:
    """Yield every result of decoding a single layer of ``text``."""
    yield from _unescape("url", PERCENT_ESCAPE, _decode_percent_escape, text)
    if "+" in text:
        yield from _unescape(
            "form", PERCENT_ESCAPE, _decode_percent_escape, text.replace("+", " ")
        )
    yield from _unescape("unicode", UNICODE_ESCAPE, _decode_unicode_escape, text)
    yield from _decode_base64(text)
    yield from _decompress_streams(text, max_chars)


def _unescape(
    encoding: str, pattern: str, replace: Callable[[re.Match], str], text: str
) -> Iterator[Decoded]:
    """Unescape and yield each line that contains escapes. Secrets never span lines."""
    escape_re, end = re.compile(pattern), 0
    while first_match := escape_re.search(text, end):
        start = text.rfind("\n", 0, first_match.start()) + 1
        end = text.find("\n", first_match.end()) + 1 or len(text)
        # Each piece is (output offset, source start, source end). The end is None for literal text.
        parts, pieces, length = [], [], 0
        for match in escape_re.finditer(text, start, end):
            literal = text[start : match.start()]
            replacement = replace(match)
            parts += literal, replacement
            pieces += (length, start, None), (length + len(literal), *match.span())
            length = length + len(literal) + len(replacement)
            start = match.end()
        parts.append(text[start:end])
        pieces.append((length, start, None))
        yield Decoded(encoding, "".join(parts), partial(_map_unescaped_span, pieces))


def _map_unescaped_span(pieces: list[tuple[int, int, int | None]], span: Span) -> Span:
    def get_source_span(position: int) -> Span:
        offset, start, end = pieces[
            bisect_right(pieces, position, key=lambda p: p[0]) - 1
        ]
        return (
            (start, end)
            if end
            else (start + position - offset, start + position - offset + 1)
        )

    return get_source_span(span[0])[0], get_source_span(span[1] - 1)[1]


def _decode_percent_escape(match: re.Match) -> str:
    return chr(int(match[0][1:], 16))


def _decode_unicode_escape(match: re.Match) -> str:
    if match[0] in NAMED_ESCAPES:
        return NAMED_ESCAPES[match[0]]
    *hex_groups, decimal, homoglyph, utf8_bytes = match.groups("")
    if hex_digits := "".join(hex_groups):
        return chr(int(hex_digits, 16))
    if decimal:
        return chr(int(decimal))
    return (
        unicodedata.normalize("NFKC", homoglyph) + utf8_bytes.encode("latin-1").decode()
    )


def _decode_base64(text: str) -> Iterator[Decoded]:
    for run in BASE64_RUN.finditer(text):
        if run[0].isalpha() and run[0][1:].islower():
            continue
        encoded = run[0].translate(URLSAFE_TO_STANDARD)
        positions = run.start() + np.flatnonzero(
            np.frombuffer(run[0].encode(), np.uint8) > ord("\r")
        )
        padding = text.startswith("=", run.end()) + text.startswith("==", run.end())
        # Unrelated characters may precede the payload, so try all four alignments.
        for offset in range(4):
            n_bytes = (len(encoded) - offset) * 3 // 4
            data = binascii.a2b_base64(
                f"{encoded[offset:]}{'A' * ((offset - len(encoded)) % 4)}"
            )
            decoded = data[:n_bytes].decode("latin-1")
            if READABLE_PATTERN.search(decoded) or COMPRESSION_MAGIC.search(decoded):
                yield Decoded(
                    "base64",
                    decoded,
                    partial(_map_base64_span, positions[offset:], padding),
                )


def _map_base64_span(places: np.ndarray, padding: int, span: Span) -> Span:
    first = span[0] * 4 // 3
    last = (span[1] * 4 - 1) // 3
    return int(places[first]), int(places[last]) + 1 + padding * (
        last == len(places) - 1
    )


def _decompress_streams(text: str, max_chars: int) -> Iterator[Decoded]:
    """Decompress each stream up to any corruption. Every decoded span maps to the whole stream."""
    decompressors = {
        "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lzma.LZMADecompressor,
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }
    for magic in COMPRESSION_MAGIC.finditer(text):
        decompressor = decompressors[magic.lastgroup]()
        data = bytearray()
        end = magic.start()
        with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            while end < len(text) and not decompressor.eof and len(data) <= max_chars:
                chunk = text[end : end + INFLATE_STEP].encode("latin-1", "replace")
                data += decompressor.decompress(chunk)
                end += len(chunk) - len(decompressor.unused_data)
        if len(data) > max_chars:
            yield Decoded(
                magic.lastgroup,
                None,
                partial(_map_compressed_span, (magic.start(), len(text))),
            )
        elif data:
            locate = partial(_map_compressed_span, (magic.start(), end))
            yield Decoded(magic.lastgroup, data.decode("latin-1"), locate)


def _map_compressed_span(stream: Span, _: Span) -> Span:
    return stream
