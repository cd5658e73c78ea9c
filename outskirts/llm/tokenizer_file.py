"""Load a byte-level BPE tokenizer from a ``tokenizer.json`` file."""

import json
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

# Supported pre-tokenization patterns: the byte-level default, which keeps whitespace, and one that
# drops it. Neither looks across the last space before a word.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Bytes that map to their own code point in token strings. The rest map to U+0100 and above.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNICODE_TO_BYTE = {byte: byte for byte in VISIBLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), 0x100)
)
COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Safe delimiter: valid text has no lone surrogates, and no normalizer alters or looks across one.
PIECE_END = "\ud800"


class PreTokenizer:
    """Normalises text chunks and splits them into words, within which BPE merges are applied.

    Python and the tokenizers library use different Unicode versions, so the few chunks containing
    a character newer than Unicode 3.2 fall back to the library's slower implementation.
    """

    def __init__(self, config: dict):
        self._normalizers = list(
            map(_build_normalizer, _steps(config["normalizer"], "normalizers"))
        )
        self._find_words = _build_pre_tokenizer(
            _steps(config["pre_tokenizer"], "pretokenizers")
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        is_assigned = bytes(
            unicodedata.ucd_3_2_0.category(chr(code)) != "Cn" for code in range(2**16)
        )
        ranges = (
            rf"\u{run.start():04x}-\u{run.end() - 1:04x}"
            for run in re.finditer(b"\1+", is_assigned)
        )
        self._newer = re.compile(f"[^{''.join(ranges)}]")

    def split(self, chunks: Sequence[str]) -> tuple[list[str | bytes], list[int]]:
        """Return a flat list of words and the offsets that delimit each chunk's words."""
        joined = PIECE_END.join(chunks)
        needs_fallback = self._newer.search(joined)
        for normalize in self._normalizers:
            joined = normalize(joined)
        words, offsets = [], [0]
        for chunk, normalized in zip(chunks, joined.split(PIECE_END)):
            if needs_fallback and self._newer.search(chunk):
                words += self._split_by_library(chunk)
            else:
                words += self._find_words(normalized)
            offsets.append(len(words))
        return words, offsets

    def _split_by_library(self, chunk: str) -> list[bytes]:
        if self._normalizers:
            chunk = self._library.normalizer.normalize_str(chunk)
        return [
            _token_to_bytes(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(chunk)
        ]


@dataclass(frozen=True)
class TokenizerFile:
    """The parsed components of a tokenizer.

    Attributes:
        special_ids: Ids of the special tokens, which are matched in the raw text first.
        words: Pre-tokenizer for the text between special tokens.
        symbols: Token id of each byte, within a word (first row) and at its end (second row).
        merges: Left, right and merged token ids of each merge rule, ordered by rank.
        spellings: Token string for each id as in the file, including any ``word_end`` suffix.
    """

    special_ids: dict[str, int]
    words: PreTokenizer
    symbols: np.ndarray
    merges: np.ndarray
    spellings: list[str | None]
    word_end: str
    has_decoder: bool

    def restore(self, token: str) -> bytes:
        """Decode a token to bytes, replacing any end-of-word suffix with a space."""
        if token in self.special_ids:
            return token.encode()
        stem = token.removesuffix(self.word_end)
        return _token_to_bytes(stem) + b" " * (stem != token)


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a local tokenizer file, raising ``ValueError`` on unsupported settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = config["decoder"]
    _require_supported(model.get("type", "BPE") == "BPE", "model")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    _require_supported(not any(map(model.get, options)), "model option")
    _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")
    for token in added_tokens:
        options = (
            "single_word",
            "lstrip",
            "rstrip",
            "normalized" if config["normalizer"] else "",
        )
        _require_supported(
            " " not in token["content"] and not any(map(token.get, options)),
            "added token",
        )

    vocab = model["vocab"]
    word_end = model.get("end_of_word_suffix") or ""
    _require_supported(decoder is None or not word_end, "decoder")
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {token_id: token for token, token_id in (vocab | special_ids).items()}
    alphabet = [chr(code) for code in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)]
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    return TokenizerFile(
        special_ids=special_ids,
        words=PreTokenizer(config),
        symbols=np.array(
            [[vocab[c + suffix] for c in alphabet] for suffix in ("", word_end)],
            np.int32,
        ),
        merges=np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ),
        spellings=[
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ],
        word_end=word_end,
        has_decoder=decoder is not None,
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # Lowercasing is per character, so a capital sigma never becomes a final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(step == COLLAPSE_SPACES, "normalizer")
    return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")


def _build_pre_tokenizer(steps: list[dict]) -> Callable[[str], list[str]]:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN).findall
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == SPACELESS_PATTERN
        ):
            return regex.compile(pattern).findall
    raise ValueError("The tokenizer has an unsupported pre-tokenizer.")


def _require_supported(supported: bool, component: str) -> None:
    if not supported:
        raise ValueError(f"The tokenizer has an unsupported {component}.")
