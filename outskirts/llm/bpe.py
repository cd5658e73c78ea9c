"""Byte-pair encoding and decoding with the vocabulary files of the ``tokenizers`` library.

Texts are split before spaces into pieces that can be encoded independently. Pieces are looked up
in size-limited batches in a bounded cache, and cache misses go through the merge transducer.
Decoding streams blocks of token bytes through an incremental UTF-8 decoder that buffers
incomplete characters.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    Columns,
    strings_from_buffer,
    lengths_to_offsets,
    iter_slices,
    strings_to_buffer,
    to_lists,
    with_computed_columns,
)
from outskirts.llm.documents import sanitize_text
from outskirts.llm.merge_transducer import MergeTransducer
from outskirts.llm.tokenizer_file import read_tokenizer

# Token id dtype. Ids stay packed in byte strings until a text is fully encoded.
ID = np.dtype(np.int32)
# Batch sizes for cache lookups, BPE merges and decoding.
PIECE_BYTES = 2**21
TRANSDUCER_BYTES = 2**17
IDS_PER_BLOCK = 2**16
# Cache size limit. There is no eviction, since frequent pieces tend to appear early.
MEMO_BYTES = 6 * 2**20
# Possible leading bytes of UTF-8 whitespace characters.
SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class BpeCodec:
    """A byte-level BPE tokenizer from a ``tokenizer.json``, with optional end-of-word suffixes.

    Encoding matches ``tokenizers`` without truncation, padding or added special tokens. Special
    tokens that appear literally in the text are recognised. Unsupported settings are rejected.
    """

    def __init__(self, path: str):
        self._file = read_tokenizer(path)
        self.transducer = MergeTransducer(
            self._file.symbols, self._file.merges.tolist()
        )
        special_tokens = sorted(self._file.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            ("|".join(map(re.escape, special_tokens)) or "(?!)").encode()
        )
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        data, offsets = strings_to_buffer(texts)
        splits = self._find_cuts(data, offsets)
        packed = [
            self._look_up(pieces)
            for pieces in iter_slices(strings_from_buffer(data, splits), PIECE_BYTES)
        ]
        ids, id_offsets = strings_to_buffer(
            _concat_byte_ranges(
                pa.concat_arrays(packed), np.searchsorted(splits, offsets)
            )
        )
        return to_lists(np.frombuffer(ids, ID), np.diff(id_offsets) // ID.itemsize)

    def decoder(self, readable: bool = False) -> "TokenDecoder":
        """Build a decoder that matches the ``tokenizers`` library.

        If the file configures no decoder, raw token strings are joined with spaces. With
        ``readable``, the original bytes are always restored and end-of-word suffixes become spaces.
        """
        vocab = self._file.spellings
        if readable or self._file.has_decoder:
            return TokenDecoder(
                [token and self._file.restore(token) for token in vocab], 0
            )
        return TokenDecoder([token and f" {token}".encode() for token in vocab], 1)

    def _find_cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text and special token boundaries, and the space before a word."""
        boundaries = [offsets[0]]
        for start, end in pairwise(offsets.tolist()):
            boundaries += chain(
                *(m.span() for m in self._specials.finditer(data, start, end))
            )
            boundaries.append(end)
        raw = np.frombuffer(data, np.uint8)
        spaces = np.flatnonzero(raw[:-1] == ord(" "))
        spaces = spaces[~np.isin(raw[spaces + 1], SPACE_LEADS, kind="table")]
        spaces = spaces[~np.isin(spaces + 1, boundaries, kind="table")]
        return np.insert(spaces, np.searchsorted(spaces, boundaries), boundaries)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, encoding only deduplicated cache misses."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._memo.get, distinct)), pa.large_binary())
        misses = dict_array.dictionary.filter(cached.is_null())
        encoded = self._encode_pieces(misses)
        if self._memo_bytes + misses.nbytes <= MEMO_BYTES:
            self._memo_bytes += misses.nbytes
            self._memo.update(
                zip(*(a.to_numpy(zero_copy_only=False) for a in (misses, encoded)))
            )
        return pc.replace_with_mask(cached, cached.is_null(), encoded).take(
            dict_array.indices
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        words, boundaries = self._file.words.split(
            pieces.to_numpy(zero_copy_only=False)
        )
        dict_array = pa.array(words, pa.large_binary()).dictionary_encode()
        merged = _concat_byte_ranges(
            self._merge_words(dict_array.dictionary).take(dict_array.indices),
            boundaries,
        )

        special_ids = self._file.special_ids
        packed_specials = pa.array(
            [ID.type(n).tobytes() for n in special_ids.values()], merged.type
        )
        special_idx = pc.index_in(pieces, pa.array(list(special_ids), pieces.type))
        return pc.coalesce(packed_specials.take(special_idx), merged)

    def _merge_words(self, words: pa.Array) -> pa.Array:
        emitted, start = [(np.empty(0, np.int64), np.empty(0, ID))], 0
        for chunk in iter_slices(words, TRANSDUCER_BYTES):
            emitted += (
                (start + n, ids)
                for n, ids in self.transducer.run(*strings_to_buffer(chunk))
            )
            start += len(chunk)
        word_idx, tokens = map(np.concatenate, zip(*emitted))
        offsets = (
            lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
            * ID.itemsize
        )
        return _binary_from_buffer(
            tokens[np.argsort(word_idx, kind="stable")].tobytes(), offsets
        )


class TokenDecoder:
    """Decodes token ids to text. Unknown and null ids are skipped; invalid bytes become U+FFFD.

    Args:
        token_bytes: The bytes of each token, indexed by id.
        prefix_length: Number of leading separator bytes to strip from each text.
    """

    def __init__(self, token_bytes: list[bytes | None], prefix_length: int):
        self._table = pa.array([*token_bytes, None], pa.large_binary()).fill_null(b"")
        self._n_skipped = prefix_length

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each block of ids, then flush any buffered bytes."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        unknown_id = len(self._table) - 1
        to_skip = self._n_skipped
        for ids in blocks:
            data, _ = strings_to_buffer(
                self._table.take(np.minimum(ids.astype(np.uint64), unknown_id))
            )
            yield utf8_decoder.decode(data[to_skip:])
            to_skip = max(to_skip - len(data), 0)
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. A null list becomes an empty string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        rows = np.split(ids, np.cumsum(id_lists.value_lengths().fill_null(0))[:-1])
        return ["".join(self.stream(_iter_blocks(row))) for row in rows]


def with_token_ids(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or replace the ``token_ids`` column. Null and empty texts produce an empty array."""

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": codec.encode(texts)}

    return with_computed_columns(docs, sanitize_text(), encode, "token_ids array<int>")


def with_decoded(df: DataFrame, codec: BpeCodec, readable: bool = False) -> DataFrame:
    """Add or replace the ``decoded`` column from ``token_ids``; see :meth:`BpeCodec.decoder`."""
    decoder = codec.decoder(readable)

    def decode(id_lists: pa.ListArray) -> Columns:
        return {"decoded": decoder.decode(id_lists)}

    return with_computed_columns(df, F.col("token_ids"), decode, "decoded string")


def with_round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Fuse :func:`with_token_ids` and :func:`with_decoded` to use a single Python worker."""
    decoder = codec.decoder()

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return {"token_ids": ids, "decoded": decoder.decode(ids)}

    return with_computed_columns(
        docs, sanitize_text(), encode_and_decode, "token_ids array<int>, decoded string"
    )


def _iter_blocks(ids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ids[start : start + IDS_PER_BLOCK]
        for start in range(0, len(ids), IDS_PER_BLOCK)
    )


def _concat_byte_ranges(
    packed: pa.Array, boundaries: np.ndarray | list[int]
) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive boundaries."""
    data, offsets = strings_to_buffer(packed)
    return _binary_from_buffer(data, offsets[boundaries])


def _binary_from_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    return strings_from_buffer(data, offsets).view(pa.large_binary())
