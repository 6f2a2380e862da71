"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank table.

Each byte maps to one character, and each token becomes a piece whose score is its negated rank.
SentencePiece merges the highest-scoring adjacent pair first, taking the leftmost on ties, which is
equivalent to rank-based BPE. There is no training or normalisation, and no text is added.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tablevet.llm.arrays import (
    Bytes,
    to_binary_array,
    to_list_array,
    numbers,
    lengths_to_offsets,
)
from tablevet.llm.chunks import ChunkCache
from tablevet.llm.frames import sliced_udf, text_udf

# Pre-tokenizer pattern for common byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. The next code point is a dedicated piece that separates pre-tokens.
_BASE_CODE_POINT = 0x100
_SEPARATOR_CODE_POINT = _BASE_CODE_POINT + 256
_PRE_TOKEN_BATCH_SIZE = 32
# A code point that no version of Unicode will assign.
_NONCHARACTER = 0xFFFF
# Enum values from the SentencePiece model protobuf.
_BPE_MODEL = 2
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2


class ByteBpe:
    """A byte-level BPE tokenizer built from a token-to-rank mapping. A token's id is its rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if len(set(ranks.values())) < len(ranks) or max(ranks.values()) >= 1 << 24:
            raise ValueError(
                "Ranks must be distinct, and small enough to be exact as scores."
            )
        self.pattern = pattern
        self.model = build_sentencepiece_model(ranks)
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ranks = np.array(list(ranks.values()), np.int32)
        # A token that is unreachable by merging is still used when a pre-token matches it exactly.
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        unreachable = np.flatnonzero(
            numbers(self._merge(processor, self._tokens).value_lengths()) > 1
        )
        self._loners = to_list_array(
            unreachable.astype(np.int32), np.arange(len(unreachable) + 1)
        )

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty gives no ids."""

        def make_batch_fn():
            encode = self._encoder()
            return lambda texts: to_list_array(*encode(texts))

        return text_udf(make_batch_fn, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids. A null list counts as empty."""
        return sliced_udf(lambda: self._decode, "binary", pc.list_value_length)(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def make_batch_fn():
            encode = self._encoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = to_list_array(*encode(texts))
                return pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return text_udf(make_batch_fn, "ids array<int>, decoded binary")(text)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        pieces = pc.index_in(pc.list_flatten(id_lists), pa.array(self._ranks))
        data, offsets = Bytes.of(self._tokens.take(pieces))
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(numbers(id_lists.value_lengths().fill_null(0)))],
        )

    def _encoder(self):
        """Build a per-task function that encodes texts as flat token ids and per-text offsets."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            pre_tokens = pa.array(
                pre_tokenize(texts, self.pattern), pa.list_(pa.large_binary())
            )
            pieces = self._merge(processor, pre_tokens.values)
            if len(self._loners):
                unreachable_idx = pc.index_in(
                    pre_tokens.values, self._tokens.take(self._loners.values)
                )
                pieces = pc.coalesce(self._loners.take(unreachable_idx), pieces)
            offsets = numbers(pieces.offsets.take(pre_tokens.offsets))
            return self._ranks[numbers(pieces.values)], offsets

        if self.pattern == SPLIT_PATTERN:
            return ChunkCache(encode).encode
        return lambda texts: encode(texts.fill_null("").to_pylist())

    def _merge(self, processor, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges and return a list of piece ids for each pre-token."""
        data, offsets = Bytes.of(pre_tokens)
        code_points = np.insert(
            data.astype("<u2") + _BASE_CODE_POINT, offsets[1:], _SEPARATOR_CODE_POINT
        )
        mapped_text = code_points.tobytes().decode("utf-16-le")
        starts = (offsets + np.arange(len(offsets)))[:-1:_PRE_TOKEN_BATCH_SIZE].tolist()
        pieces: list[int] = []
        for start, end in zip(starts, [*starts[1:], None]):
            pieces += processor.encode(mapped_text[start:end])
        piece_ids = np.array(pieces, np.int32)
        sep_idx = np.flatnonzero(piece_ids == len(self._ranks))
        return to_list_array(
            np.delete(piece_ids, sep_idx),
            np.append(0, sep_idx - np.arange(len(sep_idx))),
        )


def pre_tokenize(texts: list[str], pattern: str = SPLIT_PATTERN) -> list[list[str]]:
    """Split each text into pre-tokens, using the Unicode version of the tokenizer libraries.

    ``regex`` may recognise letters and digits that those libraries treat as unassigned. These are
    replaced with a noncharacter during matching so that the token ids agree with the libraries.
    """
    split_regex = regex.compile(pattern)
    drop_assigned = Replace(Regex(r"\P{Cn}+"), "")
    unassigned = drop_assigned.normalize_str("".join(set("".join(texts))))
    if not unassigned and not split_regex.groups:
        return list(map(split_regex.findall, texts))
    replacements = dict.fromkeys(map(ord, unassigned), _NONCHARACTER)
    return [
        [
            text[match.start() : match.end()]
            for match in split_regex.finditer(text.translate(replacements))
        ]
        for text in texts
    ]


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a BPE model whose pieces are the tokens in order, a separator and ``<unk>``."""
    byte_to_unicode = {byte: _BASE_CODE_POINT + byte for byte in range(256)}

    def encode_piece(text: str, score: float, piece_type: int = _NORMAL_PIECE) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, float(score))
            + _encode_protobuf_field(3, piece_type),
        )

    pieces = [
        encode_piece(token.decode("latin-1").translate(byte_to_unicode), -ranks[token])
        for token in ranks
    ]
    pieces += [
        encode_piece(chr(_SEPARATOR_CODE_POINT), 0),
        encode_piece("<unk>", 0, _UNKNOWN_PIECE),
    ]
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL) + _encode_protobuf_field(
        4, len(pieces)
    )
    # Disable normalisation rules, the dummy prefix, and whitespace trimming and escaping.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
