"""Speed up a byte-level tokenizer by caching the token ids of each distinct word."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablevet.llm.arrays import (
    Bytes,
    to_binary_array,
    distinct,
    is_whitespace,
    numbers,
    lengths_to_offsets,
)

# Maps texts to a flat array of token ids and per-text offsets into it.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_CHUNK_BATCH_SIZE = 2048
_CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 130


class ChunkCache:
    """Splits texts where whitespace follows non-whitespace, and caches each chunk's token ids.

    The standard byte-level split pattern never joins a character to the whitespace after it and
    has no lookbehind, so concatenating the chunks' ids is equivalent to encoding the full text.
    """

    def __init__(self, encode: Encode) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as flat token ids and per-text offsets. Null texts produce no ids."""
        data, offsets = Bytes.of(texts)
        # Flag positions after visible ASCII or a character from a Unicode block with no whitespace.
        after_non_space = np.zeros(len(data) + 3, bool)
        after_non_space[1:-2] = (data > 0x20) & (data < 0x80)
        after_non_space[2:-1] |= (data > 0xC2) & (data < 0xE0)
        after_non_space[3:] |= (data == 0xE0) | (data > 0xE3) & (data < 0xF0)
        is_boundary = np.append(is_whitespace(data) & after_non_space[:-3], True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks, chunk_idx = distinct(to_binary_array(data, boundaries))
        ids = Bytes.of(
            pa.array(self._look_up(numbers(chunks)), pa.large_binary()).take(chunk_idx)
        )
        return (
            ids.data.view(np.int32),
            ids.offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, chunks: np.ndarray) -> list[bytes]:
        results = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        for indices in batched(cache_misses, _CHUNK_BATCH_SIZE):
            new_chunks = chunks[list(indices)]
            ids, offsets = self._encode(list(map(bytes.decode, new_chunks)))
            encoded = numbers(to_binary_array(ids.astype(np.int32), offsets))
            for i, packed_ids in zip(indices, encoded):
                results[i] = packed_ids
            # Frequent words are seen early, so nothing is evicted once the cache is full.
            batch_bytes = (
                _ENTRY_BYTES * len(new_chunks)
                + sum(map(len, new_chunks))
                + 4 * len(ids)
            )
            if self._bytes + batch_bytes <= _CACHE_BYTES:
                self._known.update(zip(new_chunks, encoded))
                self._bytes += batch_bytes
        return results


def build_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a batch encoder from tokenizer JSON, using ``ChunkCache`` when chunking is safe."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        id_lists = pa.array(ids, pa.list_(pa.int32()))
        return numbers(id_lists.values), numbers(id_lists.offsets)

    if not _is_plain_byte_level(config := json.loads(tokenizer_json)):
        return encode_texts
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_byte_lengths = np.bincount(list(lengths), list(lengths.values())).astype(
        np.int64
    )

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Reduce per-input overhead by concatenating chunks that the tokenizer will split again.
        groups: list[list[str]] = []
        for prev_chunk, chunk in pairwise([" ", *chunks]):
            if prev_chunk[-1].isspace() or chunk[0] not in " \n":
                groups.append([])
            groups[-1].append(chunk)
        (encoding,) = tokenizer.encode_batch_fast(
            [list(map("".join, groups))], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        chunk_offsets = Bytes.of(pa.array(chunks, pa.large_string())).offsets
        return ids, np.searchsorted(
            lengths_to_offsets(token_byte_lengths[ids]), chunk_offsets
        )

    return ChunkCache(encode_chunks).encode


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens reproduce the text byte for byte and never cross chunk boundaries."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        required_options.items() <= pre_tokenizer.items()
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
