"""Vectorised NumPy and Arrow helpers for processing batches of text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_LIMITS = 128 ** np.arange(1, 9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Batch whole texts into slices of about ``limit`` bytes to bound a task's memory use."""
    return bounded_slices(numbers(pc.binary_length(texts)) + 1, limit)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit keys, for chaining hashes."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element is the raw bytes of a run of ``values``."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of non-negative ``values`` as one binary value of base-128 varints."""
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted(_VARINT_LIMITS, values, "right")
    )
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        packed[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return to_binary_array(packed, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat array of integers."""
    packed = Bytes.of(column).data
    last_byte_pos = np.flatnonzero(packed < 128)
    values = packed[last_byte_pos].astype(np.int64)
    n_continuation_bytes = np.diff(last_byte_pos, prepend=-1) - 1
    pending = np.flatnonzero(n_continuation_bytes)
    for step in range(1, n_continuation_bytes.max(initial=0) + 1):
        values[pending] = (
            values[pending] << 7 | packed[last_byte_pos[pending] - step] & 127
        )
        pending = pending[n_continuation_bytes[pending] > step]
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class Words(NamedTuple):
    """The byte ranges of a batch's words, and each text's ``offsets`` into them."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Bytes(NamedTuple):
    """A string or binary column as a flat byte array, with each row's ``offsets`` into it."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Bytes:
        """Create a view of the column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def runs(self, mask: np.ndarray) -> Words:
        """Find the maximal runs of bytes selected by ``mask``. Runs never cross row boundaries."""
        padded = np.concatenate([[False], mask, [False]])
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & padded[1:])
        ends = np.flatnonzero(is_boundary & padded[:-1])
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Words:
        """Find the byte ranges of words delimited by ASCII whitespace."""
        return self.runs(~is_whitespace(self.data))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract sorted, non-overlapping byte ranges as a binary array."""
        boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
        return to_binary_array(self.data, boundaries).take(
            np.arange(1, 2 * len(starts), 2)
        )

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def letters(self) -> np.ndarray:
        """Return a mask of alphanumeric bytes, classifying non-ASCII text by Unicode block."""
        data = self.data
        is_symbol = np.zeros(len(data) + 3, bool)
        # UTF-8 lead bytes for Latin-1 symbols, general punctuation and symbols, and emoji.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            is_symbol[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = True
        return self.among(ascii_letters + digits) | (data > 0x7F) & ~is_symbol[:-3]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def distinct(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in first-seen order, and each row's index into them."""
    encoded = column.dictionary_encode()
    return encoded.dictionary, numbers(encoded.indices)
