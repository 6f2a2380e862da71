"""Compressed text packs for a shuffle that replicates each text to dozens of buckets.

A short text has more signatures than characters. One row per signature would make the shuffle a
hundred times larger than the input, so each batch of texts emits a single row per bucket. One
replica of a text serves two projections. Hashes, bitmaps and IDs don't compress, so they are not
shuffled. Each bucket recomputes what it needs from the text to prune nearly all false positives.
"""

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tablevet.functions.matching import (
    code_points,
    build_char_bitmaps,
    hash_projections,
    get_route_ids,
    get_sibling_projections,
    concat_utf8,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACK_SCHEMA = "bucket int, tags binary, letters binary"
PAIR_SCHEMA = "seed bigint, a_text string, b_text string"

_PACK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "tags": pa.binary(), "letters": pa.binary()}
)
# Per-replica metadata. In tile 0, a replica serves both projection ``number`` and its sibling.
_TAG_DTYPE = np.dtype(
    [("seed", "i8"), ("size", "i4"), ("tile", "u4"), ("number", "u2")]
)
# Number of leading characters compared within a bucket, each truncated to one byte.
_PREFIX_LENGTH = 32
_TEXT_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 14


def pack_terms(
    pct: int, buckets: int, slices: pd.Series, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack texts into buckets by routing key. ``slices`` maps skewed signatures to slice counts."""
    for texts, seeds in _sorted_batches(batches):
        if not (replicas := list(_route_texts(texts, seeds, pct, slices))):
            continue
        shuffle_keys, text_idx, projection_ids, tiles = map(
            np.concatenate, zip(*replicas)
        )
        bucket_ids = (pd.util.hash_array(shuffle_keys) % buckets).astype(np.int64)
        order = np.argsort(bucket_ids * len(texts) + text_idx)
        sizes = pc.binary_length(texts).to_numpy().astype(np.int32)
        packs = []
        for group in np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1):
            rows = text_idx[group]
            tags = np.rec.fromarrays(
                [seeds[rows], sizes[rows], tiles[group], projection_ids[group]],
                _TAG_DTYPE,
            )
            tags = _transpose_bytes(tags.tobytes(), [len(tags)], [_TAG_DTYPE.itemsize])
            payload = _transpose_bytes(
                concat_utf8(texts, rows), *_run_length_encode(sizes[rows])
            )
            packs.append((bucket_ids[group[0]], _deflate(tags), _deflate(payload)))
        yield pa.record_batch(list(zip(*packs)), _PACK_ARROW_SCHEMA)


def _sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Buffer enough texts and seeds for many packs, and yield them stably sorted by byte length."""
    batches = filter(len, batches)
    for first_batch in batches:
        buffered = pa.Table.from_batches([first_batch])
        while max(len(buffered), buffered.nbytes // 256) < _TEXT_BATCH_SIZE:
            if (batch := next(batches, None)) is None:
                break
            buffered = pa.Table.from_batches([*buffered.to_batches(), batch])
        texts = buffered["folded"].combine_chunks()
        seeds = buffered["seed"].to_numpy()
        order = np.argsort(pc.binary_length(texts).to_numpy(), kind="stable")
        yield texts.take(order), seeds[order]


def _route_texts(
    texts: pa.Array, seeds: np.ndarray, pct: int, slices: pd.Series
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the shuffle keys, text indices, projection IDs and tiles of the replicas to shuffle.

    On a skewed route, each sibling projection is routed by its own, more selective signature.
    """
    for indices, codes in code_points(texts):
        if not len(route_ids := get_route_ids(codes.shape[1], pct)):
            continue
        routes = (
            hash_projections(codes, route_ids[:, None], with_twins=True).view(np.int64)
            ^ seeds[indices]
        )
        is_skewed = slices.index.get_indexer(routes.ravel()).reshape(routes.shape) >= 0
        idx, rows = np.nonzero(~is_skewed)
        yield routes[~is_skewed], indices[rows], route_ids[idx], np.zeros(
            len(idx), np.uint32
        )
        for route_id, rows in zip(
            route_ids, map(np.flatnonzero, is_skewed), strict=True
        ):
            if len(rows):
                projection_ids = np.union1d(route_id, get_sibling_projections(route_id))
                yield _assign_tiles(
                    codes[rows], indices[rows], seeds, projection_ids, slices
                )


def _assign_tiles(
    codes: np.ndarray,
    indices: np.ndarray,
    seeds: np.ndarray,
    ids: np.ndarray,
    slices: pd.Series,
) -> tuple[np.ndarray, ...]:
    """Route replicas by signature. Skewed ones get a tile per slice pair, so no pair is missed."""
    signatures = (
        hash_projections(codes, ids[:, None]).view(np.int64) ^ seeds[indices]
    ).ravel()
    counts = slices.reindex(signatures, fill_value=1).to_numpy()
    signature_idx = np.arange(len(counts)).repeat(counts)
    num_slices = counts.repeat(counts)
    projection_idx, rows = np.divmod(signature_idx, len(codes))
    weights = pd.util.hash_array(np.arange(1, codes.shape[1] + 1))
    own_slice = pd.util.hash_array(codes @ weights).view(np.int64)[rows] % num_slices
    other_slice = np.arange(len(signature_idx)) - (np.cumsum(counts) - counts).repeat(
        counts
    )
    tiles = (
        1
        + np.minimum(own_slice, other_slice) * num_slices
        + np.maximum(own_slice, other_slice)
    )
    shuffle_keys = signatures[signature_idx] ^ pd.util.hash_array(tiles).view(np.int64)
    return shuffle_keys, indices[rows], ids[projection_idx], tiles.astype(np.uint32)


def _run_length_encode(sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """Run-length encode text sizes, returning the run lengths and their values."""
    starts = np.flatnonzero(np.diff(sizes, prepend=-1))
    return np.diff(starts, append=len(sizes)).tolist(), sizes[starts].tolist()


def _transpose_bytes(data: bytes, heights: list[int], widths: list[int]) -> bytes:
    """Transpose consecutive byte matrices so common suffixes become runs of identical bytes."""
    blocks, offset = [], 0
    for shape in zip(heights, widths, strict=True):
        blocks.append(np.ndarray(shape, np.uint8, data, offset).T.copy())
        offset += blocks[-1].size
    return b"".join(blocks)


def _deflate(data: bytes) -> bytes:
    """Compress with only RLE and Huffman coding, which work about equally well at any pack size."""
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return compressor.compress(data) + compressor.flush()


def close_terms(packs: pa.Table, pct: int) -> pa.Table:
    """Return a bucket's text pairs that share a signature and pass the similarity prefilters."""
    texts, tags = _unpack(packs)
    keys, text_idx = _find_shared_keys(texts, tags)
    is_used = np.bincount(text_idx, minlength=len(texts)) > 0
    texts = texts.filter(is_used)
    seeds = tags["seed"][is_used]
    text_idx = (np.cumsum(is_used) - 1)[text_idx]
    bitmaps, lengths, prefixes = _compute_filter_features(texts)
    candidates = [np.empty((2, 0), np.int64)]
    for pairs in _find_candidate_pairs(keys, bitmaps[text_idx], lengths[text_idx], pct):
        a, b = pairs = text_idx[pairs]
        suffix_lengths = (np.maximum(lengths[a], lengths[b]) - _PREFIX_LENGTH).clip(0)
        max_matched = (
            _common_subsequence_lengths(prefixes[a], prefixes[b]) + suffix_lengths
        )
        candidates.append(
            pairs[:, 200 * max_matched >= pct * (lengths[a] + lengths[b])]
        )
    a, b = np.hstack(candidates)
    sides = texts.take(a), texts.take(b)
    ordered = {
        "a_text": pc.min_element_wise(*sides),
        "b_text": pc.max_element_wise(*sides),
    }
    return pa.table({"seed": seeds[a], **ordered}).filter(pc.not_equal(*sides))


def _unpack(packs: pa.Table) -> tuple[pa.Array, np.ndarray]:
    tags, payloads = [], []
    for pack in packs.to_pylist():
        tag_bytes = zlib.decompress(pack["tags"])
        tags.append(
            _transpose_bytes(
                tag_bytes,
                [_TAG_DTYPE.itemsize],
                [len(tag_bytes) // _TAG_DTYPE.itemsize],
            )
        )
        counts, sizes = _run_length_encode(np.frombuffer(tags[-1], _TAG_DTYPE)["size"])
        payloads.append(
            _transpose_bytes(zlib.decompress(pack["letters"]), sizes, counts)
        )
    tags = np.frombuffer(b"".join(tags), _TAG_DTYPE)
    offsets = np.append(0, np.cumsum(tags["size"], dtype=np.int64))
    buffers = pa.py_buffer(offsets), pa.py_buffer(b"".join(payloads))
    return pa.LargeStringArray.from_buffers(len(tags), *buffers).cast(pa.string()), tags


def _find_shared_keys(
    texts: pa.Array, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted projection hashes shared by multiple replicas, with their text indices."""
    ids = np.stack([tags["number"], get_sibling_projections(tags["number"])])
    hashes = np.empty(ids.shape, np.uint64)
    for indices, codes in code_points(texts):
        hashes[:, indices] = hash_projections(codes, ids.take(indices, axis=1))
    hashes ^= pd.util.hash_array(tags["seed"] ^ tags["tile"])
    paired = np.flatnonzero((tags["tile"] == 0) & (ids[0] != ids[1]))
    text_idx = np.append(np.arange(len(texts)), paired).astype(np.uint64)
    entries = np.sort(
        pd.util.hash_array(np.append(hashes[0], hashes[1, paired])) << 32 | text_idx
    )
    keys = (entries >> 32).astype(np.uint32)
    text_idx = entries.astype(np.uint32)
    is_duplicate = keys[1:] == keys[:-1]
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    return keys[is_shared], text_idx[is_shared]


def _compute_filter_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Compute the character bitmap, length and prefix of each text."""
    bitmaps = np.empty(len(texts), np.uint64)
    prefixes = np.zeros((len(texts), _PREFIX_LENGTH), np.uint8)
    for indices, codes in code_points(texts):
        bitmaps[indices] = build_char_bitmaps(codes)
        # Byte collisions can only overestimate similarity. Zero is reserved for padding.
        prefixes[indices, : codes.shape[1]] = (
            codes[:, :_PREFIX_LENGTH].astype(np.uint8).clip(1)
        )
    return bitmaps, pc.utf8_length(texts).to_numpy().astype(np.int64), prefixes


def _find_candidate_pairs(
    keys: np.ndarray, bitmaps: np.ndarray, lengths: np.ndarray, pct: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs that share a key and pass the length and bitmap filters.

    ``keys`` must be sorted. Groups are ordered largest first, so those with members ``gap``
    positions apart form a leading slice.
    """
    group_sizes = np.unique(keys, return_counts=True)[1]
    ranks = -group_sizes.repeat(group_sizes)
    order = np.argsort(ranks, kind="stable")
    ranks = ranks[order]
    keys = keys[order]
    bitmaps = bitmaps[order]
    lengths = lengths[order]
    max_dist = (2 * lengths * (100 - pct) // pct).clip(max=64).astype(np.uint8)
    ends = np.searchsorted(ranks, -np.arange(1, group_sizes.max(initial=0)))
    buffered, count = [], 0
    for gap, end in enumerate(ends, start=1):
        hamming = np.bitwise_count(bitmaps[: end - gap] ^ bitmaps[gap:end])
        idx = np.flatnonzero(
            (hamming <= max_dist[gap:end]) & (keys[: end - gap] == keys[gap:end])
        )
        a, b = lengths[idx], lengths[idx + gap]
        idx = idx[100 * np.maximum(abs(a - b), hamming[idx]) <= (100 - pct) * (a + b)]
        buffered.append(np.stack([order[idx], order[idx + gap]]))
        count += len(idx)
        if count >= _PAIR_BATCH_SIZE or gap == len(ends):
            yield from np.array_split(
                np.hstack(buffered), 1 + count // _PAIR_BATCH_SIZE, axis=1
            )
            buffered, count = [], 0


def _common_subsequence_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the bit-parallel LCS length per prefix pair, an upper bound on matched characters."""
    unmatched = np.full(len(left), (1 << _PREFIX_LENGTH) - 1, np.uint32)
    for chars in right.T:
        char_masks = np.packbits(left == chars[:, None], bitorder="little").view("<u4")
        matches = unmatched & char_masks * (chars > 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return _PREFIX_LENGTH - np.bitwise_count(unmatched).astype(np.int64)
