"""Suffix array operations on a text shard: sorting, LCP arrays, merging and anchor hashing.

A window is the ``length`` bytes starting at a given position in the text. A text may also contain
unsigned 64-bit symbols instead of bytes, in which case positions and lengths count symbols.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablevet.llm.arrays import is_run_start, mix_hash

# Number of positions per batch, chosen so that temporary arrays fit in the CPU cache.
_STRIDE = 1 << 14
_LANE_STEPS = 128


def _uint64_windows(text: np.ndarray, byte_order: str) -> np.ndarray:
    """Pack the eight bytes at each position, including the end, into a zero-padded uint64."""
    if text.itemsize == 8:
        return np.append(text, np.uint64(0))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def _sort_by_prefix(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by a short prefix and return their positions, sort keys and prefix length."""
    if text.itemsize == 8:
        order = np.argsort(text)
        return order, text[order], 1
    size = len(text)
    position_bits = size.bit_length()
    prefix_len = min(7, (64 - position_bits) // 8)
    # Store the suffix length in the low bits so that the shorter suffix sorts first on ties.
    keys = _uint64_windows(text, ">")[:-1] >> (64 - 8 * prefix_len) << position_bits
    keys |= np.arange(size, 0, -1, dtype=np.uint64)
    keys.sort()
    return (
        size - (keys & ((1 << position_bits) - 1)).view(np.int64),
        keys >> position_bits,
        prefix_len,
    )


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``text``, sorted by at least the first ``depth`` bytes.

    Uses Larsson-Sadakane prefix doubling. A suffix's rank is the first slot of its group. Each pass
    sorts only the groups that are still tied, keyed by the rank of the suffix just past the sorted
    prefix, which doubles the prefix length. If the key also has room for the rank at twice that
    offset, each pass triples the prefix length instead.
    """
    size = len(text)
    order, keys, prefix_len = _sort_by_prefix(text)
    rank_bits = size.bit_length()
    growth_factor = 3 if 3 * rank_bits < 64 else 2
    rank = np.zeros(size + growth_factor * depth, np.int32)
    slots, suffixes = np.arange(size), order
    while prefix_len < depth and len(slots):
        is_group_start = is_run_start(keys)
        group = np.maximum.accumulate((slots + 1) * is_group_start)
        rank[suffixes] = group
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group[tied]
        for offset in range(prefix_len, growth_factor * prefix_len, prefix_len):
            keys <<= rank_bits
            keys |= rank[offset:][suffixes]
        sort_idx = np.argsort(keys, kind="stable")
        keys = keys[sort_idx]
        suffixes = suffixes[sort_idx]
        order[slots] = suffixes
        prefix_len *= growth_factor
    return order


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one position to the
    next. The text is split into lanes that advance in lockstep for vectorization. Lengths are
    capped at ``max_lcp`` bytes, and ``suffix_array`` must be sorted to that depth.
    """
    size = len(text)
    num_lanes = -(-size // _LANE_STEPS)
    predecessors = np.full(num_lanes * _LANE_STEPS, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    predecessors = predecessors.reshape(num_lanes, _LANE_STEPS).T.copy()
    packed = _uint64_windows(text, "<")
    windows = sliding_window_view(
        np.concatenate([text, np.zeros(max_lcp, np.uint8)]), max_lcp
    )

    lcp_by_step = np.empty((_LANE_STEPS, num_lanes), np.int32)
    lcp = np.zeros(num_lanes, np.int64)
    for step, prev_pos in enumerate(predecessors):
        pos = np.minimum(np.arange(step, num_lanes * _LANE_STEPS, _LANE_STEPS), size)
        upper_bound = np.minimum(max_lcp, size - np.maximum(pos, prev_pos))
        # Beyond the sorted depth, the previous LCP is only valid along the same pair of suffixes.
        can_reuse = (lcp < max_lcp) | (prev_pos == predecessors[step - 1] + 1)
        lcp = np.clip((lcp - 1) * can_reuse, 0, upper_bound)
        diff_bits = packed[pos + lcp] ^ packed[prev_pos + lcp]
        lcp += np.bitwise_count((diff_bits & -diff_bits) - np.uint64(1)) // (
            8 * text.itemsize
        )
        unresolved = np.flatnonzero((diff_bits == 0) & (lcp < upper_bound))
        lcp[unresolved] = _common_prefix_lengths(
            windows, pos[unresolved], prev_pos[unresolved]
        )
        lcp_by_step[step] = lcp = np.minimum(lcp, upper_bound)
    return lcp_by_step.T.ravel()[suffix_array]


def _common_prefix_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of windows."""
    lengths = np.empty(len(left), np.int64)
    for start in range(0, len(left), _STRIDE // 16):
        batch = slice(start, start + _STRIDE // 16)
        mismatch = windows[left[batch]] != windows[right[batch]]
        first = mismatch.argmax(axis=1)
        lengths[batch] = np.where(
            mismatch[np.arange(len(first)), first], first, windows.shape[1]
        )
    return lengths


def merge_runs(
    text: np.ndarray,
    positions: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each group's sorted runs of distinct windows into a single deduplicated run.

    Inputs must be sorted by ``group_ids`` and then ``run_ids``, which start at 0 in each group.
    Each pass merges every odd run into the preceding run by binary search, halving the run count.
    Returns the merged positions, their group IDs, and the positions of all duplicate windows.
    """
    prefixes = _uint64_windows(text, ">") >> 8 * max(0, 8 - length * text.itemsize)
    windows = sliding_window_view(text, length)
    is_duplicate = np.zeros(len(text), bool)
    merged_positions, merged_groups = [], []
    while len(positions):
        needs_merge = np.zeros(group_ids[-1] + 1, bool)
        needs_merge[group_ids[run_ids > 0]] = True
        active = needs_merge[group_ids]
        merged_positions.append(positions[~active])
        merged_groups.append(group_ids[~active])
        positions = positions[active]
        group_ids = group_ids[active]
        run_ids = run_ids[active]

        slots = np.arange(len(positions))
        queries = np.flatnonzero(run_ids & 1)
        low = np.maximum.accumulate(slots * is_run_start(group_ids, run_ids >> 1))[
            queries
        ]
        high = np.maximum.accumulate(slots * is_run_start(group_ids, run_ids))[queries]
        insert_idx, found = _find_insertion_points(
            prefixes[positions], windows, positions, queries, low, high
        )
        is_duplicate[positions[queries[found]]] = is_duplicate[
            positions[insert_idx[found]]
        ] = True

        sort_keys = 2 * slots + 1
        sort_keys[queries] = np.where(found, -1, 2 * insert_idx)
        order = np.argsort(sort_keys, kind="stable")[np.count_nonzero(found) :]
        positions = positions[order]
        group_ids = group_ids[order]
        run_ids = run_ids[order] >> 1
    return (
        np.concatenate(merged_positions),
        np.concatenate(merged_groups),
        np.flatnonzero(is_duplicate),
    )


def _find_insertion_points(
    prefixes: np.ndarray,
    windows: np.ndarray,
    positions: np.ndarray,
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query slot's insertion point within ``[low, high)`` and an exact-match flag."""
    insert_idx = np.empty(len(queries), np.int64)
    found = np.zeros(len(queries), bool)
    pending = np.arange(len(queries))
    last_byte = windows.shape[1] - 1
    while len(pending):
        mid = (low + high) >> 1
        query_keys = prefixes[queries]
        mid_keys = prefixes[mid]
        tied = np.flatnonzero(query_keys == mid_keys)
        left = positions[queries[tied]]
        right = positions[mid[tied]]
        mismatch_idx = np.minimum(
            _common_prefix_lengths(windows, left, right), last_byte
        )
        query_keys[tied], mid_keys[tied] = (
            windows[left, mismatch_idx],
            windows[right, mismatch_idx],
        )

        found[pending[query_keys == mid_keys]] = True
        low = np.where(query_keys < mid_keys, low, mid + (query_keys > mid_keys))
        high = np.where(query_keys > mid_keys, high, mid)
        insert_idx[pending] = low
        active = np.flatnonzero(low < high)
        pending = pending[active]
        queries = queries[active]
        low = low[active]
        high = high[active]
    return insert_idx, found


def compute_window_anchors(
    text: np.ndarray, length: int, num_ngrams: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor (minimum n-gram hash) and whether its first n-gram has that hash.

    Identical windows have the same anchor, and adjacent windows usually do too: the anchor changes
    about twice every ``num_ngrams`` positions (winnowing, by Schleimer, Wilkerson and Aiken).
    """
    ngram_len = length - num_ngrams + 1
    anchors = np.empty(max(0, len(text) - length + 1), np.int64)
    starts_with_anchor = np.empty(len(anchors), bool)
    stride = max(_STRIDE, 4 * length)
    for start in range(0, len(anchors), stride):
        span = min(8 // text.itemsize, ngram_len)
        hashes = _uint64_windows(text[start : start + stride + length - 1], ">")[:-span]
        hashes = (hashes >> (64 - 8 * text.itemsize * span)) + np.uint64(seed)
        while span < ngram_len:
            step = min(span, ngram_len - span)
            hashes = mix_hash(hashes[:-step]) + hashes[step:]
            span = span + step
        min_hashes = hashes = mix_hash(hashes).view(np.int64)
        span = 1
        while span < num_ngrams:
            step = min(span, num_ngrams - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        anchors[start : start + stride] = min_hashes
        starts_with_anchor[start : start + stride] = (
            min_hashes == hashes[: len(min_hashes)]
        )
    return anchors, starts_with_anchor
