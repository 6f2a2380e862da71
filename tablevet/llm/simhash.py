"""Near-duplicate detection with SimHash fingerprints (Charikar) and multi-index hashing (Norouzi).

If two fingerprints are within Hamming distance k, at least one of their two halves is within
distance k // 2. The distinct fingerprints are indexed in one hash table per half. Each fingerprint
probes the cells in a small Hamming ball around each of its halves, and the candidates are verified
against the full distance. No match is missed, and only the edges needed to connect each group are
kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from tablevet.llm.arrays import (
    Bytes,
    bounded_slices,
    to_list_array,
    numbers,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
)
from tablevet.llm.frames import (
    TEXT_EXPR,
    nest_row,
    compute_num_buckets,
    group_by_bucket,
    save,
    text_udf,
    unnest_row,
)
from tablevet.operators.graph import connected_components
from tablevet.support.frames import with_columns, spread, aggregate_by, union_all

_SEGMENT_BITS = 32
_SEGMENT_MASK = (1 << _SEGMENT_BITS) - 1
_BUCKET_ROWS = 1 << 19
_PAIR_BATCH_SIZE = 1 << 19
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    # Hash table cells with more rows than this are split. Does not affect the results.
    cell_rows: int = 8192

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 7:
            raise ValueError(
                "shingle_words must be positive, and max_distance between 0 and 7"
            )


def fingerprint(text: Column, simhash: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams, after lowercasing A to Z and splitting on ASCII
    whitespace. A text with fewer than ``shingle_words`` words is a single shingle. Null texts and
    texts without words have fingerprint zero.
    """
    return text_udf(lambda: partial(_compute_fingerprints, simhash=simhash), "bigint")(
        text
    )


def group_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts without words share fingerprint zero and form one group. Duplicate rows are preserved.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _save_fingerprints(docs, simhash)
    representatives = save(
        _select_representatives(fingerprints, simhash), "group-leaders"
    )
    return fingerprints.join(representatives, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(leader.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each ``group_near_duplicates`` group."""
    fingerprints = _save_fingerprints(docs, simhash)
    grouped = fingerprints.join(
        save(_select_representatives(fingerprints, simhash), "group-leaders"),
        "fingerprint",
    )
    doc_stats = aggregate_by(
        grouped,
        ["doc_id", "version"],
        leads="any(doc_id <=> leader.doc_id AND version = leader.version)",
        rows="count(*)",
    )
    duplicates = save(doc_stats.where("NOT leads OR rows > 1"), "surplus-copies")

    rows = nest_row(docs, id="bigint(doc_id)", hash=f"xxhash64({TEXT_EXPR})")
    join_condition = expr("id <=> doc_id AND hash = version")
    result = rows.join(duplicates, join_condition, "left_anti")
    if not (representatives := duplicates.where("leads")).isEmpty():
        result = result.union(
            rows.join(representatives, join_condition, "left_semi").dropDuplicates(
                ["id", "hash"]
            )
        )
    return unnest_row(result)


def _save_fingerprints(docs: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Save each row's id, fingerprint and a content hash that distinguishes texts sharing an id."""
    texts = spread(docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"))
    fingerprints = with_columns(
        texts, version="xxhash64(text)", fingerprint=fingerprint(texts.text, simhash)
    )
    return save(fingerprints.drop("text"), "fingerprints")


def _select_representatives(
    fingerprints: DataFrame, simhash: SimHashConfig
) -> DataFrame:
    """Map each fingerprint to its group's representative (``leader``), omitting single-row groups."""
    distinct_fingerprints = aggregate_by(
        fingerprints,
        ["fingerprint"],
        leader="min(struct(doc_id IS NULL AS unnamed, doc_id, version))",
        rows="count(*)",
    )
    distinct_fingerprints = save(distinct_fingerprints, "distinct-fingerprints")
    components = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), simhash)
    )
    members = distinct_fingerprints.join(components, expr("fingerprint = node"), "left")
    members = save(members.where("component IS NOT NULL OR rows > 1"), "group-members")
    members = with_columns(members, component="coalesce(component, fingerprint)")
    representatives = save(
        aggregate_by(members, ["component"], leader="min(leader)"), "component-leaders"
    )
    return (
        members.drop("leader")
        .join(representatives, "component")
        .select("fingerprint", "leader")
    )


def find_spanning_edges(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each near-duplicate group of the distinct fingerprints."""
    index = fingerprints.selectExpr(
        "fingerprint",
        f"""posexplode(array(fingerprint & {_SEGMENT_MASK},
            shiftrightunsigned(fingerprint, {_SEGMENT_BITS}))) AS (segment, value)""",
    )
    cell_expr = f"shiftleft(bigint(segment), {_SEGMENT_BITS}) | value"
    index = index.selectExpr("fingerprint", f"{cell_expr} AS cell")
    rows = with_columns(index, is_entry="true")
    if flip_masks := _hamming_ball(simhash.max_distance // 2):
        # Probe only from the higher cell to the lower, so each pair of cells is compared once.
        probes = (
            index.select(
                "*", explode(lit(flip_masks).cast("array<bigint>")).alias("flips")
            )
            .where("cell ^ flips < cell")
            .selectExpr("fingerprint", "cell ^ flips AS cell", "false AS is_entry")
        )
        rows = rows.unionByName(
            probes.join(index.select("cell").distinct(), "cell", "left_semi")
        )

    other_segment_mask = (
        f"IF(cell > {_SEGMENT_MASK}, {_SEGMENT_MASK}, ~{_SEGMENT_MASK})"
    )
    cells = _split_skewed_cells(with_columns(rows, free=other_segment_mask), simhash)
    num_buckets = compute_num_buckets(cells, cells.count(), _BUCKET_ROWS)
    cells = with_columns(cells, bucket=f"int(pmod(xxhash64(cell), {num_buckets}))")
    return group_by_bucket(cells, "bucket", num_buckets).applyInArrow(
        lambda bucket: _link_cell_matches(bucket, simhash.max_distance),
        "a bigint, b bigint",
    )


def _hamming_ball(radius: int) -> list[int]:
    """Return all XOR masks that flip between one and ``radius`` bits of a segment."""
    bits = [1 << position for position in range(_SEGMENT_BITS)]
    return [
        sum(flips)
        for count in range(1, radius + 1)
        for flips in combinations(bits, count)
    ]


def _split_skewed_cells(rows: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Split skewed cells until they fit in ``cell_rows`` or too few bits remain to cause skew.

    A cell's unindexed (``free``) bits are partitioned into more than ``max_distance`` parts, so
    every near-duplicate pair matches exactly on at least one part and still shares a cell.
    """
    num_parts = max(2, simhash.max_distance + 1)
    free_bits_expr = "filter(sequence(0, 63), place -> getbit(free, place) = 1)"
    masks_expr = f"""transform(sequence(0, {num_parts - 1}), part -> aggregate(
        filter({free_bits_expr}, (place, at) -> at % {num_parts} = part),
        0L, (mask, place) -> mask | shiftleft(1L, place)))"""
    completed = []
    while True:
        rows = save(rows, "index-cells")
        cell_sizes = aggregate_by(
            rows.where("bit_count(free) > 8"), ["cell"], rows="count(*)"
        )
        skewed_cells = cell_sizes.where(f"rows > {simhash.cell_rows}")
        if skewed_cells.isEmpty():
            return union_all([*completed, rows]).drop("free")
        skewed_cells = save(skewed_cells, "crowded-cells")
        completed.append(rows.join(skewed_cells, "cell", "left_anti"))
        rows = with_columns(
            rows.join(skewed_cells, "cell", "left_semi"), mask=f"explode({masks_expr})"
        )
        rows = with_columns(
            rows, cell="xxhash64(cell, mask, fingerprint & mask)", free="free ^ mask"
        )
        rows = rows.drop("mask")


def _link_cell_matches(rows: pa.Table, max_distance: int) -> pa.Table:
    """Compare rows with their cell's entries and link each fingerprint to its component's minimum."""
    rows = rows.sort_by([("cell", "ascending"), ("is_entry", "descending")])
    fingerprints = numbers(rows["fingerprint"])
    is_entry = numbers(rows["is_entry"])
    distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    indices = np.arange(len(fingerprints))
    cell_start = np.maximum.accumulate(indices * is_run_start(numbers(rows["cell"])))
    entries_before = lengths_to_offsets(is_entry)
    candidate_counts = entries_before[:-1] - entries_before[cell_start]

    roots = np.arange(len(distinct_fingerprints))
    bits = fingerprints.view(np.uint64)
    for batch in bounded_slices(candidate_counts, _PAIR_BATCH_SIZE):
        probe_idx = np.repeat(indices[batch], candidate_counts[batch])
        entry_idx = concat_ranges(cell_start[batch], candidate_counts[batch])
        is_match = np.bitwise_count(bits[probe_idx] ^ bits[entry_idx]) <= max_distance
        roots = _union_components(
            roots, node_ids[probe_idx[is_match]], node_ids[entry_idx[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(distinct_fingerprints)))
    return pa.table(
        {
            "a": distinct_fingerprints[non_roots],
            "b": distinct_fingerprints[roots[non_roots]],
        }
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return every node's root, its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _compute_fingerprints(texts: pa.Array, simhash: SimHashConfig) -> pa.Array:
    lowercased = Bytes.of(pc.ascii_lower(texts))
    words = lowercased.words()
    tokens = to_list_array(
        lowercased.cut(words.starts, words.ends), [0, len(words.starts)]
    )
    joined = pc.binary_join(tokens, b" ")[0].as_py()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - simhash.shingle_words + 1, word_counts > 0
    )
    text_idx = lengths_to_run_ids(shingle_counts)
    start_word = concat_ranges(words.offsets[:-1], shingle_counts)
    end_word = np.minimum(
        start_word + simhash.shingle_words, words.offsets[1:][text_idx]
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(start_word), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        slices = map(
            slice,
            byte_offsets[start_word[batch]].tolist(),
            (byte_offsets[end_word[batch]] - 1).tolist(),
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            map(joined.__getitem__, slices),
            repeat(simhash.seed),
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).astype(
            np.uint16
        )
        text_starts = np.flatnonzero(is_run_start(text_idx[batch]))
        # Sum four 16-bit counters per uint64; the batch is too small for a counter to overflow.
        sums = np.add.reduceat(bits.view(np.uint64).reshape(-1, 16), text_starts)
        bit_counts[text_idx[batch][text_starts]] += sums.view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
    )
