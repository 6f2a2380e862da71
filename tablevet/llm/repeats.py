"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A window is ``min_bytes`` consecutive bytes of one text. The search has three steps:

1. Filter out windows whose anchor occurs only once. Equal windows have equal anchors, so no
   duplicate is missed. The remaining windows form candidate segments.
2. Partition the segments into shards, co-locating similar ones. Build a suffix array and a longest
   common prefix (LCP) array per shard to find the duplicate windows within it.
3. For anchors that occur in several shards, emit each shard's distinct windows for the anchor as a
   sorted run, and merge the runs by binary search.

Hashes only select which bytes to compare; equality is always checked on the bytes themselves.

Passage length can also be measured in words. The search then runs a second time, with every word
replaced by its 64-bit hash, so that each symbol is a word hash instead of a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from tablevet.llm.arrays import (
    Bytes,
    to_binary_array,
    distinct,
    numbers,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
    text_slices,
)
from tablevet.llm.frames import (
    TEXT_EXPR,
    Transform,
    nest_row,
    compute_num_buckets,
    group_by_bucket,
    save,
    sliced_udf,
    unnest_row,
)
from tablevet.llm.suffix_arrays import (
    compute_lcp_array,
    merge_runs,
    sort_suffixes,
    compute_window_anchors,
)
from tablevet.support.frames import (
    with_columns,
    with_columns_no_inline,
    spread,
    aggregate_by,
    union_all,
)

# Texts are keyed by id plus a content hash, which distinguishes texts with null or duplicate ids.
_JOIN_KEYS = {
    "doc": "coalesce(bigint(doc_id), 0L)",
    "version": f"xxhash64({TEXT_EXPR})",
}
# Maps a piece's offset in the shard to its start position in the source text.
_PIECE_DTYPE = np.dtype(
    [("offset", "i8"), ("doc", "i8"), ("version", "i8"), ("start", "i8")]
)
# Each row is either a repeated span of a text or a sorted run that has yet to be merged.
_MATCHES_SCHEMA = """doc bigint, version bigint, start bigint, end bigint,
    anchor bigint, bytes bigint, text binary, positions binary, pieces binary"""
_REMOVAL_SCHEMA = "spans array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"
# A skewed anchor's windows are repartitioned with the number of anchor choices divided by this.
_REFINEMENT = 12
# Size of a word hash.
_WORD_BYTES = 8
# Counts the words covered by a text's word spans, without double-counting overlaps.
_COVERED_WORDS_EXPR = """aggregate(
    sort_array(filter(spans, span -> span[2] = 1)),
    struct(0L AS words, 0L AS reach),
    (seen, span) -> struct(
        seen.words + greatest(span[1] - greatest(span[0], seen.reach), 0L) AS words,
        greatest(span[1], seen.reach) AS reach),
    seen -> seen.words)"""


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat lengths and task sizes. Task sizes do not affect the results."""

    min_bytes: int = 400
    shard_bytes: int = 1 << 19
    merge_bytes: int = 4 << 20
    # This many consecutive matching words also count as a repeat, regardless of size or spacing.
    min_words: int | None = None
    # If false, word repeats are only counted, and ``min_bytes`` alone determines what is removed.
    cuts_words: bool = True
    symbol_bytes: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= self.merge_bytes // 8:
            raise ValueError(
                "min_bytes must lie between 1 and an eighth of merge_bytes"
            )
        max_words = self.merge_bytes // 8 // _WORD_BYTES
        if self.min_words is not None and not 1 <= self.min_words <= max_words:
            raise ValueError(f"min_words must lie between 1 and {max_words}")

    @property
    def length(self) -> int:
        """Window length in symbols."""
        return self.min_bytes // self.symbol_bytes

    def choices(self, refinements: int = 0) -> int:
        """Return the number of candidate substrings from which a window's anchor is selected."""
        return max(1, self.length // 2 // _REFINEMENT**refinements)


class _WordSearchConfig(RepeatSearchConfig):
    """Configuration for a search over word hashes, where positions are word offsets."""

    symbol_bytes = _WORD_BYTES


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove all bytes covered by a window that also occurs at another position in the corpus.

    Every occurrence is removed, including overlapping ones within a text. Adds ``removed_spans``
    (maximal removed ranges, as end-exclusive byte offsets), ``kept_bytes`` (the exact remaining
    bytes) and ``kept_text`` (the remaining text, without characters split by a span boundary).
    Setting ``min_words`` also adds ``repeated_words``, the number of words in repeated sequences of
    at least that length.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Rows with the
    same text count as duplicates regardless of their ids.
    """
    key_exprs = (f"{sql} AS {name}" for name, sql in _JOIN_KEYS.items())
    texts = docs.selectExpr(*key_exprs, f"binary({TEXT_EXPR}) AS text")
    spans = with_columns(_find_repeated_spans(texts, search), in_words="0L")
    if search.min_words is not None:
        spans = spans.union(
            with_columns(_find_repeated_word_spans(texts, search), in_words="1L")
        )
    spans = aggregate_by(
        spans, list(_JOIN_KEYS), spans="collect_set(array(start, end, in_words))"
    )
    count_exprs = {}
    if search.min_words is not None:
        spans = with_columns(spans, words=_COVERED_WORDS_EXPR)
        count_exprs = {"repeated_words": "coalesce(words, 0L)"}
    if not search.cuts_words:
        spans = with_columns(spans, spans="filter(spans, span -> span[2] = 0)")
        spans = with_columns(spans, spans="IF(size(spans) > 0, spans, NULL)")
    joined = nest_row(docs, **_JOIN_KEYS).join(
        save(spans, "repeated-spans"), list(_JOIN_KEYS), "left"
    )
    joined = with_columns(with_columns(joined, text="row.text"), text=TEXT_EXPR)
    removal = arrow_udf(_remove_spans, _REMOVAL_SCHEMA)(
        expr("IF(spans IS NULL, NULL, binary(text))"), "spans"
    )
    return unnest_row(
        with_columns_no_inline(joined, cut=removal),
        removed_spans="coalesce(cut.spans, array())",
        kept_bytes="coalesce(cut.kept_bytes, binary(text))",
        kept_text="coalesce(cut.kept_text, text)",
        **count_exprs,
    )


def deduplicate_passages(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Replace each non-null text with its ``kept_text``, preserving all rows and columns."""
    deduplicated = remove_repeats(nest_row(docs, doc_id="doc_id", text="text"), search)
    return unnest_row(deduplicated, text="IF(size(removed_spans) > 0, kept_text, text)")


def _find_repeated_word_spans(
    texts: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return spans, as word offsets, covering all repeated sequences of ``min_words`` words."""
    word_search = _WordSearchConfig(
        search.min_words * _WORD_BYTES, search.shard_bytes, search.merge_bytes
    )
    return _find_repeated_spans(texts, word_search, _hash_words)


def _hash_words(texts: pa.Array) -> pa.Array:
    content = Bytes.of(texts)
    words = content.words()
    vocabulary, word_ids = distinct(content.cut(words.starts, words.ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers(vocabulary)), np.uint64)
    return to_binary_array(hashes[word_ids], words.offsets)


def _extract_symbols(
    texts: pa.Array, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and each text's offsets into them."""
    data, offsets = Bytes.of(texts)
    return data.view(f"u{search.symbol_bytes}"), offsets // search.symbol_bytes


def _find_repeated_spans(
    texts: DataFrame, search: RepeatSearchConfig, recode: Transform | None = None
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows.

    If ``recode`` is given, windows and spans refer to the recoded texts.
    """
    candidates = _find_candidate_windows(texts, search, recode)
    if recode:
        texts = with_columns(
            texts, text=sliced_udf(lambda: recode, "binary", pc.binary_length)("text")
        )
    total, max_rows = (
        candidates.where("first = start").selectExpr("sum(bytes)", "max(rows)").first()
    )
    num_shards = compute_num_buckets(candidates, total or 0, search.shard_bytes)
    segments = _assign_shards(candidates, num_shards, search)
    pieces = _extract_pieces(texts, segments.where("rows = 1"), search)
    if (max_rows or 0) > 1:
        # Identical rows have no distinct key to salt on. Keep two, which suffice to detect a repeat.
        duplicates = _extract_pieces(texts, segments.where("rows > 1"), search)
        duplicates = duplicates.groupBy(*pieces.columns).count()
        duplicates = with_columns(
            duplicates, count="explode(sequence(1, least(count, 2)))"
        ).drop("count")
        pieces = pieces.union(duplicates)
    matches = group_by_bucket(pieces, "shard", num_shards).applyInArrow(
        lambda shard: _search_shard(shard, search), _MATCHES_SCHEMA
    )
    spans = []
    for refinements in count(1):
        matches = save(matches, "repeat-findings")
        spans.append(
            matches.where("anchor IS NULL").select(*_JOIN_KEYS, "start", "end")
        )
        runs = matches.where("anchor IS NOT NULL").drop(*_JOIN_KEYS, "start", "end")
        total = runs.agg(F.sum("bytes")).first()[0]
        if not total:
            return union_all(spans)
        matches = _merge_across_shards(runs, total, search, refinements)


def _find_candidate_windows(
    texts: DataFrame, search: RepeatSearchConfig, recode: Transform | None
) -> DataFrame:
    """Return window ranges with a non-unique anchor, each with the ``start`` of its segment."""
    schema = (
        "doc bigint, version bigint, first int, last int, anchor bigint, twice boolean"
    )
    # Recoding in a separate UDF would need a second Python worker per task. Executors keep their
    # workers and rotate through them, so memory use would also double in all later stages.
    extract_anchors = partial(_extract_anchors, search, recode)
    anchors = save(spread(texts).mapInArrow(extract_anchors, schema), "anchors")
    anchor_counts = aggregate_by(anchors, ["anchor"], copies="sum(IF(twice, 2, 1))")
    repeated_anchors = save(anchor_counts.where("copies > 1"), "recurring-anchors")

    over_text = "OVER (PARTITION BY doc, version ORDER BY first)"
    split_interval = (
        max(search.shard_bytes // 8, search.min_bytes) // search.symbol_bytes
    )
    candidates = aggregate_by(
        anchors.join(repeated_anchors, "anchor"),
        [*_JOIN_KEYS, "first", "last"],
        anchor="max(anchor)",
        copies="max(copies)",
        rows="count(*)",
    )
    candidates = with_columns(
        candidates,
        goes_on=f"""first = lag(last) {over_text} + 1
            AND first DIV {split_interval} = lag(first) {over_text} DIV {split_interval}""",
    )
    candidates = with_columns(
        candidates, start=f"max(IF(goes_on, 0, first)) {over_text}"
    )
    over_segment = "OVER (PARTITION BY doc, version, start)"
    candidates = with_columns(
        candidates,
        bytes=f"(max(last) {over_segment} - start + {search.length}) * {search.symbol_bytes}",
        least=f"min(struct(anchor, copies)) {over_segment}",
    )
    return save(candidates.drop("last", "copies", "goes_on"), "suspects")


def _slice_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"], limit)
    )


def _extract_anchors(
    search: RepeatSearchConfig,
    recode: Transform | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's window ranges that share an anchor, and whether it occurs ``twice`` there."""
    if recode:
        batches = (
            batch.drop_columns("text").append_column("text", recode(batch["text"]))
            for batch in _slice_batches(batches, search.shard_bytes)
        )
    for batch in _slice_batches(batches, search.shard_bytes):
        symbols, offsets = _extract_symbols(batch["text"], search)
        anchors, is_leading = compute_window_anchors(
            symbols, search.length, search.choices()
        )
        limits = offsets[1:] - search.length + 1
        boundaries = np.concatenate(
            [np.flatnonzero(is_run_start(anchors)), offsets, limits]
        )
        boundaries = np.unique(boundaries.clip(0, len(anchors)))
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < limits[row_idx]
        row_idx = row_idx[in_bounds]
        first = boundaries[:-1][in_bounds]
        last = boundaries[1:][in_bounds] - 1
        # An anchor at the start of a window is outside the next window, so the range can only
        # continue if the anchor occurs a second time.
        leading_positions = np.flatnonzero(is_leading)
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_idx),
                "version": batch["version"].take(row_idx),
                "first": (first - offsets[row_idx]).astype(np.int32),
                "last": (last - offsets[row_idx]).astype(np.int32),
                "anchor": anchors[first],
                "twice": np.searchsorted(leading_positions, last)
                > np.searchsorted(leading_positions, first),
            }
        )


def _assign_shards(
    candidates: DataFrame, num_shards: int, search: RepeatSearchConfig
) -> DataFrame:
    """Assign each segment a ``shard`` and collect its cross-shard anchors in ``travelling``.

    Segments with the same minimum anchor are likely duplicates and are co-located, up to half the
    shard size. Larger groups are salted across shards and deduplicated within each.
    """
    num_salts = f"ceil(2 * least.copies * bytes / {search.shard_bytes})"
    salt = f"pmod(xxhash64(doc, version, start), {num_salts})"
    sharded = with_columns(
        candidates, shard=f"int(pmod(xxhash64(least.anchor, {salt}), {num_shards}))"
    )
    cross_shard_flags = aggregate_by(
        sharded, ["anchor"], travels="min(shard) < max(shard)"
    )
    return aggregate_by(
        sharded.join(
            save(cross_shard_flags.where("travels"), "travelling-anchors"),
            "anchor",
            "left",
        ),
        [*_JOIN_KEYS, "start", "bytes", "rows", "shard"],
        travelling="collect_set(anchor) FILTER (WHERE travels)",
    )


def _extract_pieces(
    texts: DataFrame, segments: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    piece_expr = f"substring(text, start * {search.symbol_bytes} + 1, bytes)"
    return texts.join(segments, list(_JOIN_KEYS)).selectExpr(
        "shard", *_JOIN_KEYS, "start", "travelling", f"{piece_expr} AS text"
    )


class _Shard(NamedTuple):
    """Concatenated text pieces and their source locations."""

    text: np.ndarray
    pieces: np.ndarray
    length: int

    def locate(self, positions: np.ndarray) -> np.ndarray:
        """Return the piece containing each position, with ``start`` advanced to that position."""
        locations = self.pieces[
            np.searchsorted(self.pieces["offset"], positions, "right") - 1
        ]
        locations["start"] += positions - locations["offset"]
        return locations

    def spans(self, positions: np.ndarray) -> pa.Table:
        """Return the source spans covered by the windows at the given ascending positions."""
        piece_ids = np.searchsorted(self.pieces["offset"], positions, "right")
        span_starts = np.flatnonzero(
            is_run_start(piece_ids, positions - np.arange(len(positions)))
        )
        locations = self.locate(positions[span_starts])
        ends = (
            locations["start"]
            + np.diff(span_starts, append=len(positions))
            + self.length
            - 1
        )
        return pa.table(
            {name: locations[name] for name in (*_JOIN_KEYS, "start")} | {"end": ends}
        )

    def runs(self, positions: np.ndarray, anchors: np.ndarray) -> pa.Table:
        """Group sorted windows into one run per anchor, each holding only the text it covers."""
        order = np.lexsort((positions, anchors))
        is_new_anchor = is_run_start(anchors[order])
        added_lengths = np.minimum(np.diff(positions[order], prepend=0), self.length)
        added_lengths[is_new_anchor] = self.length
        ends = lengths_to_offsets(added_lengths)
        run_offsets = np.append(np.flatnonzero(is_new_anchor), len(added_lengths))
        run_positions = np.empty(len(added_lengths), np.int32)
        run_positions[order] = (
            ends[1:] - self.length - np.maximum.accumulate(ends[:-1] * is_new_anchor)
        )

        first_windows = np.flatnonzero(added_lengths == self.length)
        starts = positions[order[first_windows]]
        sizes = np.diff(ends[first_windows], append=ends[-1])
        pieces = self.locate(starts)
        pieces["offset"] = run_positions[order[first_windows]]
        slices = map(slice, starts.tolist(), (starts + sizes).tolist())
        joined = b"".join(map(memoryview(self.text).__getitem__, slices))
        text = np.frombuffer(joined, self.text.dtype)
        return pa.table(
            {
                "anchor": anchors[order[is_new_anchor]],
                "bytes": np.diff(ends[run_offsets]) * text.itemsize,
                "text": to_binary_array(text, ends[run_offsets]),
                "positions": to_binary_array(
                    run_positions[np.argsort(anchors, kind="stable")], run_offsets
                ),
                "pieces": to_binary_array(
                    pieces, np.searchsorted(first_windows, run_offsets)
                ),
            }
        )


def _search_shard(rows: pa.Table, search: RepeatSearchConfig) -> pa.Table:
    """Return the spans repeated within a shard, plus sorted runs for its cross-shard anchors."""
    length = search.length
    text, offsets = _extract_symbols(rows["text"], search)
    fields = [offsets[:-1], *(numbers(rows[name]) for name in _PIECE_DTYPE.names[1:])]
    shard = _Shard(text, np.column_stack(fields).view(_PIECE_DTYPE).ravel(), length)

    suffix_array = sort_suffixes(text, length)
    prefix_ids = np.cumsum(compute_lcp_array(text, suffix_array, length) < length)
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    window_ranks = np.flatnonzero(is_window[suffix_array])
    windows = suffix_array[window_ranks]
    is_new = is_run_start(prefix_ids[window_ranks])
    repeated = np.sort(windows[~(is_new & np.append(is_new[1:], True))])

    anchors = compute_window_anchors(text, length, search.choices())[0][windows[is_new]]
    is_cross_shard = numbers(pc.is_in(anchors, pc.list_flatten(rows["travelling"])))
    runs = shard.runs(windows[is_new][is_cross_shard], anchors[is_cross_shard])
    return pa.concat_tables([shard.spans(repeated), runs], promote_options="default")


def _merge_across_shards(
    runs: DataFrame, total: int, search: RepeatSearchConfig, refinements: int
) -> DataFrame:
    """Merge the sorted runs of each anchor that has more than one.

    A skewed anchor, with more than ``merge_bytes`` of runs, is split into parts that are merged and
    deduplicated separately. Their windows are then re-emitted as runs keyed by finer anchors. The
    finest anchor hashes the whole window, so from then on every pass splits the remaining windows.
    """
    anchor_sizes = aggregate_by(
        runs,
        ["anchor"],
        runs="count(*)",
        parts=f"ceil(sum(bytes) / {search.merge_bytes})",
    )
    num_buckets = compute_num_buckets(runs, total, 2 * search.shard_bytes)
    salted_runs = with_columns(
        runs.join(
            save(anchor_sizes.where("runs > 1").drop("runs"), "merged-anchors"),
            "anchor",
        ),
        part="xxhash64(anchor, pmod(xxhash64(pieces), parts))",
    )
    salted_runs = with_columns(salted_runs, bucket=f"int(pmod(part, {num_buckets}))")
    return group_by_bucket(salted_runs, "bucket", num_buckets).applyInArrow(
        lambda bucket: _merge_bucket(bucket, search, refinements), _MATCHES_SCHEMA
    )


def _merge_bucket(
    runs: pa.Table, search: RepeatSearchConfig, refinements: int
) -> pa.Table:
    runs = runs.sort_by("part")
    text, offsets = _extract_symbols(runs["text"], search)
    pieces, piece_offsets = Bytes.of(runs["pieces"])
    pieces = pieces.view(_PIECE_DTYPE).copy()
    pieces["offset"] += np.repeat(
        offsets[:-1], np.diff(piece_offsets) // _PIECE_DTYPE.itemsize
    )
    shard = _Shard(text, pieces, search.length)

    positions, position_offsets = Bytes.of(runs["positions"])
    row_idx = lengths_to_run_ids(np.diff(position_offsets) // 4)
    is_part_start = is_run_start(numbers(runs["part"]))
    first_rows = np.flatnonzero(is_part_start)
    part_ids = (np.cumsum(is_part_start) - 1)[row_idx]
    merged, merged_part_ids, repeated = merge_runs(
        text,
        positions.view(np.int32) + offsets[row_idx],
        part_ids,
        row_idx - first_rows[part_ids],
        shard.length,
    )

    matches = [shard.spans(repeated), shard.runs(merged[:0], merged[:0])]
    if len(skewed_parts := np.flatnonzero(numbers(runs["parts"])[first_rows] > 1)):
        anchors = compute_window_anchors(
            text, shard.length, search.choices(refinements), refinements
        )[0]
        for windows in (merged[merged_part_ids == part_id] for part_id in skewed_parts):
            matches.append(shard.runs(windows, anchors[windows]))
    return pa.concat_tables(matches, promote_options="default")


def _to_byte_offsets(text: pa.Array, spans: list[list[int]]) -> list[list[int]]:
    """Return a text's spans as byte offsets, converting any given as word offsets."""
    starts, ends, in_words = np.array(spans).T
    if len(idx := np.flatnonzero(in_words)):
        words = Bytes.of(text).words()
        starts[idx], ends[idx] = words.starts[starts[idx]], words.ends[ends[idx] - 1]
    return np.column_stack([starts, ends]).tolist()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [None] * len(texts)
    for row_idx in np.flatnonzero(numbers(spans.is_valid())):
        text, boundaries = texts[row_idx].as_py(), [0]
        for start, end in sorted(
            _to_byte_offsets(pa.array([text]), spans[row_idx].as_py())
        ):
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        boundaries.append(len(text))
        kept_pieces = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_text = "".join(piece.decode(errors="ignore") for piece in kept_pieces)
        results[row_idx] = (
            list(zip(boundaries[1::2], boundaries[2::2])),
            b"".join(kept_pieces),
            kept_text,
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "spans": pa.list_(span_type),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
    return pa.array(results, pa.struct(fields))
