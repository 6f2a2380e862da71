"""Packs tokenised documents into training windows by Karmarkar and Karp's multiway differencing.

A document longer than a window fills whole windows, and the remainder is packed like a short
document. Each task packs the documents it reads, a few thousand at a time, so a large corpus is
tokenised once and never shuffled.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevet.llm.arrays import text_slices
from tablevet.llm.chunks import build_encoder
from tablevet.llm.frames import SLICE_SIZE, TEXT_EXPR
from tablevet.support.frames import estimate_size_bytes, select_columns

_ID_BYTES = 4
# Minimum input size per task, since each task leaves about half a window empty.
_TASK_BYTES = 3 << 19
_SEQUENCES_SCHEMA = """length int, padding int, token_ids binary, pieces array<struct<
    doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Window size, end-of-document and padding token ids, and packing group size."""

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    group_documents: int = 2048
    # Differencing balances windows only as finely as its smallest items allow. Each trial packing
    # splits the overflow off into small items. With 0 trials, short documents are never split, and
    # padding is typically 2-3% instead of under 1%.
    trial_packings: int = 2


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> _Piece:
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return self._replace(
            start=self.start + start, length=len(ids) // _ID_BYTES, ids=ids
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into one row per window, using a local ``tokenizers`` JSON file.

    ``token_ids`` holds ``length`` ids and ``padding`` pad ids, as little-endian 32-bit integers. A
    window is padded to capacity unless its length is a power of two. ``pieces`` records each
    piece's ``offset`` in the window and its ``start`` within its document's ``doc_tokens``.
    ``sequence_id`` is unique, but not consecutive.

    A null or empty text has only the end id. All rows are packed, including duplicates, and other
    columns are ignored. Ties are broken by id and text, so a retried task produces the same windows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (num_tasks := estimate_size_bytes(docs) // _TASK_BYTES) < 4 * num_cores:
        texts = texts.repartition(max(1, min(num_tasks, num_cores)))
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCES_SCHEMA))
    pack = partial(_pack_partition, tokenizer, packing, schema)
    windows = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack, _SEQUENCES_SCHEMA
    )
    return windows.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_window_pieces(windows: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the window's ``token_ids`` and their CRC-32."""
    ids_expr = f"substring(token_ids, {_ID_BYTES} * offset + 1, {_ID_BYTES} * length)"
    return select_columns(
        windows.selectExpr("sequence_id", "token_ids", "inline(pieces)"),
        "doc_id start length ids_crc32 doc_tokens sequence_id offset token_ids",
        ids_crc32=f"crc32({ids_expr})",
        token_ids=ids_expr,
    )


def balance_partitions(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Balance items across at most ``num_bins`` bins, returned as (load, items) by ascending load.

    Each item starts in its own partition, whose other bins are empty. The two partitions with the
    largest difference between their heaviest and lightest bin are merged, pairing heaviest with
    lightest, until one remains. Empty bins are not stored.
    """
    partitions = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, larger = sorted((first, second), key=len)
        # The heaviest bins on each side pair with empty ones, so only the lightest need merging.
        num_merged = max(0, len(smaller) + len(larger) - num_bins)
        for i, (load, items) in enumerate(reversed(larger[:num_merged])):
            smaller[i] = smaller[i][0] + load, smaller[i][1] + items
        del larger[:num_merged]
        for entry in smaller:
            insort(larger, entry)
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(partitions, (min_load - larger[-1][0], partition_id, larger))
    return partitions[0][2] if partitions else []


def bin_pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Balance items across the fewest bins their total allows, adding bins until none overflows."""
    if max(sizes, default=0) > capacity:
        raise ValueError("An item is larger than a window.")
    num_bins = -(-sum(sizes) // capacity)
    while (bins := balance_partitions(sizes, num_bins)) and bins[-1][0] > capacity:
        num_bins += 1 + sum(max(0, load - capacity) for load, _ in bins) // capacity
    return [sorted(items) for _, items in bins]


def _encode(tokenizer: Broadcast, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts, storing the encoder in the worker's broadcast to reuse its cache across tasks."""
    if "encode" not in (worker_state := tokenizer.value):
        worker_state["encode"] = build_encoder(worker_state["definition"])
    return worker_state["encode"](texts)


def _tokenize_pieces(
    tokenizer: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    for rows in (
        b[row_slice]
        for b in batches
        for row_slice in text_slices(b["text"], SLICE_SIZE)
    ):
        ids, offsets = _encode(tokenizer, rows["text"])
        ids = np.insert(ids, offsets[1:], packing.end_id).astype("<u4")
        documents = np.split(ids, (offsets + np.arange(len(offsets)))[1:-1])
        for doc_id, document in zip(rows["doc_id"].to_pylist(), documents):
            full_piece = _Piece(
                doc_id, 0, len(document), len(document), document.tobytes()
            )
            for start in range(0, full_piece.length, packing.capacity):
                yield full_piece.part(start, start + packing.capacity)


def _split_overflow(pieces: list[_Piece], capacity: int) -> Iterator[_Piece]:
    """Balance across the fewest windows, then split each window's overflow off its longest piece."""
    sizes = [piece.length for piece in pieces]
    for load, items in balance_partitions(sizes, -(-sum(sizes) // capacity)):
        *others, longest = (
            pieces[item] for item in sorted(items, key=sizes.__getitem__)
        )
        split_at = longest.length - (load - capacity)
        yield from others
        if 0 < split_at < longest.length:
            yield from (
                longest.part(0, split_at),
                longest.part(split_at, longest.length),
            )
        else:
            yield longest


def _build_windows(
    pieces: Iterator[_Piece], packing: PackingConfig
) -> Iterator[list[_Piece]]:
    def pack_group(group: list[_Piece]) -> Iterator[list[_Piece]]:
        for _ in range(packing.trial_packings):
            group = list(_split_overflow(group, packing.capacity))
        for items in bin_pack([piece.length for piece in group], packing.capacity):
            yield [group[item] for item in items]

    buffer: list[_Piece] = []
    for piece in pieces:
        if piece.length == packing.capacity:
            yield [piece]
            continue
        buffer.append(piece)
        # Keep a full group buffered so that the final group is never too small to pack well.
        if len(buffer) == 2 * packing.group_documents:
            yield from pack_group(buffer[: packing.group_documents])
            del buffer[: packing.group_documents]
    yield from pack_group(buffer)


def _pack_partition(
    tokenizer: Broadcast,
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_sequence(pieces: list[_Piece]) -> dict:
        *offsets, length = accumulate((piece.length for piece in pieces), initial=0)
        padding = 0 if length.bit_count() == 1 else packing.capacity - length
        pad_bytes = packing.pad_id.to_bytes(_ID_BYTES, "little") * padding
        return {
            "length": length,
            "padding": padding,
            "token_ids": b"".join(piece.ids for piece in pieces) + pad_bytes,
            "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        }

    for windows in batched(
        _build_windows(_tokenize_pieces(tokenizer, packing, batches), packing), 512
    ):
        yield pa.RecordBatch.from_pylist(list(map(build_sequence, windows)), schema)
