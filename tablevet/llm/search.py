"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto).

Each vector component is treated as a term with an integer weight. The vectors in a shard are
reordered so that similar ones are adjacent, then split into blocks that store the maximum and
minimum weight of each term. A query ranks the blocks by their score upper bound and scores them
using their forward indexes until the next bound falls below its k-th best score.

The number of queries grows with the corpus, so neither side is broadcast. Each pair of query batch
and corpus shard (a tile) runs as a separate task that emits at most k results per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablevet.llm.arrays import numbers, is_run_start
from tablevet.llm.frames import compute_num_buckets, group_by_bucket, save
from tablevet.support.frames import with_columns, top_n_per_group, aggregate_by

_INT64_INFO = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 1024
_CANDIDATE_BATCH_SIZE = 1 << 17
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings. Components are quantised to floor(scale * x).

    Block, shard and batch sizes do not affect the results.
    """

    k: int = 10
    scale: int = 1024
    block_vectors: int = 32
    shard_vectors: int = 1 << 15
    batch_queries: int = 1 << 15


class Vectors(NamedTuple):
    """Vector ids and an integer weight matrix with one row per id."""

    ids: np.ndarray
    weights: np.ndarray


def find_nearest_vectors(
    queries: DataFrame,
    corpus: DataFrame,
    search: VectorSearchConfig = VectorSearchConfig(),
) -> DataFrame:
    """Return each query's top k matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A
    query never matches its own id, and ties are broken by the smaller id. Rows with a null id, a
    null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping
    the minimum vector. Shorter vectors are zero-padded, and scores are clipped to the int64 range.
    """
    queries, corpus = _prepare_vectors(queries), _prepare_vectors(corpus)
    num_batches = max(1, -(-queries.count() // search.batch_queries))
    num_shards = compute_num_buckets(corpus, corpus.count(), search.shard_vectors)
    queries = with_columns(
        queries,
        batch=f"pmod(xxhash64(vec_id), {num_batches})",
        shard=f"explode(sequence(0, {num_shards - 1}))",
    )
    corpus = with_columns(
        corpus,
        shard=f"pmod(xxhash64(vec_id DIV {search.block_vectors}), {num_shards})",
        batch=f"explode(sequence(0, {num_batches - 1}))",
    )
    tile_expr = f"bigint(shard) * {num_batches} + batch AS tile"
    grouped_queries, grouped_corpus = (
        group_by_bucket(
            df.selectExpr(tile_expr, "vec_id", "embedding"),
            "tile",
            num_batches * num_shards,
        )
        for df in (queries, corpus)
    )
    candidates = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        lambda batch, shard: _search_tile(batch, shard, search), _RESULTS_SCHEMA
    )
    top_k = top_n_per_group(candidates, ["query_id"], "score DESC, vec_id", search.k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id)", "CAST(embedding AS array<double>)")
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    typed = typed.toDF("vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    return save(aggregate_by(typed, ["vec_id"], embedding="min(embedding)"), "vectors")


class BlockIndex:
    """Blocks of similar vectors, with each term's minimum and maximum weight per block."""

    def __init__(self, vectors: Vectors, block_vectors: int) -> None:
        id_order = np.argsort(vectors.ids)
        order = np.concatenate(
            list(
                _split_into_blocks(
                    id_order, _clip_to_int64(vectors.weights), block_vectors
                )
            )
        )
        slots = np.arange(-(-len(order) // block_vectors) * block_vectors)
        self.sizes = (slots < len(order)).reshape(-1, block_vectors).sum(axis=1)
        block_rows = order[np.minimum(slots, len(order) - 1)].reshape(-1, block_vectors)
        self.ids = vectors.ids[block_rows]
        self.forward = vectors.weights[block_rows]
        self.greatest, self.least = self.forward.max(axis=1), self.forward.min(axis=1)
        self.first_ids = self.ids.min(axis=1)
        self.blocks_scored = 0

    def top(self, queries: Vectors, k: int) -> pa.Table:
        """Return the top k vectors for each query, excluding the query's own id.

        Each query scans its own ranking of the blocks in steps that double in size. Queries that
        need the same block in a step are scored with a single matrix multiplication.
        """
        positive = np.maximum(queries.weights, 0)
        negative = np.minimum(queries.weights, 0)
        upper_bounds = _clip_to_int64(
            positive @ self.greatest.T + negative @ self.least.T
        )
        ranking = np.argsort(~upper_bounds, axis=1)
        top_k = _TopKAccumulator(queries.ids, k)
        rows = np.arange(len(queries.ids))[:, None]

        for step in range(len(self.ids).bit_length()):
            blocks = ranking[:, (1 << step) - 1 : (2 << step) - 1]
            needs_scoring = np.zeros(upper_bounds.T.shape, bool)
            needs_scoring[blocks, rows] = top_k.admit(
                rows, self.first_ids[blocks], upper_bounds[rows, blocks]
            )
            for block in np.flatnonzero(needs_scoring.any(axis=1)):
                query_rows = np.flatnonzero(needs_scoring[block])
                size = self.sizes[block]
                scores = _clip_to_int64(
                    queries.weights[query_rows] @ self.forward[block, :size].T
                )
                top_k.offer(query_rows, self.ids[block], scores)
                self.blocks_scored += len(query_rows)
            top_k.settle()
        return top_k.table()


class _TopKAccumulator:
    """Tracks each query's running top k, with the k-th id and score as its pruning threshold."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self._query_ids, self._k = query_ids, k
        self._last_id = np.full(len(query_ids), _INT64_INFO.max)
        self._last_score = np.full(len(query_ids), _INT64_INFO.min)
        # Each column is one candidate: (query row, vector id, score).
        self._found = [np.empty((3, 0), np.int64)]
        self._unsettled = 0

    def admit(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate ranks at or above its query's k-th, with ties by lower id."""
        threshold = self._last_score[rows]
        return (scores > threshold) | (scores == threshold) & (
            ids <= self._last_id[rows]
        )

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer the candidates in a query-by-vector score matrix that meet the score threshold."""
        candidate_idx = np.flatnonzero(scores >= self._last_score[rows, None])
        row_idx, col_idx = np.divmod(candidate_idx, scores.shape[1])
        self._found.append(
            np.array([rows[row_idx], ids[col_idx], scores[row_idx, col_idx]])
        )
        self._unsettled += len(row_idx)
        if self._unsettled > _CANDIDATE_BATCH_SIZE:
            self.settle()

    def settle(self) -> None:
        """Prune the buffer to the top k candidates per query and update the thresholds."""
        rows, ids, scores = candidates = np.hstack(self._found)
        candidates = candidates[
            :, self.admit(rows, ids, scores) & (ids != self._query_ids[rows])
        ]
        candidates = candidates[
            :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
        ]
        indices = np.arange(candidates.shape[1])
        ranks = indices - np.maximum.accumulate(indices * is_run_start(candidates[0]))
        rows, ids, scores = candidates[:, ranks == self._k - 1]
        self._last_id[rows], self._last_score[rows] = ids, scores
        self._found, self._unsettled = [candidates[:, ranks < self._k]], 0

    def table(self) -> pa.Table:
        """Return the results ordered by query, then rank. Call ``settle`` first."""
        ((rows, ids, scores),) = self._found
        return pa.table(
            {"query_id": self._query_ids[rows], "vec_id": ids, "score": scores}
        )


def _split_into_blocks(
    rows: np.ndarray, weights: np.ndarray, block_vectors: int
) -> Iterator[np.ndarray]:
    """Yield blocks of row indices by recursively bisecting on the highest-variance term."""
    if len(rows) <= block_vectors:
        yield rows
        return
    split_term = weights[rows].var(axis=0).argmax()
    rows = rows[np.argsort(weights[rows, split_term], kind="stable")]
    midpoint = -(-len(rows) // block_vectors) // 2 * block_vectors
    for half in (rows[:midpoint], rows[midpoint:]):
        yield from _split_into_blocks(half, weights, block_vectors)


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_INT64_INFO.min, _INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


def _search_tile(
    batch: pa.Table, shard: pa.Table, search: VectorSearchConfig
) -> pa.Table:
    if not len(batch) or not len(shard):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    embeddings = pa.chunked_array(
        [*batch["embedding"].chunks, *shard["embedding"].chunks]
    )
    lengths = numbers(pc.list_value_length(embeddings))
    components = np.zeros((len(lengths), max(1, lengths.max())))
    components[np.arange(components.shape[1]) < lengths[:, None]] = numbers(
        pc.list_flatten(embeddings)
    )

    # Integer dot products are exact in float64 as long as every sum stays below 2 ** 53.
    if (
        np.abs(components).max()
        < (np.sqrt(2**53 / components.shape[1]) - 1) / search.scale
    ):
        weights = np.floor(components * search.scale)
    else:
        numerators, denominators = np.frompyfunc(float.as_integer_ratio, 1, 2)(
            components
        )
        weights = numerators * search.scale // denominators

    vectors = Vectors(numbers(shard["vec_id"]), weights[len(batch) :])
    index = BlockIndex(vectors, search.block_vectors)
    query_ids = numbers(batch["vec_id"])
    chunks = np.array_split(
        np.arange(len(query_ids)), -(-len(query_ids) // _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(
        index.top(Vectors(query_ids[idx], weights[idx]), search.k) for idx in chunks
    )
