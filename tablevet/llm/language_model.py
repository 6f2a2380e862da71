"""Scores documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of
each order. The weights depend on the frequency of the token's contexts, and are fitted by
expectation-maximisation on training documents that are held out ("deleted") from the counts.

Counts are never collected or pruned. Each block of documents sends its distinct n-grams, as 64-bit
hashes, to the buckets that own them, and receives the global counts in the same order. This limits
skew: even a word that makes up a third of the corpus is one entry per block. If that is still too
many, cohorts of blocks pre-aggregate their n-grams, leaving a few entries per cohort for a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from tablevet.llm.arrays import (
    Bytes,
    to_binary_array,
    distinct,
    to_list_array,
    numbers,
    lengths_to_offsets,
    is_run_start,
    run_sums,
    mix_hash,
    text_slices,
    encode_varints,
    decode_varints,
)
from tablevet.llm.frames import TEXT_EXPR, compute_num_buckets, group_by_bucket, save
from tablevet.support.frames import (
    with_columns,
    spread,
    aggregate_by,
    estimate_num_partitions,
    union_all,
)

# Document roles: always counted, held out while fitting the weights, or only scored.
_RETAINED, _DELETED, _UNSEEN = _ROLES = range(3)
# Hashes of the start and end tokens. Words contain no whitespace, so neither can be a real word.
_START = xxhash.xxh3_64_intdigest(b" start")
_END = xxhash.xxh3_64_intdigest(b" end")
# Context frequencies are binned into classes: 0, 1, 2 to 3, 4 to 15, 16 to 63 and so on.
_CLASS_LOWER_BOUNDS = np.array([1, 2, *(4**power for power in range(1, 14))])
_NUM_CLASSES = len(_CLASS_LOWER_BOUNDS) + 1
_NUM_LOG2_BINS = 48
_MAX_ORDER = 6

_BLOCKS_SCHEMA = """serial bigint, role int, doc_ids array<bigint>, documents bigint, tokens bigint,
    lengths binary, vocabulary binary, words binary"""
_REQUESTS_SCHEMA = "bucket int, block bigint, role int, keys binary, counts binary"
_RESPONSES_SCHEMA = (
    "block bigint, order int, bucket int, counts binary, retained binary, known bigint"
)
_CELLS_SCHEMA = "context bigint, cell bigint, tokens bigint, sums array<double>"
_SCORES_SCHEMA = """doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint,
    train_tokens bigint, unigram_log10 double, log10_probability double, perplexity double"""


@dataclass(frozen=True)
class NgramModelConfig:
    """Model hyperparameters and work unit sizes. The sizes do not affect scores."""

    order: int = 3
    # Hold out one in N training texts to fit the weights. Duplicates stay in the same split.
    delete_one_in: int = 10
    block_bytes: int = 4 << 20
    bucket_tokens: int = 1 << 20
    cohort_blocks: int = 1 << 14

    def __post_init__(self) -> None:
        if not 1 <= self.order <= _MAX_ORDER:
            raise ValueError(f"order must lie between 1 and {_MAX_ORDER}")


class _CorpusTotals(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    train: Column | None = None,
    model: NgramModelConfig = NgramModelConfig(),
) -> DataFrame:
    """Train on the rows where ``train`` is true (all rows by default), and score every row.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended. Each
    output row has ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_log10`` (an add-one baseline), ``log10_probability`` and
    ``perplexity``. All out-of-vocabulary words share one entry, so every score is finite.

    A null or empty text has only the end token. A null ``train`` is treated as false. Duplicate
    rows are each counted and scored. Without training data, every token is out of vocabulary
    and has probability 1. Other columns are ignored.
    """
    is_train = lit(True) if train is None else train
    role = expr(
        f"IF(pmod(xxhash64({TEXT_EXPR}), {model.delete_one_in}) = 0, {_DELETED}, {_RETAINED})"
    )
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr(f"{TEXT_EXPR} AS text"),
        when(is_train, role).otherwise(_UNSEEN).alias("role"),
    )
    blocks = spread(texts).mapInArrow(
        partial(_encode_blocks, model.block_bytes), _BLOCKS_SCHEMA
    )
    blocks = save(with_columns(blocks, source="spark_partition_id()"), "token-blocks")
    role_stats = aggregate_by(
        blocks,
        ["role"],
        blocks="count(*)",
        documents="sum(documents)",
        tokens="sum(tokens)",
        source="max(source)",
    ).collect()
    num_partitions = 1 + max((row.source for row in role_stats), default=0)
    blocks = with_columns(blocks, block=f"serial * {num_partitions} + source")

    num_buckets = compute_num_buckets(
        blocks, sum(row.tokens for row in role_stats), model.bucket_tokens
    )
    num_cohorts = -(-sum(row.blocks for row in role_stats) // model.cohort_blocks)
    orders = range(1, model.order + 1)
    responses = [
        save(_count_ngrams(blocks, order, num_buckets, num_cohorts), "counts")
        for order in orders
    ]
    vocab_size = responses[0].agg(F.sum("known")).first()[0] or 0

    def compute_totals(*roles: int) -> _CorpusTotals:
        rows = [row for row in role_stats if row.role in roles]
        return _CorpusTotals(
            sum(r.documents for r in rows), sum(r.tokens for r in rows), vocab_size
        )

    weights = _fit_weights(
        blocks, union_all(responses), compute_totals(_RETAINED), model.order
    )
    train_totals = compute_totals(_RETAINED, _DELETED)
    return _join_counts(blocks, union_all(responses), "counts").applyInArrow(
        lambda block, counts: _score_block(block, counts, train_totals, weights),
        _SCORES_SCHEMA,
    )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into single-role blocks of distinct word hashes and token indices."""
    serials = count()
    for batch in batches:
        for role in _ROLES:
            rows = np.flatnonzero(numbers(batch["role"]) == role)
            doc_ids = batch["doc_id"].take(rows)
            role_texts = batch["text"].take(rows)
            for row_slice in text_slices(role_texts, block_bytes):
                texts = Bytes.of(pc.ascii_lower(role_texts[row_slice]))
                words = texts.words()
                unique_words, word_indices = distinct(
                    texts.cut(words.starts, words.ends)
                )
                hashes = [_END, *map(xxhash.xxh3_64_intdigest, numbers(unique_words))]
                token_ids = np.insert(word_indices + 1, words.offsets[1:], 0)
                lengths = np.diff(words.offsets) + 1
                yield pa.record_batch(
                    {
                        "serial": [next(serials)],
                        "role": pa.array([role], pa.int32()),
                        "doc_ids": to_list_array(doc_ids[row_slice], [0, len(lengths)]),
                        "documents": [len(lengths)],
                        "tokens": [len(token_ids)],
                        "lengths": encode_varints(lengths, [0, len(lengths)]),
                        "vocabulary": [np.array(hashes, np.uint64).tobytes()],
                        "words": encode_varints(token_ids, [0, len(token_ids)]),
                    }
                )


def _hash_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for every order up to ``order``."""
    doc_starts = lengths_to_offsets(decode_varints(block["lengths"]))[:-1]
    words = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)[
        decode_varints(block["words"])
    ]
    keys = [words]
    while len(keys) < order:
        keys.append(mix_hash(_lag(keys[-1], doc_starts, _START)) + words)
    return keys


def _lag(values: np.ndarray, doc_starts: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[doc_starts] = fill_value
    return shifted


def _count_ngrams(
    blocks: DataFrame, order: int, num_buckets: int, num_cohorts: int
) -> DataFrame:
    """Return the training counts of each block's n-grams in hash order, per block and bucket.

    With multiple cohorts, each has its own intermediate buckets. Each of these (a ``relay``) queries
    the global buckets as one block per role and forwards the responses to the original blocks.
    """
    buckets_per_cohort = -(-num_buckets // max(num_cohorts, 1))

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, counts = np.unique(_hash_ngrams(block, order)[-1], return_counts=True)
            block_id = block["block"][0].as_py()
            role = block["role"][0].as_py()
            yield _build_count_requests(
                block_id, role, keys, counts, buckets_per_cohort
            )

    def resolve_requests(questions: DataFrame) -> DataFrame:
        by_bucket = group_by_bucket(questions, "bucket", num_buckets)
        return by_bucket.applyInArrow(
            lambda rows: _answer(rows, order), _RESPONSES_SCHEMA
        )

    requests = blocks.drop("doc_ids").mapInArrow(generate_requests, _REQUESTS_SCHEMA)
    if num_cohorts <= 1:
        return resolve_requests(requests)
    relay_expr = f"pmod(xxhash64(block), {num_cohorts}) * {buckets_per_cohort} + bucket"
    by_relay = group_by_bucket(
        with_columns(requests, relay=relay_expr),
        "relay",
        num_cohorts * buckets_per_cohort,
    )
    combined = by_relay.applyInArrow(
        lambda rows: _combine_requests(rows, num_buckets), _REQUESTS_SCHEMA
    )
    responses = with_columns(
        resolve_requests(combined), relay=f"block DIV {len(_ROLES)}"
    )
    cogrouped = by_relay.cogroup(
        group_by_bucket(responses, "relay", num_cohorts * buckets_per_cohort)
    )
    return cogrouped.applyInArrow(
        lambda left, right: _relay_responses(left, right, order), _RESPONSES_SCHEMA
    )


def _build_count_requests(
    block: int, role: int, keys: np.ndarray, counts: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into one row per non-empty bucket."""
    bucket_ids = ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(is_run_start(bucket_ids)), len(keys))
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block, np.int64),
            "role": np.full(len(offsets) - 1, role, np.int32),
            "keys": to_binary_array(keys, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _deduplicate_request_keys(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, each requested hash's index into them, and row offsets."""
    keys = Bytes.of(questions["keys"])
    return *np.unique(keys.data.view(np.uint64), return_inverse=True), keys.offsets // 8


def _group_by_role(questions: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for role in questions["role"].unique().to_pylist():
        yield role, questions.filter(pc.equal(questions["role"], role))


def _combine_requests(questions: pa.Table, num_buckets: int) -> pa.Table:
    base_block_id = questions["relay"][0].as_py() * len(_ROLES)
    combined = []
    for role, rows in _group_by_role(questions):
        keys, key_idx, _ = _deduplicate_request_keys(rows)
        counts = np.bincount(key_idx, decode_varints(rows["counts"])).astype(np.int64)
        combined.append(
            _build_count_requests(base_block_id + role, role, keys, counts, num_buckets)
        )
    return pa.Table.from_batches(combined)


def _answer(questions: pa.Table, order: int) -> pa.Table:
    _, key_idx, offsets = _deduplicate_request_keys(questions)
    counts = decode_varints(questions["counts"])
    role = numbers(questions["role"]).repeat(np.diff(offsets))
    train_counts = np.bincount(key_idx, counts * (role != _UNSEEN)).astype(np.int64)
    retained = np.bincount(key_idx, counts * (role == _RETAINED)).astype(np.int64)
    payload = (
        train_counts[key_idx],
        retained[key_idx[role == _DELETED]],
        np.count_nonzero(train_counts),
    )
    return _build_responses(questions, order, *payload)


def _relay_responses(questions: pa.Table, responses: pa.Table, order: int) -> pa.Table:
    responses = responses.sort_by("bucket")
    forwarded = []
    for role, rows in _group_by_role(questions):
        _, key_idx, _ = _deduplicate_request_keys(rows)
        role_responses = responses.filter(
            numbers(responses["block"]) % len(_ROLES) == role
        )
        retained = (
            decode_varints(role_responses["retained"])[key_idx]
            if role == _DELETED
            else key_idx[:0]
        )
        payload = (
            decode_varints(role_responses["counts"])[key_idx],
            retained,
            numbers(role_responses["known"]).sum(),
        )
        forwarded.append(_build_responses(rows, order, *payload))
    return pa.concat_tables(forwarded)


def _build_responses(
    questions: pa.Table,
    order: int,
    train_counts: np.ndarray,
    retained: np.ndarray,
    known: int,
) -> pa.Table:
    """Build one response row per request. Only held-out blocks receive the ``retained`` counts."""
    num_keys = numbers(pc.binary_length(questions["keys"])) // 8
    is_held_out = numbers(questions["role"]) == _DELETED
    return pa.table(
        {
            "block": questions["block"],
            "order": np.full(len(num_keys), order, np.int32),
            "bucket": questions["bucket"],
            "counts": encode_varints(train_counts, lengths_to_offsets(num_keys)),
            "retained": encode_varints(
                retained, lengths_to_offsets(num_keys * is_held_out)
            ),
            # Only the first row carries the distinct n-gram count, so the column can be summed.
            "known": known * (np.arange(len(num_keys)) == 0),
        }
    )


def _join_counts(blocks: DataFrame, responses: DataFrame, counts: str):
    """Cogroup each block with its responses, reading counts from the column named by ``counts``."""
    responses = responses.selectExpr("block", "order", "bucket", f"{counts} AS counts")
    left, right = (
        group_by_bucket(df, "block", estimate_num_partitions(blocks))
        for df in (blocks, responses)
    )
    return left.cogroup(right)


class _TokenEstimates(NamedTuple):
    """Each token's unigram count, integer-encoded context classes and probability per order."""

    counts: np.ndarray
    context: np.ndarray
    by_order: list[np.ndarray]


def _estimate_probabilities(
    block: pa.Table, responses: pa.Table, totals: _CorpusTotals
) -> _TokenEstimates:
    doc_starts = lengths_to_offsets(decode_varints(block["lengths"]))[:-1]
    responses = responses.sort_by("bucket")
    counts = []
    for order, keys in enumerate(
        _hash_ngrams(block, pc.max(responses["order"]).as_py()), 1
    ):
        key_counts = decode_varints(
            responses["counts"].filter(pc.equal(responses["order"], order))
        )
        counts.append(key_counts[np.unique(keys, return_inverse=True)[1]])

    num_tokens = len(counts[0])
    context = np.zeros(num_tokens, np.int64)
    by_order = [
        np.full(num_tokens, 1 / (totals.vocabulary + 1)),
        counts[0] / max(totals.tokens, 1),
    ]
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        # Every word is followed by a token, so a context's count equals its count as an n-gram.
        context_counts = _lag(lower_order_counts, doc_starts, totals.documents)
        context = context * _NUM_CLASSES + np.searchsorted(
            _CLASS_LOWER_BOUNDS, context_counts, "right"
        )
        by_order.append(ngram_counts / np.maximum(context_counts, 1))
    return _TokenEstimates(counts[0], context, by_order)


def _fit_weights(
    blocks: DataFrame, responses: DataFrame, retained: _CorpusTotals, order: int
) -> dict[int, list[float]]:
    """Fit mixture weights for each context class that occurs in the held-out documents.

    All held-out tokens are used. Tokens whose estimates share the same log2 bins are aggregated into
    one cell, so the input to each fit is bounded by the number of bins, not the corpus size.
    """

    def bin_estimates(block: pa.Table, counts: pa.Table) -> pa.Table:
        estimates = _estimate_probabilities(block, counts, retained)
        key = estimates.context
        for probs in estimates.by_order[1:]:
            log2_bin = np.minimum(2 - np.frexp(probs)[1], _NUM_LOG2_BINS - 1)
            key = key * _NUM_LOG2_BINS + np.where(probs > 0, log2_bin, 0)
        keys, cell_idx, token_counts = np.unique(
            key, return_inverse=True, return_counts=True
        )
        sums = np.column_stack(
            [np.bincount(cell_idx, probs) for probs in estimates.by_order]
        )
        return pa.table(
            {
                "context": keys // _NUM_LOG2_BINS**order,
                "cell": keys,
                "tokens": token_counts,
                "sums": to_list_array(
                    sums.ravel(), np.arange(0, sums.size + 1, order + 1)
                ),
            }
        )

    def fit_context(cells: pa.Table) -> pa.Table:
        token_counts = numbers(cells["tokens"])
        means = (
            numbers(pc.list_flatten(cells["sums"])).reshape(len(token_counts), -1)
            / token_counts[:, None]
        )
        weights = fit_mixture_weights(means, token_counts).tolist()
        return pa.table({"context": cells["context"][:1], "weights": [weights]})

    held_out = _join_counts(
        blocks.where(f"role = {_DELETED}"),
        responses.where("length(retained) > 0"),
        "retained",
    )
    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(order + 1))
    cells = aggregate_by(
        held_out.applyInArrow(bin_estimates, _CELLS_SCHEMA),
        ["context", "cell"],
        tokens="sum(tokens)",
        sums=f"array({sum_exprs})",
    )
    fitted_weights = cells.groupBy("context").applyInArrow(
        fit_context, "context bigint, weights array<double>"
    )
    return dict(fitted_weights.collect())


def fit_mixture_weights(
    estimates: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-7,
    max_iterations: int = 1000,
) -> np.ndarray:
    """Fit weights for the columns of ``estimates`` by EM, maximising the likelihood of ``counts``.

    Each column with a non-zero estimate gets one pseudo-count, which keeps its weight positive.
    """
    prior = estimates.any(axis=0).astype(float)
    weights = prior / prior.sum()
    for _ in range(max_iterations):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + prior
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights


def _get_context_weights(
    context: int, fitted_weights: dict[int, list[float]], order: int
) -> np.ndarray:
    """Return the nearest fitted class's weights, renormalised over orders with a seen context."""

    def decode_classes(code: int) -> np.ndarray:
        return code // _NUM_CLASSES ** np.arange(order - 1)[::-1] % _NUM_CLASSES

    def distance(code: int) -> tuple[int, int]:
        return np.abs(decode_classes(code) - decode_classes(context)).sum(), code

    nearest = (
        context
        if context in fitted_weights
        else min(fitted_weights, key=distance, default=None)
    )
    weights = np.append([1.0, 1.0], decode_classes(context) > 0) * fitted_weights.get(
        nearest, 1
    )
    return weights / weights.sum()


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    totals: _CorpusTotals,
    fitted_weights: dict[int, list[float]],
) -> pa.Table:
    counts, context, by_order = _estimate_probabilities(block, responses, totals)
    contexts, context_idx = distinct(pa.array(context))
    weights = np.array(
        [
            _get_context_weights(c, fitted_weights, len(by_order) - 1)
            for c in contexts.to_pylist()
        ]
    )
    interpolated = sum(
        weight[context_idx] * probs for weight, probs in zip(weights.T, by_order)
    )
    probability = interpolated if totals.tokens else by_order[0]
    add_one_probs = (counts + 1) / (totals.tokens + totals.vocabulary + 1)

    lengths = decode_varints(block["lengths"])
    offsets = lengths_to_offsets(lengths)
    log10_probability = run_sums(np.log10(probability), offsets)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "trained_on": np.full(len(lengths), block["role"][0].as_py() != _UNSEEN),
            "n_tokens": lengths,
            "n_known": run_sums(counts > 0, offsets),
            "train_tokens": np.full(len(lengths), totals.tokens),
            "unigram_log10": run_sums(np.log10(add_one_probs), offsets),
            "log10_probability": log10_probability,
            "perplexity": 10 ** (-log10_probability / lengths),
        }
    )
