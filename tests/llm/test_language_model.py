import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tablevet.llm import language_model, queries
from tablevet.llm.language_model import (
    NgramModelConfig,
    fit_mixture_weights,
    score_documents,
)
from tests.helpers import assert_df_matches_rows, collect_rows
from tests.llm.corpora import (
    sort_rows,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)

SMALL_BLOCK_OPTIONS = {"block_bytes": 3000, "bucket_tokens": 3000}


def tokenize(text):
    return [*split_words(text), " end"]


def expected_unigram_rows(rows, is_training_doc):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "trained_on": is_training_doc(doc_id),
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": smoothed_total - len(counts) - 1,
            "unigram_log10": sum(
                math.log10((counts[t] + 1) / smoothed_total) for t in tokenize(text)
            ),
        }
        for doc_id, text in rows
    ]


def test_scores_interpolate_exact_counts_across_ngram_orders(spark, monkeypatch):
    weights = [0.1, 0.2, 0.3, 0.4]
    monkeypatch.setattr(language_model, "_fit_weights", lambda *_: {0: weights})
    rows = [*((i, generate_text(i, 80)) for i in range(40)), *make_edge_case_rows()]

    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 4 != 0

    def extract_events(text):
        padded = [" start", " start", *tokenize(text)]
        return [
            ((), (b,), (a, b), c) for a, b, c in zip(padded, padded[1:], padded[2:])
        ]

    train_events = [
        event
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for event in extract_events(text)
    ]
    context_counts = Counter(
        context for event in train_events for context in event[:-1]
    )
    ngram_counts = Counter(
        (context, event[-1]) for event in train_events for context in event[:-1]
    )
    uniform_prob = 1 / (len({event[-1] for event in train_events}) + 1)

    def compute_probability(*event):
        known_contexts = filter(context_counts.get, event[:-1])
        estimates = [
            uniform_prob,
            *(
                ngram_counts[ctx, event[-1]] / context_counts[ctx]
                for ctx in known_contexts
            ),
        ]
        return np.average(estimates, weights=weights[: len(estimates)])

    expected = [
        row
        | {
            "log10_probability": sum(
                math.log10(compute_probability(*e)) for e in extract_events(text)
            )
        }
        for row, (_, text) in zip(expected_unigram_rows(rows, is_training_doc), rows)
    ]
    docs_df = create_corpus_df(spark, rows, clashing=True)
    scores_df = score_documents(
        docs_df, expr("pmod(doc_id, 4) != 0"), NgramModelConfig(**SMALL_BLOCK_OPTIONS)
    )
    assert_df_matches_rows(scores_df, expected, ignoring=["perplexity"])


def test_fitted_model_captures_word_order_regardless_of_partitioning(spark):
    phrases = [generate_text(seed, 6).lower().rstrip(".") for seed in range(30)]
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(phrases, 10)) for _ in range(201)]
    shuffled = " ".join(rng.permutation(texts[200].split()))
    docs_df = create_corpus_df(spark, enumerate([*texts, shuffled, "never seen words"]))

    default_df, small_block_df = (
        score_documents(docs_df, col("doc_id") < 200, NgramModelConfig(**options))
        for options in ({}, SMALL_BLOCK_OPTIONS)
    )
    assert_df_matches_rows(small_block_df, collect_rows(default_df))
    scores = {row["doc_id"]: row for row in collect_rows(default_df)}
    assert scores[200]["perplexity"] < 3 < 50 < scores[201]["perplexity"]
    assert scores[200]["unigram_log10"] == pytest.approx(scores[201]["unigram_log10"])
    assert math.isfinite(scores[202]["log10_probability"])


def test_expectation_maximisation_recovers_known_weights():
    rng = np.random.default_rng(0)
    components = rng.dirichlet(np.full(200, 0.2), 3).T
    counts = rng.multinomial(2_000_000, components @ [0.6, 0.1, 0.3])
    estimates = np.column_stack([components, np.zeros(200)])
    assert fit_mixture_weights(estimates, counts) == pytest.approx(
        [0.6, 0.1, 0.3, 0], abs=0.005
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    (row,) = score_documents(
        create_corpus_df(spark, [(1, "a b")]), lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.unigram_log10) == (
        3,
        0,
        0,
        0,
    )
    assert row.log10_probability == 0
    assert (
        score_documents(
            create_corpus_df(spark, []), model=NgramModelConfig(order=1)
        ).count()
        == 0
    )


def test_job_outperforms_baseline_on_held_out_documents(spark, data_dir):
    expected = expected_unigram_rows(
        read_table_rows(data_dir, "documents", "doc_id", "text"),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2,
    )
    for row in expected:
        row |= {"held_out": not row["trained_on"], "base_score": row["unigram_log10"]}
    scores_df = queries.language_model_scores(spark, data_dir)
    assert_df_matches_rows(scores_df, expected, ignoring=["score", "perplexity"])
    held_out_totals = (
        scores_df.where("held_out").groupBy().sum("score", "base_score").first()
    )
    assert held_out_totals[0] > held_out_totals[1]


def test_cohorts_reduce_hot_key_skew_without_changing_scores(spark, monkeypatch):
    rows = [
        *((i, f"the {generate_text(i, 60)} the end") for i in range(150)),
        *make_edge_case_rows(),
    ]
    docs_df = create_corpus_df(spark, rows, clashing=True)
    original_answer = language_model._answer

    def collect_scores(**options):
        config = NgramModelConfig(block_bytes=2000, bucket_tokens=2000, **options)
        return sort_rows(
            score_documents(docs_df, docs_df.doc_id % 7 != 2, config).collect()
        )

    def answer_with_skew_check(requests, order):
        if (
            np.bincount(language_model._deduplicate_request_keys(requests)[1]).max()
            > 15
        ):
            raise ValueError("One n-gram crowds its bucket.")
        return original_answer(requests, order)

    baseline_scores = collect_scores()
    assert len(baseline_scores) == len(rows)
    monkeypatch.setattr(language_model, "_answer", answer_with_skew_check)
    assert collect_scores(cohort_blocks=16) == [
        pytest.approx(row) for row in baseline_scores
    ]
    with pytest.raises(Exception, match="crowds its bucket"):
        collect_scores()
