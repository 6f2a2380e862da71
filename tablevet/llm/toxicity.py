"""Toxicity scoring based on lexicon terms, their misspellings, and the context of each match.

Each match is assigned a probability of being abusive from its term's reliability and its context
window. Quoted, reported or negated terms score lower; terms directed at the reader or close to
other matches score higher. Matches combine as a noisy-OR: a document is toxic if any is abusive.

The lexicon and weights are learned from labelled documents. Scoring takes one pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode_outer, inline_outer

from tablevet.llm.arrays import (
    Bytes,
    Words,
    distinct,
    to_list_array,
    numbers,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from tablevet.llm.ascent import maximise
from tablevet.llm.frames import save, text_udf
from tablevet.llm.labels import sample_labelled_documents
from tablevet.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from tablevet.support.frames import top_n_per_group, spread, aggregate_by

# Cue words in English, German, French and Spanish.
_CONTEXT_CUES = {
    "reported": """said says wrote writes called calls quote quoted quoting word term slur phrase
        sagte schrieb nannte zitat wort dit écrit cité mot dijo escribió llamó cita palabra""",
    "addressed": "you your yours yourself u ur dich dir dein deine tu toi vous votre tú eres usted",
    "negated": "not never nobody isn aren don nicht nie kein keine pas jamais nunca nadie",
}
_QUOTATION_MARKS = '"“”„«»'
# Leetspeak characters and the letters they are normalized to.
_DISGUISES = b"013457@$!"
_DISGUISED = b"oieastasi"
_DEOBFUSCATION_TABLE = bytes.maketrans(_DISGUISES, _DISGUISED)
_WINDOW_WORDS, _QUOTATION_WORDS = 4, 40

# Prior weights: each feature's contribution to a match's log odds before training.
CONTEXT_PRIORS = {
    "hit": 0.0,
    "quoted": -2.5,
    "reported": -1.5,
    "addressed": 1.0,
    "negated": -1.5,
    "near_other_hit": 0.5,
    "only_hit": -0.5,
}
# Default reliability for a term, or its misspellings, not seen in any labelled document.
_PRIOR_RELIABILITY = 0.85
_TERMS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their abuse rates for exact and misspelt matches, and context weights."""

    terms: tuple[str, ...] = ()
    reliability: tuple[tuple[float, float], ...] = ()
    # Allowlist of benign words that resemble a misspelt term.
    innocent_words: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(CONTEXT_PRIORS.values())
    # Log odds that a document with no matches is toxic.
    background: float = -4.0

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> ToxicityModel:
        """Create an untrained model from single-word terms, all with the same prior reliability."""
        normalized = (
            term.lower().encode().translate(_DEOBFUSCATION_TABLE).decode()
            for term in terms
        )
        terms = tuple(dict.fromkeys(normalized))
        return cls(terms, ((_PRIOR_RELIABILITY, _PRIOR_RELIABILITY),) * len(terms))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on each row's full text.

    Texts with no matches, including null and empty ones, get the model's background probability.
    """

    def make_scorer():
        matcher = _TermMatcher(model)

        def score_batch(texts: pa.Array) -> pa.Array:
            matches = matcher(texts)
            match_scores = np.logaddexp(
                0, matches.odds + matches.traits @ model.weights
            )
            log_prob_benign = -np.bincount(matches.doc, match_scores, len(texts))
            return pa.array(
                -np.expm1(log_prob_benign - np.logaddexp(0, model.background))
            )

        return score_batch

    return spread(docs).withColumn(
        "toxicity", text_udf(make_scorer, "double")(col("text"))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` of the documents in ``labels`` (``doc_id``, ``label``).

    The lexicon contains ``seed_terms`` plus up to ``max_terms`` words mined from toxic examples.
    With no labels, the model uses only the seed terms and the prior weights.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    examples = sample.select("key", "label").toArrow().sort_by("key")
    is_toxic = numbers(examples["label"]).astype(bool)
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    model = ToxicityModel.of_terms(
        [*seed_terms, *_mine_terms(sample, base_rate, max_terms)]
    )
    model = _estimate_term_reliability(sample, model, base_rate, 20 * max_terms)

    matches = aggregate_by(
        _find_term_matches(sample, model), ["key", "odds", "traits"], times="count(*)"
    )
    matches = matches.orderBy("key", "odds", "traits").toArrow()
    return _fit_context_weights(
        model, matches, np.searchsorted(examples["key"], matches["key"]), is_toxic
    )


def _tokenize_and_normalize(
    texts: pa.Array,
) -> tuple[Bytes, Words, pa.Array, np.ndarray]:
    """Return the text bytes, word spans, normalized vocabulary and each word's vocabulary index."""
    text_bytes = Bytes.of(texts)
    is_letter = text_bytes.letters()
    between_letters = np.zeros(len(is_letter) + 1, bool)
    between_letters[1:-2] = is_letter[:-2] & is_letter[2:]
    between_letters[text_bytes.offsets] = between_letters[text_bytes.offsets - 1] = (
        False
    )
    words = text_bytes.runs(is_letter | between_letters[:-1] & text_bytes.among("@$!*"))
    raw_vocab, raw_ids = distinct(text_bytes.cut(words.starts, words.ends))
    data, offsets = Bytes.of(raw_vocab)
    deobfuscated = Bytes(
        np.frombuffer(data.tobytes().translate(_DEOBFUSCATION_TABLE), np.uint8), offsets
    )
    vocab, vocab_ids = distinct(
        pc.utf8_lower(deobfuscated.cut(offsets[:-1], offsets[1:]).cast("string"))
    )
    return text_bytes, words, vocab, vocab_ids[raw_ids]


class _TermMatches(NamedTuple):
    doc: np.ndarray
    word: pa.Array
    term: np.ndarray
    misspelt: np.ndarray
    odds: np.ndarray
    traits: np.ndarray


class _TermMatcher:
    """Finds lexicon matches in texts, each with its term's log odds and its context features."""

    def __init__(self, model: ToxicityModel) -> None:
        self._lexicon = Lexicon(model.terms)
        self._reliability = np.array(model.reliability).reshape(-1, 2)
        self._innocent = pa.array(model.innocent_words, pa.string())

    def __call__(self, texts: pa.Array) -> _TermMatches:
        text_bytes, words, vocab, word_ids = _tokenize_and_normalize(texts)
        term_ids, distances = self._lexicon.match(vocab)
        term_ids[numbers(pc.is_in(vocab, self._innocent))] = -1
        match_idx = np.flatnonzero(term_ids[word_ids] >= 0)
        matched_terms = term_ids[word_ids[match_idx]]
        misspelt = distances[word_ids[match_idx]] > 0
        reliability = self._reliability[matched_terms, misspelt.astype(int)]

        doc_idx = np.searchsorted(words.offsets, match_idx, "right") - 1
        doc_start = words.offsets[doc_idx]
        doc_end = words.offsets[doc_idx + 1]
        window_start = np.maximum(match_idx - _WINDOW_WORDS, doc_start)
        window_end = np.minimum(match_idx + _WINDOW_WORDS + 1, doc_end)

        def count_in_range(
            positions: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(positions, end) - np.searchsorted(positions, start)

        features = {
            "hit": np.ones(len(match_idx), bool),
            "quoted": _is_quoted(text_bytes, words, match_idx, doc_idx),
        }
        for name, cues in _CONTEXT_CUES.items():
            is_cue = numbers(pc.is_in(vocab, pa.array(cues.split())))[word_ids]
            end = match_idx if name == "negated" else window_end
            features[name] = (
                count_in_range(np.flatnonzero(is_cue), window_start, end) > 0
            )
        is_reliable = reliability >= 0.5
        features["near_other_hit"] = (
            count_in_range(match_idx[is_reliable], window_start, window_end)
            > is_reliable
        )
        features["only_hit"] = (
            count_in_range(match_idx[is_reliable], doc_start, doc_end) == is_reliable
        )
        log_odds = np.log(reliability / (1 - reliability))
        matrix = np.column_stack([features[name] for name in CONTEXT_PRIORS])
        return _TermMatches(
            doc_idx,
            vocab.take(word_ids[match_idx]),
            matched_terms,
            misspelt,
            log_odds,
            matrix,
        )


def _is_quoted(
    text_bytes: Bytes, words: Words, word_idx: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Flag words that follow an odd number of quote marks and lie in a short, closed quotation."""
    is_quote = np.zeros(len(text_bytes.data) + 1, bool)
    for mark in map(str.encode, _QUOTATION_MARKS):
        positions = np.flatnonzero(text_bytes.data == mark[0])
        candidates = text_bytes.data[positions[:, None] + range(len(mark))]
        is_quote[positions] |= (candidates == list(mark)).all(axis=1)
    is_quote[-1] = True
    quote_pos = np.flatnonzero(is_quote)
    closing = np.searchsorted(quote_pos, words.starts[word_idx])
    is_open = (
        closing - np.searchsorted(quote_pos, text_bytes.offsets[doc_idx])
    ) % 2 == 1
    num_words = np.diff(
        np.searchsorted(words.starts, quote_pos[[closing - 1, closing]]), axis=0
    )[0]
    return (
        is_open
        & (quote_pos[closing] < text_bytes.offsets[doc_idx + 1])
        & (num_words <= _QUOTATION_WORDS)
    )


def _mine_terms(sample: DataFrame, base_rate: float, max_terms: int) -> list[str]:
    """Return the words that rank among the strongest predictors in at least one toxic example.

    A candidate must occur mostly in toxic examples, more often than chance would explain given the
    vocabulary size. Only the few highest-purity candidates per toxic example are kept, which drops
    the many words that qualify only because they appear in duplicates of one toxic text.
    """

    def get_distinct_words(texts: pa.Array) -> pa.Array:
        _, words, vocab, word_ids = _tokenize_and_normalize(texts)
        pairs = np.unique(
            lengths_to_run_ids(np.diff(words.offsets)) << 32 | word_ids,
            return_counts=True,
        )[0]
        sizes = np.bincount(pairs >> 32, minlength=len(texts))
        return to_list_array(vocab.take(pairs & 0xFFFFFFFF), lengths_to_offsets(sizes))

    distinct_words = text_udf(lambda: get_distinct_words, "array<string>")(col("text"))
    doc_words = sample.select(
        "key", "label", explode_outer(distinct_words).alias("word")
    )
    counts = aggregate_by(
        doc_words, ["word"], toxic="count_if(label)", total="count(*)"
    )
    counts = save(
        counts.where(f"toxic > 1 AND length(word) <= {MAX_TERM_LENGTH}"), "toxic-words"
    )
    log_likelihood_ratio = f"""toxic * ln(toxic / total / {base_rate}D)
        + coalesce((total - toxic) * ln((1 - toxic / total) / {1 - base_rate}D), 0)"""
    candidates = (
        counts.where(f"toxic / total > {(1 + base_rate) / 2}D")
        .where(f"{log_likelihood_ratio} > {math.log(10 * counts.count() + 1)}D")
        .selectExpr("word", "toxic / (total + 5) AS purity")
        .orderBy(desc("purity"), "word")
        .limit(max_terms)
    )
    doc_candidates = doc_words.where("label").join(broadcast(candidates), "word")
    top_terms = top_n_per_group(
        doc_candidates, ["key"], "purity DESC, word", _TERMS_PER_DOCUMENT
    )
    return sorted(row.word for row in top_terms.select("word").distinct().collect())


def _find_term_matches(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per match in the sample, with context features in the ``traits`` bitmask."""

    def make_extractor():
        matcher = _TermMatcher(model)

        def extract_matches(texts: pa.Array) -> pa.Array:
            matches = matcher(texts)
            fields = [
                *matches[1:-1],
                matches.traits @ (1 << np.arange(len(CONTEXT_PRIORS))),
            ]
            sizes = np.bincount(matches.doc, minlength=len(texts))
            structs = pa.StructArray.from_arrays(fields, matches._fields[1:])
            return to_list_array(structs, lengths_to_offsets(sizes))

        return extract_matches

    fields = (
        "word: string, term: bigint, misspelt: boolean, odds: double, traits: bigint"
    )
    matches = inline_outer(
        text_udf(make_extractor, f"array<struct<{fields}>>")(col("text"))
    )
    return sample.select("key", "label", matches).where("term IS NOT NULL")


def _estimate_term_reliability(
    sample: DataFrame, model: ToxicityModel, base_rate: float, max_allowlist_size: int
) -> ToxicityModel:
    """Allowlist benign fuzzy matches and estimate how much each term raises the toxicity rate."""
    matches = (
        _find_term_matches(sample, model)
        .select("key", "label", "word", "term", "misspelt")
        .distinct()
    )
    counts = aggregate_by(
        matches, ["word", "term", "misspelt"], toxic="count_if(label)", total="count(*)"
    )
    counts = save(counts, "matched-words")
    # Keep fuzzy matches seen only once: they estimate the false positive rate of unseen ones.
    is_benign = "misspelt AND total > 1 AND total - toxic >= toxic"
    allowlist = (
        counts.where(is_benign).orderBy(desc("total"), "word").limit(max_allowlist_size)
    )
    rates = aggregate_by(
        counts.where(f"NOT ({is_benign})"),
        ["term", "misspelt"],
        reliability=f"""((sum(toxic) - {base_rate}D * sum(total)) / {1 - base_rate}D
            + {_PRIOR_RELIABILITY}D) / (sum(total) + 1)""",
    )
    reliability = np.array(model.reliability)
    for term, misspelt, rate in rates.collect():
        reliability[term, int(misspelt)] = min(max(rate, 0.01), 0.999)
    return replace(
        model,
        reliability=tuple(map(tuple, reliability.tolist())),
        innocent_words=tuple(row.word for row in allowlist.collect()),
    )


def _fit_context_weights(
    model: ToxicityModel, matches: pa.Table, doc_idx: np.ndarray, is_toxic: np.ndarray
) -> ToxicityModel:
    """Fit MAP context weights and background log odds, with normal priors centred on ``model``."""
    features = numbers(matches["traits"])[:, None] >> np.arange(len(CONTEXT_PRIORS)) & 1
    term_log_odds = numbers(matches["odds"])
    counts = numbers(matches["times"])
    prior = np.array([*model.weights, model.background])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        match_scores = np.logaddexp(0, term_log_odds + features @ params[:-1])
        background = np.logaddexp(0, params[-1])
        doc_scores = (
            np.bincount(doc_idx, counts * match_scores, len(is_toxic)) + background
        )
        doc_grad = np.where(is_toxic, 1 / np.expm1(np.minimum(doc_scores, 50)), -1)
        weight_grad = (doc_grad[doc_idx] * counts * -np.expm1(-match_scores)) @ features
        return np.append(weight_grad, doc_grad.sum() * -np.expm1(-background)) - (
            params - prior
        )

    *weights, background = maximise(
        compute_gradient, prior, steps=400, rate=0.1
    ).tolist()
    return replace(model, weights=tuple(weights), background=background)
