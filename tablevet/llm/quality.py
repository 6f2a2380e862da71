"""Filters documents by two fixed rules and a decision list learned from labelled examples.

Text statistics are computed in a single pass without a shuffle. The rules are plain Spark
predicates on those statistics, so they can be inspected, stored and reapplied without the texts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tablevet.llm.arrays import Bytes, distinct, numbers, lengths_to_run_ids, run_sums
from tablevet.llm.decision_lists import DecisionList, learn_decision_list
from tablevet.llm.frames import attach, text_udf
from tablevet.llm.labels import sample_labelled_documents
from tablevet.support.frames import with_columns, spread

_STATISTICS = (
    """n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals
    n_digits n_punctuation n_short_words""".split()
)
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in _STATISTICS)
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": "!?.,;:",
}
# Features available to the rules, each a (numerator, denominator) pair of statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds that every document must meet, plus the ``learned`` rejection rules."""

    min_words: int = 50
    max_repeated_word_pct: int = 50
    learned: DecisionList = DecisionList()


def with_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_short_words`` words of up to three bytes.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any trigram that is repeated within the text. The others
    count ASCII characters. All counts are zero for a null or empty text.
    """
    return attach(
        spread(docs_df),
        text_udf(lambda: _compute_statistics, _STATISTICS_SCHEMA)(col("text")),
        _STATISTICS_SCHEMA,
    )


def learn_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rules: QualityRules = QualityRules(),
    max_examples: int = 20_000,
) -> QualityRules:
    """Learn rejection rules from labelled documents that meet the fixed thresholds in ``rules``.

    ``labels_df`` has ``doc_id`` and ``label`` (true or 1 for a good document). Features of at most
    ``max_examples`` documents are collected. No rule is learned unless both classes are present.
    """
    sample_df = evaluate_quality(
        sample_labelled_documents(docs_df, labels_df, max_examples), rules
    )
    examples = sample_df.where("NOT base_failed").select(
        "key", "label", *_build_feature_columns().values()
    )
    examples = examples.toArrow().sort_by("key")
    features = {name: numbers(examples[name]) for name in FEATURES}
    is_low_quality = np.logical_not(numbers(examples["label"]))
    return replace(rules, learned=learn_decision_list(features, is_low_quality))


def evaluate_quality(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rejected_by`` (first learned rule hit) and ``kept``.

    Each row is evaluated on its text alone, so duplicates get the same result. Nulls have no words.
    """
    evaluated_df = with_columns(
        with_text_statistics(docs_df),
        base_failed=f"""n_words < {rules.min_words}
            OR 100 * n_repeat_words > {rules.max_repeated_word_pct} * n_words""",
        rejected_by=rules.learned.first_fired(_build_feature_columns()),
    )
    return with_columns(evaluated_df, kept="NOT base_failed AND rejected_by IS NULL")


def filter_by_quality(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input columns unchanged."""
    evaluated_df = evaluate_quality(
        docs_df.selectExpr("struct(*) AS row", "text"), rules
    )
    return evaluated_df.where("kept").select("row.*")


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: expr(f"{numerator} / greatest({denominator}, 1)").alias(name)
        for name, (numerator, denominator) in FEATURES.items()
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each (``left``, ``right``) pair as a dense integer id, one per distinct pair."""
    return distinct(pa.array(left.astype(np.int64) << 32 | right))[1]


def _compute_statistics(texts: pa.Array) -> pa.Array:
    text_bytes = Bytes.of(texts)
    starts, ends, offsets = text_bytes.words()
    counts = {
        name: text_bytes.count(text_bytes.among(characters))
        for name, characters in _COUNTED_CHARACTERS.items()
    }
    counts["n_words"] = np.diff(offsets)
    counts["word_chars"] = run_sums(ends - starts, offsets) - text_bytes.count(
        text_bytes.data >> 6 == 2
    )
    counts["n_short_words"] = run_sums(ends - starts <= 3, offsets)

    doc_idx = lengths_to_run_ids(counts["n_words"])
    word_ids = distinct(text_bytes.cut(starts, ends))[1]
    ngram_starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    ngram_ids = _factorize_pairs(doc_idx[ngram_starts], word_ids[ngram_starts])
    for step in (1, 2):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[ngram_starts + step])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_starts = ngram_starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[ngram_starts] = is_repeated[ngram_starts + 1] = is_repeated[
        ngram_starts + 2
    ] = True
    counts["n_repeat_words"] = run_sums(is_repeated, offsets)

    lines = text_bytes.runs(text_bytes.data != ord("\n"))
    has_words = np.searchsorted(starts, lines.ends) > np.searchsorted(
        starts, lines.starts
    )
    doc_idx = lengths_to_run_ids(np.diff(lines.offsets))[has_words]
    line_ids = _factorize_pairs(
        doc_idx,
        distinct(text_bytes.cut(lines.starts[has_words], lines.ends[has_words]))[1],
    )
    dup_line_doc_idx = np.delete(doc_idx, np.unique(line_ids, return_index=True)[1])
    counts["n_lines"] = np.bincount(doc_idx, minlength=len(texts))
    counts["n_dup_lines"] = np.bincount(dup_line_doc_idx, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [counts[name] for name in _STATISTICS], _STATISTICS
    )
