"""Predefined jobs over a directory of Parquet tables. Each applies one operator to a whole table.

The operators return texts, spans and token ids. The jobs report counts and digests of those, which
are cheap to store and to compare between runs.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablevet.llm.bpe import ByteBpe
from tablevet.llm.language_model import score_documents
from tablevet.llm.packing import pack_documents, explode_window_pieces
from tablevet.llm.pii import detect_pii
from tablevet.llm.pii_patterns import PATTERN_KINDS
from tablevet.llm.quality import evaluate_quality, learn_quality_rules
from tablevet.llm.repeats import RepeatSearchConfig, remove_repeats
from tablevet.llm.search import find_nearest_vectors
from tablevet.llm.simhash import group_near_duplicates
from tablevet.llm.toxicity import train_toxicity_model, score_toxicity
from tablevet.queries.inputs import read_table
from tablevet.support.frames import with_columns_no_inline, select_columns, spread

# DuckDB SQL for the only job fully expressible in SQL. Expects a view named after the table.
NEAREST_EMBEDDINGS_SQL = (files(__package__) / "sql/nearest_embeddings.sql").read_text(
    "utf-8"
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 6/7 of the corpus."""
    docs_df = _read_documents(spark, data_dir)
    return select_columns(
        score_documents(docs_df, train=expr("crc32(string(doc_id)) % 7 != 2")),
        "doc_id held_out n_tokens n_known train_tokens base_score score perplexity",
        held_out="NOT trained_on",
        base_score="unigram_log10",
        score="log10_probability",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as repeats of 400+ bytes, and a digest of the rest.

    Repeated 50-word sequences often fall below that threshold and are not removed, so their words
    are counted separately.
    """
    return select_columns(
        remove_repeats(
            _read_documents(spark, data_dir),
            RepeatSearchConfig(min_words=50, cuts_words=False),
        ),
        "doc_id n_bytes n_removed n_spans kept_sha256 n_repeated_words",
        n_bytes="bigint(octet_length(coalesce(text, '')))",
        n_removed="aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start)",
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept_bytes, 256)",
        n_repeated_words="repeated_words",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    return select_columns(
        group_near_duplicates(_read_documents(spark, data_dir)),
        "doc_id fingerprint component_id",
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels."""
    docs_df = _read_documents(spark, data_dir)
    held_out_expr = "crc32(string(doc_id)) % 3 = 1"
    model = train_toxicity_model(
        docs_df, read_labels(spark, data_dir, "toxic").where(f"NOT ({held_out_expr})")
    )
    return select_columns(
        score_toxicity(docs_df, model),
        "doc_id held_out score predicted",
        held_out=held_out_expr,
        score="toxicity",
        predicted="int(toxicity >= 0.7)",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training windows and return the position of each piece."""
    windows_df = pack_documents(
        _read_documents(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json")
    )
    return explode_window_pieces(windows_df).drop("token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product, using every 100th id as a query."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(embeddings_df.where("vec_id % 100 = 0"), embeddings_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, ``kept`` flag and any learned rule rejecting it."""
    docs_df = _read_documents(spark, data_dir)
    return select_columns(
        evaluate_quality(
            docs_df,
            learn_quality_rules(docs_df, read_labels(spark, data_dir, "quality")),
        ),
        """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept
        rejected_by""",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched ones."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return select_columns(
        detect_pii(_read_documents(spark, data_dir)),
        "doc_id n_email n_ip n_card n_phone base_sha256 spans",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
            for kind in PATTERN_KINDS
        },
        base_sha256=f"sha2({serialize_spans(f'filter(spans, s -> s.kind IN {PATTERN_KINDS})')}, 256)",
        spans=serialize_spans("spans"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    docs_df = spread(_read_documents(spark, data_dir))
    return select_columns(
        with_columns_no_inline(docs_df, coded=tokenizer.round_trip(docs_df.text)),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        n_tokens="bigint(size(coded.ids))",
        ids_sha256="sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(coded.decoded, 256)",
    )
