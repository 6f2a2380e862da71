"""Pipeline that converts a table of raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is written as Parquet to the shared checkpoint directory and read back, so losing an
executor never requires recomputing more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.llm.frames import configure_arrow_batch_size, save
from tablevet.llm.packing import pack_documents, explode_window_pieces
from tablevet.llm.pii import redact_pii
from tablevet.llm.quality import filter_by_quality, learn_quality_rules
from tablevet.llm.queries import read_labels, get_tokenizer_path
from tablevet.llm.repeats import RepeatSearchConfig, deduplicate_passages
from tablevet.llm.simhash import drop_near_duplicates
from tablevet.queries.inputs import read_table
from tablevet.support.frames import with_columns


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or fail a rule learned from quality labels.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    rules = learn_quality_rules(docs, read_labels(spark, sf_dir, "quality"))
    return filter_by_quality(docs, rules)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of SimHash near-duplicates.

    Exact duplicates form such a group, as do all texts that contain no words.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages of at least 400 bytes or 50 words.

    Rows are never dropped, even if their text becomes empty. Null texts stay null.
    """
    configure_arrow_batch_size(spark)
    return _refresh_char_count(
        deduplicate_passages(docs, RepeatSearchConfig(min_words=50))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, leaving other text and nulls unchanged."""
    configure_arrow_batch_size(spark)
    return _refresh_char_count(redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per document piece, with its token IDs and window position.

    Every input row is packed. A null or empty text yields only the end-of-document token.
    """
    configure_arrow_batch_size(spark)
    return explode_window_pieces(
        pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        with_columns(docs, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality", filter_quality),
    ("near_copies", remove_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
