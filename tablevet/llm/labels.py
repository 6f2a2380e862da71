"""Bounded sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tablevet.llm.frames import TEXT_EXPR, save
from tablevet.support.frames import aggregate_by


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` distinct texts, each with a boolean ``label`` and a hash ``key``.

    ``labels`` has ``doc_id`` and a boolean or 0/1 ``label``. The ids with the smallest hashes are
    selected, so the sample does not depend on partitioning. Null ids and labels are dropped, an id
    with several texts contributes only one, and conflicting labels resolve to true.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    sampled = aggregate_by(valid_labels, ["doc_id"], label="max(boolean(label))")
    sampled = sampled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_samples)
    texts = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text").join(
        broadcast(sampled), "doc_id"
    )
    texts = aggregate_by(texts, ["text"], doc_id="min(doc_id)", label="max(label)")
    texts = aggregate_by(texts, ["doc_id"], example="max(struct(text, label))").select(
        "example.*"
    )
    return save(texts.withColumn("key", xxhash64("text")), "labelled-sample")
