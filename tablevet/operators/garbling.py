"""Detect decoding errors that occur when files in another encoding are read as UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.functions.text import REPLACEMENT_CHARACTER
from tablevet.operators.samples import count_with_samples
from tablevet.sources.base import TABLE
from tablevet.support.frames import aggregate_by


def summarize_decoding_errors(utf8_rows_df: DataFrame, limit: int) -> DataFrame:
    """Count rows with a replacement character per table, and sample the first affected cells."""
    invalid_cells_sql = (
        f"filter(cells, cell -> contains(cell, '{REPLACEMENT_CHARACTER}'))"
    )
    cells_df = utf8_rows_df.selectExpr(
        *TABLE, "row_seq", f"posexplode({invalid_cells_sql}) AS (at, cell)"
    )
    distinct_df = aggregate_by(
        cells_df,
        [*TABLE, "cell"],
        leads="count_if(at = 0)",
        first_seen="min(struct(row_seq, at))",
    )
    return count_with_samples(
        distinct_df,
        TABLE,
        "garbled",
        item="cell",
        order="first_seen",
        limit=limit,
        weight="leads",
    )
