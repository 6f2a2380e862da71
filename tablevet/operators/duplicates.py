"""Detect rows that are identical in every column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.operators.samples import count_with_samples
from tablevet.sources.base import TABLE
from tablevet.support.frames import aggregate_by


def find_duplicate_groups(rows_df: DataFrame) -> DataFrame:
    """Return one row per group of duplicate rows, with its ``cells`` and ``copy_count``.

    Rows are grouped by their full content, so hash collisions cannot cause false matches. Map-side
    aggregation prevents skew, even when a single duplicated row makes up a third of a table.
    """
    groups_df = aggregate_by(
        rows_df,
        [*TABLE, "cells"],
        first_row_seq="min(row_seq)",
        last_row_seq="max(row_seq)",
        copy_count="count(*)",
    )
    return groups_df.where("copy_count > 1")


def summarize_duplicates(groups_df: DataFrame, limit: int) -> DataFrame:
    """Return the redundant row count and first duplicated rows for each table with duplicates."""
    return count_with_samples(
        groups_df,
        TABLE,
        "duplicate_row",
        item="cells",
        order="first_row_seq",
        limit=limit,
        weight="copy_count - 1",
    )
