"""Compact table summaries (digests) used as input for review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.operators.samples import get_first_distinct_values
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, collect_sorted_sql, aggregate_by

_IS_TEXT_OR_CATEGORY = "semantic_role IN ('category', 'text')"
DIGEST_FIELDS = (
    "semantic_role",
    "expected_type",
    "null_count",
    "distinct_count",
    "sample_values",
    "distinct_values",
    "range_min",
    "range_max",
)


def column_digests(
    tables: TableSet, values: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Add numeric ranges to profiles, plus the first distinct values of category and text columns."""
    text_cols = (
        profiles.where(_IS_TEXT_OR_CATEGORY).select(*COLUMN, "row_count").distinct()
    )
    first_values = get_first_distinct_values(
        tables.attach(values, text_cols, COLUMN), settings.digest_size, "firsts"
    )
    return with_columns(
        profiles.join(first_values, COLUMN, "left"),
        distinct_values=f"IF({_IS_TEXT_OR_CATEGORY}, coalesce(firsts, array()), NULL)",
        range_min="min_value",
        range_max="max_value",
    )


def table_digests(digests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one row per table with its ordered column digests and its dataset's business context."""
    digest_sql = f"struct(column_name, {', '.join(DIGEST_FIELDS)})"
    per_table = aggregate_by(
        digests,
        ["dataset", "table_id", "table_name", "row_count"],
        columns=collect_sorted_sql(digest_sql, "column_position"),
    )
    return per_table.join(
        datasets.select("dataset", "business_context"), "dataset"
    ).drop("table_id")
