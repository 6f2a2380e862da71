"""Profile value format patterns, such as ``A 9.9`` for "EUR 12.50"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from tablevet.functions.text import is_missing_text, stripped
from tablevet.operators.numbering import with_row_number
from tablevet.operators.values import count_values
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, with_columns_no_inline, aggregate_by
from tablevet.support.scratch import materialize


def value_format(text: Column) -> Column:
    """Replace each run of ASCII digits with 9, and each run of Unicode letters and marks with A."""
    return regexp_replace(regexp_replace(text, "[0-9]++", "9"), r"[\p{L}\p{M}]++", "A")


def count_formats(tables: TableSet, settings: Settings) -> DataFrame:
    """Return the row count, percentage, rank and first example of every format in each column."""
    text = col("text")
    values = with_columns_no_inline(
        count_values(tables.cells()), text=stripped(col("raw_value"))
    )
    formats = aggregate_by(
        with_columns(
            values.where(~is_missing_text(text, settings)),
            value_format=value_format(text),
        ),
        [*COLUMN, "value_format"],
        row_count="sum(frequency)",
        first_seen="min(first_row)",
        example="min_by(raw_value, first_row)",
    )
    formats = with_columns(
        materialize(formats, "formats"), column=f"struct({', '.join(COLUMN)})"
    )
    totals = materialize(
        aggregate_by(formats, COLUMN, value_count="sum(row_count)"), "format-totals"
    )
    sort_keys = ("-row_count", "first_seen")
    ranked = with_row_number(
        formats, "column", sort_keys, "format_rank", settings.rows_per_task
    )
    return with_columns(
        ranked.join(totals, COLUMN), share_pct="100D * row_count / value_count"
    )
