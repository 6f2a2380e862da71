"""Detection of rows whose end date precedes their start date."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablevet.functions.shapes import detect_date_layout, to_iso_date, to_timestamp_ntz
from tablevet.functions.text import stripped
from tablevet.operators.samples import count_with_samples
from tablevet.sources.base import TABLE, TableSet
from tablevet.support.frames import with_columns, with_columns_no_inline

_SIDES = ("start", "end")


def find_reversed_periods(
    tables: TableSet, profiles: DataFrame, max_samples: int
) -> DataFrame:
    """Count rows that end before they start per date column pair, keeping the first as samples."""
    start_cols, end_cols = (
        profiles.where(f"is_temporal AND names_{side}").selectExpr(
            *TABLE,
            "row_count",
            f"column_position AS {side}_at",
            f"column_name AS {side}_name",
        )
        for side in _SIDES
    )
    pairs = start_cols.join(end_cols.drop("row_count"), TABLE).where(
        "start_at != end_at"
    )
    required_cols = pairs.selectExpr(
        *TABLE, "explode(array(start_at, end_at)) AS column_position"
    )
    periods = with_columns(
        tables.attach(tables.rows(required_cols), pairs, TABLE, row="row_seq"),
        **{f"{side}_raw": f"get(cells, {side}_at)" for side in _SIDES},
    )
    text_exprs, may_be_reversed, format_exprs, is_reversed = _build_date_comparisons()
    candidates = with_columns_no_inline(periods, **text_exprs).where(may_be_reversed)
    return count_with_samples(
        with_columns_no_inline(candidates, **format_exprs).where(is_reversed),
        [*TABLE, "row_count", "start_name", "end_name"],
        "reversed",
        item="array(start_raw, end_raw)",
        order="row_seq",
        limit=max_samples,
    )


@cache
def _build_date_comparisons() -> (
    tuple[dict[str, Column], Column, dict[str, Column], Column]
):
    """Build a string prefilter and an exact timestamp comparison, each with its input columns.

    Most periods end on a later day, so the prefilter excludes them without parsing.
    """
    start = col("start_text")
    end = col("end_text")
    return (
        {f"{side}_text": stripped(col(f"{side}_raw")) for side in _SIDES},
        to_iso_date(end) <= to_iso_date(start),
        {
            "start_layout": detect_date_layout(start),
            "end_layout": detect_date_layout(end),
        },
        to_timestamp_ntz(end, col("end_layout"))
        < to_timestamp_ntz(start, col("start_layout")),
    )
