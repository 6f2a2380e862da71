"""Cell-level conversions for a cleaning stage. They never shuffle or fail on invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, expr, when

from tablevet.functions.text import is_missing
from tablevet.operators.values import describe_values
from tablevet.settings import Settings
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import quoted_col, with_columns


def mark_missing(
    df: DataFrame, settings: Settings, order_by: str = "row_seq"
) -> DataFrame:
    """Add ``missing_columns`` (column names in schema order) and ``missing_count`` to each row."""
    missing_exprs = (
        when(is_missing(quoted_col(name).cast("string"), settings), name)
        for name in df.columns
        if name != order_by
    )
    flagged = with_columns(
        df, missing_columns=array_except(array(*missing_exprs), expr("array(NULL)"))
    )
    return with_columns(flagged, missing_count="size(missing_columns)")


def convert_cells(tables: DataFrameSource, settings: Settings) -> DataFrame:
    """Return one row per cell with its parsed ``moment``, ``number`` and numeric parse status."""
    return with_columns(
        tables.named(describe_values(tables.cells(), settings)),
        parse_status="IF(number IS NOT NULL, 'number', IF(is_missing, 'missing', 'invalid'))",
    )
