"""Count and describe each column's distinct values, from which nearly all statistics are derived.

Counting cells by (table, column, value) is the only large shuffle in a profiling run. Map-side
partial aggregation reduces even a heavily skewed value to one row per task, and downstream pattern
matching runs once per distinct value instead of once per cell.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tablevet.functions.shapes import (
    detect_date_layout,
    to_timestamp_ntz,
    to_number,
    value_kind,
)
from tablevet.functions.text import is_garbled, is_missing_text, stripped
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN
from tablevet.support.frames import (
    Expression,
    with_columns,
    with_columns_no_inline,
    aggregate_by,
)

# The trimmed text of a ``describe_values`` row, stored only where it differs from the raw value.
TEXT = "coalesce(unpadded, raw_value)"

# A long value with many letters is always a string, never a number, date, null marker or boolean.
_IS_LONG_TEXT = (
    r"octet_length(raw_value) > 256 AND raw_value RLIKE r'\A(?:\P{L}*+\p{L}){64}'"
)


def hash_long_text(cells: DataFrame) -> DataFrame:
    """Replace long free-text values with the SHA-256 digest of the full text.

    Inferred types and distinct counts are preserved, so jobs that need only those can avoid
    shuffling large strings.
    """
    digest_sql = "concat('prose ', sha2(raw_value, 256))"
    return with_columns(
        cells, raw_value=f"IF({_IS_LONG_TEXT}, {digest_sql}, raw_value)"
    )


def count_values(cells: DataFrame) -> DataFrame:
    """Return one row per column and raw value, with its ``frequency`` and ``first_row``."""
    return aggregate_by(
        cells, [*COLUMN, "raw_value"], frequency="count(*)", first_row="min(row_seq)"
    )


def describe_values(
    values: DataFrame, settings: Settings, parse: str = "true"
) -> DataFrame:
    """Add the inferred type, parsed values and text properties of each ``raw_value``.

    ``kind`` is null for a missing value. ``date_format``, ``number`` and ``moment`` are null where
    they do not apply, and ``unpadded`` is null unless the value has leading or trailing whitespace.
    Where the SQL predicate ``parse`` is false, parsing is skipped, and ``kind`` and the parsed
    values are null.
    """
    text_columns, *dependent_groups = _build_descriptor_columns(settings, parse)
    described = with_columns_no_inline(values, **text_columns)
    for columns in dependent_groups:
        described = with_columns(described, **columns)
    return described.drop("text")


@lru_cache(maxsize=8)
def _build_descriptor_columns(
    settings: Settings, parse: str
) -> tuple[dict[str, Expression], ...]:
    """Build the descriptor column expressions, grouped in dependency order."""
    raw_value = col("raw_value")
    text = col("text")
    date_format = col("date_format")
    is_present = expr("NOT is_missing")
    should_parse = is_present & expr(parse)
    return (
        {"text": stripped(raw_value)},
        {"is_missing": is_missing_text(text, settings)},
        {"date_format": when(should_parse, detect_date_layout(text))},
        {"kind": when(should_parse, value_kind(text, date_format, settings))},
        {
            "number": to_number(text, expr("kind IN ('integer', 'float')")),
            "moment": to_timestamp_ntz(text, date_format),
            "text_length": "length(raw_value)",
            "unpadded": "nullif(text, raw_value)",
            "is_garbled": is_present & is_garbled(raw_value),
        },
    )


def count_spellings(values: DataFrame) -> DataFrame:
    """Merge non-missing values that differ only in surrounding whitespace into one ``spelling``."""
    return aggregate_by(
        values.where("NOT is_missing"),
        [*COLUMN, f"{TEXT} AS spelling"],
        frequency="sum(frequency)",
        first_row="min(first_row)",
    )
