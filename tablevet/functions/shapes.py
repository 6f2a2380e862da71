"""Detect and parse numbers, booleans and dates in trimmed strings.

Spark's casts are too lenient on their own (``1d`` casts to a double, ``2020`` to a timestamp), so
every conversion validates the format first.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    contains,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    rlike,
    startswith,
    substring,
    when,
)

from tablevet.settings import Settings

_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Labels for the supported date layouts, and the regexes that together match them.
DATETIME_LAYOUT = "YYYY-MM-DD hh:mm:ss"
DAY_LAYOUTS = ("YYYY-MM-DD", "YYYY/MM/DD", "DD/MM/YYYY", "DD-MM-YYYY", "DD.MM.YYYY")
DATE_LAYOUTS = (*DAY_LAYOUTS, DATETIME_LAYOUT)
_DATE_PATTERNS = (
    r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d++)?)?Z?)?",
    r"\d{4}/\d{2}/\d{2}",
    r"\d{2}([-/.])\d{2}\1\d{4}",
)


def _matches(text: Column, pattern: str) -> Column:
    """Check for a full match. Numbers and dates sort before ``:``, so most words skip the regex."""
    return (text < ":") & rlike(text, lit(rf"\A(?:{pattern})\z"))


def detect_date_layout(text: Column) -> Column:
    """Return the date layout label, or null. Only the format is checked, so 2020-13-45 matches."""
    length = octet_length(text)
    date_length = len(DAY_LAYOUTS[0])
    label = when(length > date_length, DATETIME_LAYOUT)
    for layout in DAY_LAYOUTS:
        sep_idx = 4 if layout.startswith("YYYY") else 2
        label = label.when(
            startswith(substring(text, sep_idx + 1, 1), lit(layout[sep_idx])), layout
        )
    return when(
        (length >= date_length) & _matches(text, "|".join(_DATE_PATTERNS)), label
    )


def value_kind(text: Column, layout: Column, settings: Settings) -> Column:
    """Infer the type of a value: integer, float, boolean, date, datetime or string."""
    is_integer = ~(contains(text, lit(".")) | contains(lower(text), lit("e")))
    return (
        when(layout == DATETIME_LAYOUT, "datetime")
        .when(isnotnull(layout), "date")
        .when(_matches(text, _NUMBER), when(is_integer, "integer").otherwise("float"))
        .when(lower(text).isin(*settings.boolean_tokens), "boolean")
        .otherwise("string")
    )


def is_number(text: Column) -> Column:
    """Return whether ``to_number`` can parse the text."""
    return _matches(text, _NUMBER) & (F.abs(text.try_cast("double")) < math.inf)


def to_number(text: Column, is_numeric: Column | None = None) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or on overflow.

    Pass ``is_numeric`` to skip the format check when its result is already known.
    """
    is_numeric = _matches(text, _NUMBER) if is_numeric is None else is_numeric
    number = when(is_numeric, text.try_cast("double"))
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def to_iso_date(text: Column) -> Column:
    """Reformat a date in any supported layout as sortable YYYY-MM-DD, without validating it."""

    def build_iso_date(year_pos: int, month_pos: int, day_pos: int) -> Column:
        parts = (
            substring(text, year_pos, 4),
            substring(text, month_pos, 2),
            substring(text, day_pos, 2),
        )
        return concat_ws("-", *parts)

    is_day_first = substring(text, 3, 1) < "0"
    return when(is_day_first, build_iso_date(7, 4, 1)).otherwise(
        build_iso_date(1, 6, 9)
    )


def to_timestamp_ntz(text: Column, layout: Column) -> Column:
    """Parse text in the given layout as TIMESTAMP_NTZ; return null for an invalid date or time.

    Dates are never read month-first, a trailing ``Z`` is ignored, and years range from 1 to 9999.
    """
    iso = when(layout == DATETIME_LAYOUT, replace(text, lit("Z")))
    iso = iso.when(isnotnull(layout), to_iso_date(text))
    lower_bound = expr("TIMESTAMP_NTZ '0000-12-31 23:59:59.999999'")
    return nullif(greatest(iso.try_cast("timestamp_ntz"), lower_bound), lower_bound)


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Format a Python datetime as a SQL literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
