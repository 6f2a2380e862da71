"""SQL expression builders for formatting percentages, statistics and messages."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_sql_list(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(map(quoted, values))


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half-even to two decimals, or 0 if it is undefined."""
    return f"coalesce(bround(try_divide(100D * ({numerator}), {denominator}), 2), 0D)"


def format_statistic(statistic: str) -> str:
    """Build SQL that rounds a statistic to four decimals for reporting."""
    return f"bround({statistic}, 4)"


def format_message(template: str) -> str:
    """Build SQL that replaces each ``{expression}`` in the template with its value for the row."""
    parts = []
    for literal, expression, _, _ in Formatter().parse(template):
        parts.append(quoted(literal))
        if expression:
            parts.append(f"string({expression})")
    return f"concat_ws('', {', '.join(parts)})"
