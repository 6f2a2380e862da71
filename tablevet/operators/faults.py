"""Data quality checks on individual values.

Each check is defined once, as a predicate on a described value. Profile counts, samples and flagged
cells all use the same predicate, which keeps them consistent.
"""

from __future__ import annotations

from dataclasses import dataclass

from tablevet.functions.shapes import timestamp_ntz_literal
from tablevet.settings import Settings

_IS_NONCONFORMING = """CASE
    WHEN expected_type IN ('integer', 'float') THEN kind NOT IN ('integer', 'float')
    WHEN expected_type IN ('date', 'datetime') THEN kind NOT IN ('date', 'datetime')
    WHEN expected_type = 'boolean' THEN kind != 'boolean'
    ELSE false END"""


@dataclass(frozen=True)
class ValueCheck:
    """A value-level data quality check.

    ``test`` is a SQL predicate that matches failing values. ``matters`` is a SQL predicate that
    selects the columns to sample failures from.
    """

    name: str
    test: str
    matters: str = "true"

    @property
    def count(self) -> str:
        """Name of the profile field that counts the failing cells."""
        return f"{self.name}_count"

    @property
    def is_sought(self) -> str:
        """Name of the profiled value field that marks whether this check applies to its column."""
        return f"seeks_{self.name}"

    @property
    def samples(self) -> str:
        """Name of the profile field that lists the first distinct failing values."""
        return f"{self.name}_samples"

    @property
    def cells(self) -> str:
        """Name of the profile field that lists the first failing cells, including duplicates."""
        return f"{self.name}_cells"


def build_value_checks(settings: Settings) -> dict[str, ValueCheck]:
    """Return all value checks, keyed by name."""
    checks = (
        ValueCheck("nonconforming", _IS_NONCONFORMING),
        ValueCheck(
            "repeated",
            "NOT is_missing AND frequency > 1",
            "is_id_like AND column_position = 0",
        ),
        ValueCheck("negative", "number < 0", "names_non_negative"),
        ValueCheck("non_fraction", "number NOT BETWEEN 0 AND 1", "names_fraction"),
        ValueCheck("invalid_date", "NOT is_missing AND moment IS NULL"),
        ValueCheck(
            "future_date",
            f"moment > {timestamp_ntz_literal(settings.as_of)}",
            "NOT names_plan",
        ),
        ValueCheck(
            "ancient_date",
            f"moment < {timestamp_ntz_literal(settings.earliest_plausible)}",
        ),
        ValueCheck("whitespace", "NOT is_missing AND unpadded IS NOT NULL"),
        ValueCheck("invalid_char", "is_garbled"),
    )
    return {check.name: check for check in checks}
