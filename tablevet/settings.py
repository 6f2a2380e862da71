"""Immutable configuration of the keyword lists and thresholds used in a diagnosis."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time

SPEC_VERSION = "0.1"

# Points deducted from a table's quality score per issue, from highest to lowest severity.
SEVERITY_PENALTIES = {"critical": 25, "high": 10, "medium": 5, "low": 2, "info": 0}
SEVERITIES = tuple(SEVERITY_PENALTIES)

# Semantic roles of columns, and the data types that can be inferred for a single value.
ROLES = ("identifier", "foreign_key", "measure", "date", "category", "text", "flag")
KINDS = ("integer", "float", "boolean", "date", "datetime", "string")

Words = tuple[str, ...]


def _split_words(text: str) -> Words:
    return tuple(text.split())


def _start_of_today() -> datetime:
    return datetime.combine(date.today(), time())


@dataclass(frozen=True)
class Settings:
    """Missing-value tokens, column name hints and profiling thresholds."""

    # Reference timestamp for detecting future dates.
    as_of: datetime = field(default_factory=_start_of_today)
    # Dates before this timestamp are implausibly old.
    earliest_plausible: datetime = datetime(1900, 1, 1)

    # Tokens for missing and boolean values, matched after trimming and lowercasing.
    missing_tokens: Words = ("", "na", "n/a", "nan", "null", "none", "nil", "-", "?")
    boolean_tokens: Words = _split_words("true false yes no y n oui non t f")

    # Matched against the last word of a column name: identifiers, dates, float and integer
    # measures, dates that may be in the future, non-negative measures, and fractions from 0 to 1.
    id_words: Words = _split_words("id code key ref no num number")
    date_words: Words = _split_words("date datetime timestamp at dt")
    float_words: Words = _split_words(
        "price amount freight cost total discount salary revenue weight tax fee margin profit"
    )
    integer_words: Words = _split_words("quantity qty units stock count age year")
    planned_words: Words = _split_words(
        "required due expected planned expiry expiration"
    )
    non_negative_words: Words = _split_words(
        "price quantity qty freight amount cost total discount salary stock units weight fee age"
    )
    fraction_words: Words = _split_words("discount")

    # Matched against any word of a column name: references to another row, events that may not
    # have happened yet, and period start and end dates.
    reference_words: Words = _split_words(
        "reports parent manager ref owner supervisor boss"
    )
    event_words: Words = _split_words(
        "shipped delivered delivery closed end ended cancelled canceled returned paid completed "
        "resolved termination terminated left discontinued received"
    )
    start_words: Words = _split_words(
        "order start created creation begin open opened birth issue issued"
    )
    end_words: Words = _split_words(
        "shipped ship delivered delivery end closed required due return returned received hire paid"
    )

    # Minimum percentage of a column's values that must share a type for it to be the expected type.
    dominant_type_pct: int = 90
    # A text column is categorical if its percentage of distinct values is below this threshold.
    category_unique_pct: int = 80
    # Percentage of a column's distinct values a key must contain to infer a foreign key by value.
    link_containment_pct: int = 80
    # Nulls in a self-referencing key are treated as hierarchy roots up to this percentage of rows.
    hierarchy_root_pct: int = 5
    # Minimum percentages of missing values for high and medium severity.
    high_missing_pct: int = 50
    medium_missing_pct: int = 5
    # Interquartile range (IQR) multiplier for the outlier fences.
    fence_factor: float = 1.5

    # Maximum length of sample and example lists, and of the value lists in a review digest.
    sample_size: int = 5
    digest_size: int = 80
    # Maximum number of issues in the priority list.
    priority_size: int = 25
    # Maximum columns searched for a composite key (None for all), and maximum pairs reported.
    composite_columns: int | None = 10
    composite_keys: int = 3
    # Maximum column cardinality for typo detection, which targets labels. None checks all text
    # columns. Reports list the columns skipped because of this limit or ``composite_columns``.
    typo_vocabulary: int | None = 300
    # Minimum length and similarity for values to count as near-duplicates.
    similar_min_length: int = 4
    similarity_pct: int = 90

    # Maximum rows of a group, and bytes of a file, processed as one chunk. Larger inputs are
    # split first, so these settings affect execution but never the results.
    rows_per_task: int = 250_000
    block_bytes: int = 4 << 20
    # Also execution-only: a value is joined directly only if at most this many keys contain it.
    few_keys: int = 32
