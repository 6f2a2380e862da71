"""String helpers for trimming, normalising keys and detecting missing values or bad encodings."""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    contains,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rlike,
    substring,
    when,
)

from tablevet.settings import Settings
from tablevet.support.frames import with_columns_no_inline

# Unicode White_Space plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
# The replacement character, or a two-byte UTF-8 sequence decoded as Latin-1.
_MOJIBAKE_PATTERN = rf"{REPLACEMENT_CHARACTER}|[\xc3\xc2][\x80-\xbf]"


def stripped(raw: Column) -> Column:
    """Trim leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    # Fast path: most values start and end with visible ASCII, which is much cheaper to check.
    last_char = substring(raw, -1, 1)
    is_trimmed = (least(raw, last_char) >= "!") & (greatest(raw, last_char) < "\x7f")
    return when(is_trimmed, raw).otherwise(btrim(raw, lit(WHITESPACE)))


def is_missing_text(text: Column, settings: Settings) -> Column:
    """Return whether an already trimmed value is null or a missing-value token."""
    return isnull(text) | lower(text).isin(*settings.missing_tokens)


def is_missing(raw: Column, settings: Settings) -> Column:
    """Return whether a raw value is null or, once trimmed and lowercased, a missing-value token."""
    text = lower(btrim(raw, lit(WHITESPACE)))
    missing = isnull(raw) | text.isin(*settings.missing_tokens)
    if any(token[:1].isdigit() for token in settings.missing_tokens):
        return missing
    # Fast path: most values start with a digit, so a range check avoids trimming them.
    return when((raw >= "0") & (raw < ":"), False).otherwise(missing)


def normalize_key(text: Column) -> Column:
    """Normalise a trimmed key for comparison by dropping ``.0``, ``.00``, etc. from integers."""
    integer_text = regexp_replace(text, r"\A([+-]?[0-9]++)\.0++\z", "$1")
    return when(contains(text, lit(".0")), integer_text).otherwise(text)


def with_normalized_keys(
    df: DataFrame, settings: Settings, /, **raw_cols: Column
) -> DataFrame:
    """Add a normalised key column for each keyword argument. Missing values become null."""
    trimmed_cols = {
        name: stripped(raw.cast("string")) for name, raw in raw_cols.items()
    }
    result_df = with_columns_no_inline(
        df, **{f"_{name}_text": text for name, text in trimmed_cols.items()}
    )
    for name in raw_cols:
        text = col(f"_{name}_text")
        key = when(~is_missing_text(text, settings), normalize_key(text))
        result_df = result_df.withColumn(name, key).drop(text)
    return result_df


def is_garbled(raw: Column) -> Column:
    """Return whether the value appears to have been decoded with the wrong encoding."""
    return (octet_length(raw) > length(raw)) & rlike(raw, lit(_MOJIBAKE_PATTERN))


@cache
def _digit_class() -> str:
    return "[" + "".join(filter(str.isdigit, map(chr, range(sys.maxunicode + 1)))) + "]"


def has_digit(text: Column) -> Column:
    """Return whether the text contains a Unicode digit, including superscript and circled ones."""
    return rlike(text, lit(rf"[0-9]|(?=[^\x00-\x7f]){_digit_class()}"))
