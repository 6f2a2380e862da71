"""Parsing for delimited text with a per-row delimiter.

Spark's CSV reader supports one dialect and one schema per scan, which would require a job per file
in a landing zone. These expressions read the delimiter from a column instead.

A field that starts with a double quote extends to its closing quote and may contain delimiters,
line breaks and doubled quotes. Text after the closing quote is part of the same field. All other
quotes are literal. Records end at LF, CRLF or CR, and empty lines are skipped. All regex
quantifiers are possessive, so matching takes linear time and constant stack space on any input.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    contains,
    endswith,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
    zip_with,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In these patterns, D is a placeholder for the delimiter.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"(?<![^D\r\n]"){_INSIDE_QUOTES}"?+'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|")++'
_FIELD = rf'[D](?:"({_INSIDE_QUOTES})"?+)?+([^D]*+)'


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("D"), delimiter)


def _mask_quoted_fields(text: Column, delimiter: Column) -> Column:
    return regexp_replace(text, _build_pattern(_QUOTED, delimiter), lit("q"))


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into records without parsing their fields."""
    return regexp_extract_all(text, _build_pattern(_RECORD, delimiter), 0)


def split_records_with_line_breaks(text: Column, delimiter: Column) -> Column:
    """Split text into records, preserving each record's leading line breaks."""
    return regexp_extract_all(
        text, _build_pattern(rf"\G[\r\n]*+{_RECORD}", delimiter), 0
    )


def first_record(text: Column, delimiter: Column) -> Column:
    """Return the first record in the text, or null if there is none."""
    return regexp_substr(text, _build_pattern(_RECORD, delimiter))


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    prefixed = concat(delimiter, record)
    field_pattern = _build_pattern(_FIELD, delimiter)
    unquoted_fields = zip_with(
        regexp_extract_all(prefixed, field_pattern, 1),
        regexp_extract_all(prefixed, field_pattern, 2),
        lambda quoted, suffix: concat(replace(quoted, lit('""'), lit('"')), suffix),
    )
    plain_fields = split(record, _build_pattern(r"\D", delimiter), -1)
    return when(contains(record, lit('"')), unquoted_fields).otherwise(plain_fields)


def count_fields(text: Column, delimiter: Column) -> Column:
    """Count the fields in each record without materializing them."""
    lines = regexp_extract_all(
        _mask_quoted_fields(text, delimiter), lit(r"[^\r\n]++"), 0
    )
    return transform(
        lines,
        lambda line: octet_length(line) - octet_length(replace(line, delimiter)) + 1,
    )


def ends_inside_quotes(text: Column, delimiter: Column) -> Column:
    """Check whether the text ends in an unclosed quoted field that would consume a line break."""
    line_break = lit("\n")
    return ~endswith(
        _mask_quoted_fields(concat(text, line_break), delimiter), line_break
    )


def detect_quote_state(raw: Column, delimiter: Column, may_have_bom: Column) -> Column:
    """Compute the final quote state of a large, line-aligned block for both initial states.

    If the block starts outside quotes, ``opens`` indicates whether it ends inside a quoted field.
    If it starts inside quotes, ``stays_open`` indicates the same, and its first ``rest_of_record``
    bytes complete the current record.
    """

    def scan_block(block: bytes, sep: str, is_first: bool) -> dict:
        quoted, record = (
            re.compile(x.replace("D", re.escape(sep))) for x in (_QUOTED, _RECORD)
        )
        text = block.decode("utf-8-sig" if is_first else "utf-8", "replace")
        quote_prefixed = '"' + block.decode("latin1")
        return {
            "opens": not quoted.sub("q", text + "\n").endswith("\n"),
            "stays_open": not quoted.sub("q", quote_prefixed + "\n").endswith("\n"),
            "rest_of_record": record.match(quote_prefixed).end(),
            "has_text": re.search(r"[^\r\n]", text) is not None,
        }

    @arrow_udf(
        "opens boolean, stays_open boolean, rest_of_record int, has_text boolean"
    )
    def scan_blocks(
        blocks: pa.Array, delimiters: pa.Array, bom_flags: pa.Array
    ) -> pa.Array:
        rows = zip(blocks, delimiters, bom_flags, strict=True)
        return pa.array([scan_block(*(cell.as_py() for cell in row)) for row in rows])

    return scan_blocks(raw, delimiter, may_have_bom)


def split_columns(text: bytes, delimiter: str, num_columns: int) -> pa.Table | None:
    """Parse complete UTF-8 records into a table, or return None on a field count mismatch.

    For ASCII delimiters, Arrow's parser follows the same grammar as this module's regexes.
    """
    names = list(map(str, range(num_columns)))
    # Prepend a line break so a leading U+FEFF is not treated as a byte order mark.
    lines = b"\n" + text + b"\n"
    try:
        return csv.read_csv(
            pa.BufferReader(lines),
            csv.ReadOptions(
                column_names=names, block_size=len(lines) + 1, use_threads=False
            ),
            csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()), check_utf8=False
            ),
        )
    except pa.ArrowInvalid:
        return None
