"""Finds malformed records that make a landed file unreadable or are silently padded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablevet.functions import delimited
from tablevet.sources import audit
from tablevet.support.frames import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    spread,
)

_FILE_KEYS = ["file_id", "folder", "file_name"]


def find_malformed_records(landed_df: DataFrame) -> DataFrame:
    """Return records with an unclosed quote or a different field count than the file's first.

    ``line_no`` is the line that the record starts on. Well-formed files are filtered out before
    splitting. Only malformed records and those that shift later line numbers are shuffled.
    """
    text = col("text")
    delimiter = col("delimiter")
    files_df = audit.with_delimiter(audit.with_encoding(spread(landed_df)))
    files_df = with_columns_no_inline(
        with_columns(files_df, block_start="0L"), text=audit.block_text()
    )
    files_df = with_columns_no_inline(
        files_df,
        widths=delimited.count_fields(text, delimiter),
        ends_open=delimited.ends_inside_quotes(text, delimiter),
    ).where("ends_open OR array_min(widths) < array_max(widths)")
    files_df = with_columns_no_inline(
        files_df,
        spaced=delimited.split_records_with_line_breaks(text, delimiter),
        expected_fields="widths[0]",
        open_at="IF(ends_open, size(widths) - 1, NULL)",
    )
    records_df = with_columns(
        files_df.selectExpr(
            *_FILE_KEYS,
            "expected_fields",
            "open_at",
            "posexplode(arrays_zip(spaced, widths)) AS (at, r)",
        ),
        record_text=r"ltrim('\r\n', r.spaced)",
        fault="""CASE WHEN at = open_at THEN 'open_quote'
            WHEN r.widths > expected_fields THEN 'extra_fields'
            WHEN r.widths < expected_fields THEN 'short_record' END""",
    )
    # A record normally follows one line break and contains none; extras shift later line numbers.
    break_count_sql = r"regexp_count({}, '\r\n?|\n')".format
    flagged_df = records_df.selectExpr(
        *_FILE_KEYS,
        "at",
        "fault",
        "expected_fields",
        "r.widths AS found_fields",
        "nvl2(fault, record_text, NULL) AS record_text",
        f"{break_count_sql('r.spaced')} - int(at > 0) AS shift",
    ).where("fault IS NOT NULL OR shift > 0")
    cumulative_shift_sql = "sum(shift) OVER (PARTITION BY file_id ORDER BY at)"
    return select_columns(
        flagged_df,
        "file_id folder file_name line_no fault expected_fields found_fields record_text",
        line_no=f"1 + at + {cumulative_shift_sql} - {break_count_sql('record_text')}",
    ).where("fault IS NOT NULL")
