"""Detect the encoding and CSV dialect of unknown files and check that they can be parsed.

Each step adds columns to a DataFrame with ``raw_bytes``. No step shuffles or leaves the JVM, so all
work on both batch and streaming DataFrames, and a malformed file cannot affect another file's row.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    expr,
    length,
    lit,
    substring,
    transform,
    when,
    zip_with,
)

from tablevet.functions import delimited, encodings
from tablevet.functions.formats import quoted, format_sql_list, format_message
from tablevet.functions.shapes import is_number
from tablevet.functions.text import stripped
from tablevet.support.frames import with_columns, with_columns_no_inline

# Candidate delimiters, in order of preference.
DELIMITERS = (",", "\t", ";", "|")
# Sample sizes: leading bytes for dialect detection, records after the first for header detection.
HEAD_BYTES = 20_000
HEADER_SAMPLE_RECORDS = 21

_READ_ERROR_SQL = f"""CASE
    WHEN record_count = 0 THEN 'The file holds no record.'
    WHEN ends_open THEN 'The file ends inside a quoted field.'
    WHEN most_fields > size(first_fields) THEN
        {format_message("A record has {most_fields} fields, but the first has {size(first_fields)}.")}
    END"""


def audit_files(files: DataFrame) -> DataFrame:
    """Run all audit steps on whole files. Each output row is a block of records, ready to split."""
    blocks = with_columns(
        with_dialect(with_encoding(files)), block_start="0L", records_before="0L"
    )
    return with_column_names(with_status(with_record_stats(blocks)))


def with_encoding(files: DataFrame) -> DataFrame:
    """Add the ``encoding`` inferred from each file's full contents."""
    encoding_flags, encoding = _build_encoding_columns()
    return with_columns(
        with_columns_no_inline(files, byte_traits=encoding_flags), encoding=encoding
    )


@cache
def _build_encoding_columns() -> tuple[Column, Column]:
    return encodings.detect_encoding_flags(col("raw_bytes")), encodings.infer_encoding(
        col("byte_traits")
    )


@cache
def _build_head_columns() -> tuple[Column, dict[str, Column]]:
    """Build columns for the decoded sample and its field counts for each delimiter it contains."""
    head = col("head")
    field_counts = {
        f"widths_{rank}": when(
            contains(head, delimiter), delimited.count_fields(head, delimiter)
        )
        for rank, delimiter in enumerate(map(lit, DELIMITERS))
    }
    head_bytes = substring("raw_bytes", 1, HEAD_BYTES)
    return encodings.decode_bytes(head_bytes, col("encoding"), lit(True)), field_counts


def with_delimiter(files: DataFrame) -> DataFrame:
    """Add the ``delimiter`` that gives the most sampled records the same field count as the first.

    Ties go to the higher field count. If no candidate splits the first record, fall back to a comma
    and set ``is_default``.
    """
    head, field_counts = _build_head_columns()
    files = with_columns_no_inline(files, head=head)
    scores_sql = ", ".join(
        f"""IF(get({name}, 0) > 1, named_struct(
            'steady', size(filter({name}, width -> width = {name}[0])), 'fields', {name}[0],
            'preference', -{rank}, 'delimiter', {quoted(DELIMITERS[rank])}), NULL)"""
        for rank, name in enumerate(field_counts)
    )
    scored_df = with_columns_no_inline(
        with_columns_no_inline(files, **field_counts),
        sniffed=f"greatest({scores_sql}).delimiter",
    )
    return with_columns(
        scored_df, delimiter="coalesce(sniffed, ',')", is_default="sniffed IS NULL"
    ).drop("sniffed", *field_counts)


def with_dialect(files: DataFrame) -> DataFrame:
    """Add the ``delimiter`` and ``has_header`` columns.

    Each column whose sampled values are all numeric, or all strings of the same length, votes for a
    header if the first record breaks that pattern and against otherwise. A tie means no header.
    """
    files = with_columns_no_inline(
        with_delimiter(files), patterns=_build_cell_patterns()
    )
    files = with_columns_no_inline(
        files,
        witnesses="filter(patterns, (row, at) -> at > 0 AND size(row) = size(patterns[0]))",
    )
    votes_sql = """transform(get(patterns, 0), (first, at) -> CASE
        WHEN size(witnesses) = 0 THEN 1
        WHEN exists(witnesses, row -> row[at] != witnesses[0][at]) THEN 0
        WHEN first = witnesses[0][at] THEN -1
        ELSE 1 END)"""
    has_header = (
        f"is_default OR aggregate({votes_sql}, 0, (total, vote) -> total + vote) > 0"
    )
    return with_columns_no_inline(files, has_header=has_header).drop(
        "head", "patterns", "witnesses"
    )


@cache
def _build_cell_patterns() -> Column:
    """Map each cell in the sampled records to its length, or to -1 if it is numeric."""
    delimiter = col("delimiter")

    def to_patterns(cells: Column) -> Column:
        return zip_with(
            cells,
            transform(cells, stripped),
            lambda cell, trimmed: when(is_number(trimmed), -1).otherwise(length(cell)),
        )

    records = F.slice(
        delimited.split_records(col("head"), delimiter), 1, 1 + HEADER_SAMPLE_RECORDS
    )
    fields = transform(
        records, lambda record: delimited.split_fields(record, delimiter)
    )
    return transform(fields, to_patterns)


@cache
def block_text(encoding: str | None = None) -> Column:
    """Decode the block at ``block_start`` using ``encoding``, or the detected one by default."""
    encoding_col = lit(encoding) if encoding else col("encoding")
    return encodings.decode_bytes(
        col("raw_bytes"), encoding_col, expr("block_start = 0")
    )


def with_record_stats(blocks: DataFrame) -> DataFrame:
    """Add each block's record count, maximum field count, first record and unclosed-quote flag."""
    stats_columns, first_fields = _build_record_stats_columns()
    return with_columns_no_inline(
        with_columns_no_inline(
            with_columns_no_inline(blocks, text=block_text()), **stats_columns
        ),
        record_count="bigint(size(widths))",
        most_fields="array_max(widths)",
        first_fields=first_fields,
    ).drop("text", "widths", "first_record")


@cache
def _build_record_stats_columns() -> tuple[dict[str, Column], Column]:
    text = col("text")
    delimiter = col("delimiter")
    stats_columns = {
        "widths": delimited.count_fields(text, delimiter),
        "first_record": delimited.first_record(text, delimiter),
        "ends_open": delimited.ends_inside_quotes(text, delimiter),
    }
    return stats_columns, delimited.split_fields(col("first_record"), delimiter)


def with_status(files: DataFrame) -> DataFrame:
    """Add ``read_status``: ``error`` if unreadable, ``warning`` if not UTF-8, otherwise ``ok``.

    ``files`` must already have record stats.
    """
    failure_sql = "read_failure" if "read_failure" in files.columns else "NULL"
    is_utf8 = f"encoding IN ({format_sql_list(encodings.UTF8_COMPATIBLE)})"
    warning_sql = format_message("The file is encoded as {encoding}, not as UTF-8.")
    return with_columns(
        with_columns(files, fault=f"coalesce({failure_sql}, {_READ_ERROR_SQL})"),
        read_status=f"IF(fault IS NULL, IF({is_utf8}, 'ok', 'warning'), 'error')",
        read_message=f"coalesce(fault, IF({is_utf8}, NULL, {warning_sql}))",
        row_count="IF(fault IS NULL, record_count - int(has_header), NULL)",
        column_count="IF(fault IS NULL, size(first_fields), NULL)",
    ).drop("fault")


def with_column_names(files: DataFrame) -> DataFrame:
    """Add ``column_names``, naming blank headers by position and numbering duplicates."""
    named_df = with_columns_no_inline(
        files,
        names="""transform(first_fields, (field, at) -> CASE
            WHEN NOT has_header THEN concat('col_', at)
            WHEN field = '' THEN concat('Unnamed: ', at)
            ELSE field END)""",
    )
    prior_occurrences = "at - size(array_remove(slice(names, 1, at), name))"
    deduplicated_names = f"""transform(names, (name, at) ->
        IF(array_position(names, name) > at, name, concat(name, '.', {prior_occurrences})))"""
    all_unique = "size(array_distinct(names)) = size(names)"
    return with_columns_no_inline(
        named_df, column_names=f"IF({all_unique}, names, {deduplicated_names})"
    ).drop("names")
