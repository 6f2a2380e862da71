"""Read CSV files with different encodings, dialects and schemas as tables.

The input is a DataFrame with ``file_id``, ``folder`` and ``file_name``, plus either the file
contents in ``raw_bytes`` (a landing table) or ``size_bytes`` (a directory listing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tablevet.functions import delimited, encodings
from tablevet.functions.names import file_stem
from tablevet.settings import Settings
from tablevet.sources import audit
from tablevet.sources.base import TableSet
from tablevet.sources.blocks import audit_in_blocks, audit_landed_in_blocks
from tablevet.sources.listing import read_lines
from tablevet.support.frames import with_columns, spread, union_all
from tablevet.support.scratch import materialize
from tablevet.support.threads import locked_cached_property

IS_CSV = "endswith(file_name, '.csv')"

_MAX_UNSPLIT_BLOCKS = 4
_AUDIT_COLUMNS = (
    "encoding",
    "delimiter",
    "has_header",
    "row_count",
    "read_status",
    "read_message",
)
_BLOCK_COLUMNS = (
    "column_count",
    "column_names",
    "block_start",
    "records_before",
    "raw_bytes",
)


def _has_raw_bytes(files: DataFrame) -> bool:
    return "raw_bytes" in files.columns


def describe_files(files: DataFrame) -> DataFrame:
    """Add each file's ``table_name``, ``path`` and ``size_bytes``."""
    return with_columns(
        files,
        table_name=file_stem(col("file_name")),
        path="concat(folder, '/', file_name)",
        size_bytes=(
            "bigint(length(raw_bytes))" if _has_raw_bytes(files) else "size_bytes"
        ),
    )


def read_audited_blocks(files: DataFrame, settings: Settings) -> DataFrame:
    """Read files as record-aligned blocks, each with its file's audit results.

    Splitting takes several passes, so files no larger than a few blocks are left unsplit.
    """
    block_bytes = settings.block_bytes
    has_raw_bytes = _has_raw_bytes(files)
    files = describe_files(files)
    is_large = f"size_bytes > {_MAX_UNSPLIT_BLOCKS * block_bytes}"
    small_files = files.where(f"NOT {is_large}")
    large_files = files.where(is_large)
    if has_raw_bytes:
        whole_files = spread(small_files)
    else:
        whole_files = read_lines(
            with_columns(small_files, range_start="0L", range_stop="size_bytes")
        )
    block_dfs = [audit.audit_files(whole_files)]
    if not large_files.isEmpty():
        block_dfs.append(
            audit_landed_in_blocks(large_files, block_bytes)
            if has_raw_bytes
            else audit_in_blocks(large_files, read_lines, block_bytes)
        )
    columns = (
        "file_id",
        "folder",
        "file_name",
        "size_bytes",
        *_AUDIT_COLUMNS,
        *_BLOCK_COLUMNS,
    )
    return union_all(df.selectExpr(*columns) for df in block_dfs)


def get_file_audits(blocks: DataFrame) -> DataFrame:
    """Return one row per file with its names, size, dialect, columns and read status.

    ``blocks`` is the output of ``read_audited_blocks``.
    """
    return describe_files(blocks.where("block_start = 0").drop("raw_bytes"))


def split_blocks(blocks: DataFrame, encoding: str | None = None) -> DataFrame:
    """Return one row per data record of the readable files, numbered from 1 in ``row_seq``.

    ``fields`` holds the record as parsed, and ``cells`` pads short records with empty strings.
    """
    delimiter = col("delimiter")
    records_col = delimited.split_records(audit.block_text(encoding), delimiter)
    readable_blocks = blocks.where("read_status != 'error'")
    records_df = with_columns(
        readable_blocks.select("*", posexplode(records_col).alias("at", "record")),
        row_seq="records_before + at + IF(has_header, 0, 1)",
        fields=delimited.split_fields(col("record"), delimiter),
    )
    padded_fields = "concat(fields, array_repeat('', column_count - size(fields)))"
    return with_columns(records_df.where("row_seq > 0"), cells=padded_fields)


def _blocks_to_table_rows(blocks: DataFrame, encoding: str | None = None) -> DataFrame:
    return split_blocks(blocks, encoding).selectExpr(
        "file_id AS table_id", "row_seq", "cells"
    )


def scan_cells(
    files: DataFrame, encoding: str | None = None, settings: Settings | None = None
) -> DataFrame:
    """Return one row per data cell of every readable file, as untrimmed text.

    ``encoding`` overrides the detected encoding and can be any ASCII superset that Python supports.
    The detected dialect is kept, and undecodable bytes are replaced with U+FFFD.
    """
    blocks = read_audited_blocks(files, settings or Settings())
    if encoding:
        blocks = _transcode_blocks(blocks, encoding)
    cells = split_blocks(blocks).selectExpr(
        "file_id",
        "row_seq AS record_no",
        "posexplode(arrays_zip(column_names, cells)) AS (column_position, cell)",
    )
    return with_columns(
        cells, column_name="cell.column_names", cell_text="cell.cells"
    ).drop("cell")


def _transcode_blocks(blocks: DataFrame, encoding: str) -> DataFrame:
    """Transcode blocks from ``encoding`` to UTF-8 and re-parse their headers."""
    blocks = with_columns(
        blocks, raw_bytes=encodings.transcode_to_utf8(col("raw_bytes"), encoding)
    )
    blocks = materialize(
        with_columns(blocks.drop("column_names"), encoding="'UTF-8'"), "transcoded"
    )
    headers = audit.with_record_stats(blocks.where("records_before = 0")).where(
        "record_count > 0"
    )
    column_names_df = audit.with_column_names(headers).select("file_id", "column_names")
    return blocks.join(column_names_df, "file_id")


class CsvFiles(TableSet):
    """A collection of CSV files in which each file is a table and each folder is a scope."""

    def __init__(self, files: DataFrame, settings: Settings) -> None:
        self.spark = files.sparkSession
        self._files = files
        self._settings = settings

    @locked_cached_property
    def _blocks(self) -> DataFrame:
        return materialize(read_audited_blocks(self._files, self._settings), "blocks")

    @locked_cached_property
    def _audits(self) -> DataFrame:
        return with_columns(
            get_file_audits(self._blocks), scope="folder", table_id="file_id"
        )

    @locked_cached_property
    def sources(self) -> DataFrame:
        return self._audits.selectExpr(
            "scope",
            "table_id",
            "table_name",
            "file_name",
            "path",
            "size_bytes",
            *_AUDIT_COLUMNS,
        )

    @locked_cached_property
    def catalog(self) -> DataFrame:
        columns_sql = "posexplode(column_names) AS (column_position, column_name)"
        readable_files = self._audits.where("read_status != 'error'")
        return readable_files.selectExpr("scope", "table_id", "table_name", columns_sql)

    def rows(
        self, required_columns: DataFrame | None = None, keep_nulls: bool = False
    ) -> DataFrame:
        """Parse just the required files on each call; only the raw blocks are materialized."""
        if required_columns is None:
            return _blocks_to_table_rows(self._blocks)
        file_ids = required_columns.selectExpr("table_id AS file_id").distinct()
        return _blocks_to_table_rows(
            self._blocks.join(materialize(file_ids, "wanted"), "file_id", "left_semi")
        )

    def rows_as_utf8(self) -> DataFrame:
        return _blocks_to_table_rows(
            self._blocks.where("read_status = 'warning'"), "UTF-8"
        )

    def attach(
        self,
        df: DataFrame,
        metadata_df: DataFrame,
        on: Sequence[str],
        row: str = "first_row",
    ) -> DataFrame:
        """Join on a salted key, replicating the metadata once per row range of each file.

        The catalog grows with the number of files, so it may be too large to broadcast.
        """
        rows_per_task = self._settings.rows_per_task
        replicated_df = with_columns(
            metadata_df,
            row_slice=f"explode(sequence(0L, row_count DIV {rows_per_task}))",
        )
        salted_df = with_columns(df, row_slice=f"{row} DIV {rows_per_task}")
        return salted_df.join(replicated_df, [*on, "row_slice"]).drop("row_slice")
