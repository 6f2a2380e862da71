"""Exposes named DataFrames, raw or typed, as a single dataset."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

from tablevet.sources.base import (
    CATALOG_SCHEMA,
    COLUMN,
    ROW_SCHEMA,
    SOURCE_SCHEMA,
    TableSet,
)
from tablevet.support.frames import create_local_df, union_all
from tablevet.support.threads import map_concurrently, locked_cached_property

logger = logging.getLogger(__name__)

TableInput = DataFrame | Callable[[], DataFrame]

# Exceptions that Spark raises when a table cannot be loaded or scanned.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Per-column metadata (one narrow row each) is broadcast up to this total column count.
_MAX_BROADCAST_COLUMNS = 50_000


@dataclass(frozen=True)
class _Table:
    """A table with positional column aliases and the SQL that casts each column to a string."""

    name: str
    frame: DataFrame | None = None
    row_seq: str = ""
    column_names: tuple[str, ...] = ()
    column_texts: tuple[str, ...] = ()
    failure: str | None = None


def _cast_to_string_sql(column: str, data_type: DataType) -> str:
    """Return SQL that converts a typed column to the string form used for profiling."""
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"to_json({column})"
    if isinstance(data_type, BinaryType):
        return f"hex({column})"
    if isinstance(data_type, TimestampType):
        # Use UTC, since the session time zone could map two instants to the same string.
        column = f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    return f"CAST({column} AS STRING)"


def _failed_table(name: str, error: Exception) -> _Table:
    cause = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    message = cause.strip().partition("\n")[0] or type(error).__name__
    logger.warning("Table %s is left out: %s", name, message)
    return _Table(name, failure=message)


def _load_table(name: str, table: TableInput, order_by: str | None) -> _Table:
    df = table if isinstance(table, DataFrame) else table()
    fields = {f"c{index}": field for index, field in enumerate(df.schema)}
    data_fields = {
        alias: field for alias, field in fields.items() if field.name != order_by
    }
    if not data_fields:
        raise ValueError("The table has no column to profile.")
    order_sql = next(
        (alias for alias in fields if alias not in data_fields),
        "monotonically_increasing_id()",
    )
    return _Table(
        name,
        df.toDF(*fields),
        row_seq=f"CAST({order_sql} AS BIGINT)",
        column_names=tuple(field.name for field in data_fields.values()),
        column_texts=tuple(
            _cast_to_string_sql(alias, field.dataType)
            for alias, field in data_fields.items()
        ),
    )


class DataFrameSource(TableSet):
    """A dataset backed by DataFrames. The catalog is built from their schemas without a scan."""

    def __init__(
        self, spark: SparkSession, tables: Sequence[_Table], scope: str
    ) -> None:
        self.spark = spark
        self.scope = scope
        self._tables = list(tables)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tables: Mapping[str, TableInput],
        order_by: str | None = "row_seq",
        scope: str = "dataset",
        skip_failing: bool = False,
    ) -> DataFrameSource:
        """Create a source from DataFrames or from functions that load them.

        ``order_by`` names an integer column that defines the row order and is not profiled; a
        table without it uses scan order. With ``skip_failing``, a table that cannot be loaded
        is recorded as unreadable instead of failing the run.
        """

        def open_table(name: str) -> _Table:
            try:
                return _load_table(name, tables[name], order_by)
            except (*SPARK_ERRORS, OSError, ValueError) as error:
                if not skip_failing:
                    raise
                return _failed_table(name, error)

        return cls(spark, map_concurrently(spark, open_table, tables), scope)

    @locked_cached_property
    def sources(self) -> DataFrame:
        rows = (
            {
                "scope": self.scope,
                "table_id": table_id,
                "table_name": table.name,
                "read_status": "error" if table.failure else "ok",
                "read_message": table.failure,
            }
            for table_id, table in enumerate(self._tables)
        )
        return create_local_df(self.spark, rows, SOURCE_SCHEMA)

    @locked_cached_property
    def catalog(self) -> DataFrame:
        rows = (
            {
                "scope": self.scope,
                "table_id": table_id,
                "table_name": table.name,
                "column_position": position,
                "column_name": column_name,
            }
            for table_id, table in enumerate(self._tables)
            for position, column_name in enumerate(table.column_names)
        )
        return create_local_df(self.spark, rows, CATALOG_SCHEMA)

    def rows(
        self, columns_df: DataFrame | None = None, keep_nulls: bool = False
    ) -> DataFrame:
        table_positions = self._positions(columns_df).items()
        scans = [
            self._scan(table_id, positions, keep_nulls)
            for table_id, positions in table_positions
        ]
        return (
            union_all(scans) if scans else create_local_df(self.spark, [], ROW_SCHEMA)
        )

    @property
    def has_small_catalog(self) -> bool:
        return (
            sum(len(table.column_names) for table in self._tables)
            <= _MAX_BROADCAST_COLUMNS
        )

    def attach(
        self,
        df: DataFrame,
        metadata_df: DataFrame,
        on: Sequence[str],
        row: str = "first_row",
    ) -> DataFrame:
        return df.join(self.small(metadata_df), list(on))

    def only(self, columns_df: DataFrame) -> DataFrameSource:
        """Return the dataset pruned to the given catalog rows, so other columns are never read."""
        positions = self._positions(columns_df)
        tables = [
            replace(
                table,
                column_names=tuple(
                    table.column_names[i] for i in positions.get(table_id, ())
                ),
                column_texts=tuple(
                    table.column_texts[i] for i in positions.get(table_id, ())
                ),
            )
            for table_id, table in enumerate(self._tables)
        ]
        return DataFrameSource(self.spark, tables, self.scope)

    def without_failing(self) -> DataFrameSource:
        """Scan each table separately and mark those that fail as unreadable."""
        positions = self._positions(None)

        def probe_table(table_id: int) -> _Table:
            try:
                if table_id in positions:
                    rows_df = self._scan(table_id, positions[table_id])
                    rows_df.write.format("noop").mode("append").save()
                return self._tables[table_id]
            except SPARK_ERRORS as error:
                return _failed_table(self._tables[table_id].name, error)

        tables = map_concurrently(self.spark, probe_table, range(len(self._tables)))
        return DataFrameSource(self.spark, tables, self.scope)

    def _positions(self, columns_df: DataFrame | None) -> dict[int, Sequence[int]]:
        """Return the column positions to read per table. Collects at most one row per column."""
        if columns_df is None:
            column_counts = enumerate(len(table.column_names) for table in self._tables)
            return {
                table_id: range(count) for table_id, count in column_counts if count
            }
        positions = defaultdict(list)
        for table_id, position in sorted(set(columns_df.select(*COLUMN).collect())):
            positions[table_id].append(position)
        return positions

    def _scan(
        self, table_id: int, positions: Collection[int], keep_nulls: bool = False
    ) -> DataFrame:
        table = self._tables[table_id]
        string_exprs = [
            expr if keep_nulls else f"coalesce({expr}, '')"
            for expr in table.column_texts
        ]
        cell_exprs = (
            string_exprs[i] if i in positions else "NULL"
            for i in range(max(positions) + 1)
        )
        return table.frame.selectExpr(
            f"{table_id}L AS table_id",
            f"{table.row_seq} AS row_seq",
            f"array({', '.join(cell_exprs)}) AS cells",
        )
