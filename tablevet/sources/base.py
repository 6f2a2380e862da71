"""The common input interface and schemas used by all operators."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TABLE = ["table_id"]
COLUMN = ["table_id", "column_position"]

SOURCE_SCHEMA = (
    "scope string, table_id bigint, table_name string, file_name string, path string, "
    "size_bytes bigint, encoding string, delimiter string, has_header boolean, "
    "row_count bigint, read_status string, read_message string"
)
CATALOG_SCHEMA = "scope string, table_id bigint, table_name string, column_position int, column_name string"
ROW_SCHEMA = "table_id bigint, row_seq bigint, cells array<string>"


class TableSet(ABC):
    """A collection of tables with different schemas, combined into shared DataFrames.

    This lets one Spark job process all tables, whether a few huge ones or millions of small ones.
    Tables with the same ``scope`` belong together and may reference each other.
    """

    spark: SparkSession

    @property
    @abstractmethod
    def sources(self) -> DataFrame:
        """One row per table, readable or not, in ``SOURCE_SCHEMA``."""

    @property
    @abstractmethod
    def catalog(self) -> DataFrame:
        """One row per column of a readable table, in ``CATALOG_SCHEMA``."""

    @abstractmethod
    def rows(
        self, required_columns: DataFrame | None = None, keep_nulls: bool = False
    ) -> DataFrame:
        """Return the rows of the readable tables in ``ROW_SCHEMA``; ``row_seq`` gives their order.

        Null cells are read as empty strings, as in a file, unless ``keep_nulls`` is set.
        ``required_columns`` is a pruning hint listing the columns the caller needs. A source may
        use it to leave other cells null and skip tables, or may ignore it.
        """

    @abstractmethod
    def attach(
        self,
        df: DataFrame,
        metadata_df: DataFrame,
        on: Sequence[str],
        row: str = "first_row",
    ) -> DataFrame:
        """Join per-table or per-column ``metadata_df`` to row-level ``df`` without join key skew.

        ``row`` names the column of ``df`` that holds a ``row_seq``. ``metadata_df`` must include
        each table's ``row_count``.
        """

    @property
    def has_small_catalog(self) -> bool:
        """Whether the number of columns is known to be small, regardless of data volume."""
        return False

    def small(self, metadata_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to per-column metadata if the catalog is known to be small."""
        return metadata_df.hint("broadcast") if self.has_small_catalog else metadata_df

    def rows_as_utf8(self) -> DataFrame | None:
        """Return the rows of non-UTF-8 sources, decoded as if they were UTF-8."""
        return None

    def named(self, df: DataFrame) -> DataFrame:
        """Add ``table_name``, plus ``column_name`` if ``df`` has ``column_position``."""
        if "column_position" in df.columns:
            return df.join(self.small(self.catalog), COLUMN)
        return df.join(self.small(self.sources.select(*TABLE, "table_name")), TABLE)

    def cells(
        self, required_columns: DataFrame | None = None, keep_nulls: bool = False
    ) -> DataFrame:
        """Return one row per cell: table_id, row_seq, column_position and raw_value."""
        return self.rows(required_columns, keep_nulls).selectExpr(
            "table_id",
            "row_seq",
            "posexplode_outer(cells) AS (column_position, raw_value)",
        )
