"""Quarantines streaming rows whose foreign keys have no match in the parent table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablevet.functions.formats import quoted
from tablevet.functions.text import with_normalized_keys
from tablevet.settings import Settings
from tablevet.streaming.runtime import Monitor
from tablevet.support.frames import with_columns
from tablevet.support.scratch import materialize
from tablevet.support.threads import map_concurrently

_BROKEN_LINKS_SCHEMA = "broken_links array<struct<column_name: string, to_table: string, orphan_key: string>>"


@dataclass(frozen=True)
class ForeignKey:
    """A stream column and the key it must reference in a fully loaded parent table."""

    column: str
    to_table: str
    parent: DataFrame
    to_column: str


class OrphanMonitor(Monitor):
    """Quarantines each row with a foreign key violation exactly once, with all its columns.

    The joins are stateless, so adaptive execution may split a skewed key. Parent keys are
    broadcast only if their materialized size is below Spark's broadcast threshold.
    """

    def __init__(
        self,
        rows: DataFrame,
        output_dir: str,
        foreign_keys: Sequence[ForeignKey],
        settings: Settings | None = None,
    ) -> None:
        super().__init__(rows, output_dir)
        self._references = list(foreign_keys)
        self._settings = settings or Settings()
        self._quarantine = f"{self.output_dir}/quarantine"

    def _known_keys(self, foreign_key: ForeignKey) -> DataFrame:
        parent_df = foreign_key.parent
        keys_df = with_normalized_keys(
            parent_df, self._settings, _key=parent_df[foreign_key.to_column]
        ).select("_key")
        return with_columns(
            materialize(keys_df.distinct(), "parent-keys"), _is_known="true"
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        lookup_dfs = map_concurrently(self.spark, self._known_keys, self._references)
        rows_df, violation_columns = self.stream, []
        for foreign_key, parent_keys_df in zip(
            self._references, lookup_dfs, strict=True
        ):
            keyed_df = with_normalized_keys(
                rows_df, self._settings, _key=rows_df[foreign_key.column]
            )
            violation_sql = f"""struct(
                {quoted(foreign_key.column)} AS column_name,
                {quoted(foreign_key.to_table)} AS to_table, _key AS orphan_key)"""
            violation_columns.append(f"_verdict_{len(violation_columns)}")
            rows_df = with_columns(
                keyed_df.join(parent_keys_df, "_key", "left"),
                **{
                    violation_columns[
                        -1
                    ]: f"IF(_key IS NOT NULL AND _is_known IS NULL, {violation_sql}, NULL)"
                },
            ).drop("_key", "_is_known")
        column_list_sql = ", ".join(violation_columns)
        orphans_df = with_columns(
            rows_df.where(f"coalesce({column_list_sql}) IS NOT NULL"),
            broken_links=f"array_compact(array({column_list_sql}))",
        ).drop(*violation_columns)
        writer = orphans_df.writeStream.format("parquet").option(
            "path", self._quarantine
        )
        return {"quarantine": writer}

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, with their foreign key violations in ``broken_links``."""
        schema = StructType(
            [*self.stream.schema, *StructType.fromDDL(_BROKEN_LINKS_SCHEMA)]
        )
        return self.spark.read.schema(schema).parquet(self._quarantine)

    def result(self) -> DataFrame:
        """Return one row per quarantined row and violated foreign key."""
        return (
            self.quarantined()
            .selectExpr("*", "inline(broken_links)")
            .drop("broken_links")
        )
