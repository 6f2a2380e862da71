"""Detects duplicate keys in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablevet.functions.text import is_missing
from tablevet.settings import Settings
from tablevet.streaming.runtime import (
    Monitor,
    deduplicate_stream,
    row_fingerprint,
    aggregate_stream,
)
from tablevet.streaming.upserts import UpsertTable
from tablevet.support.frames import aggregate_by, union_all


class DuplicateKeyMonitor(Monitor):
    """Maintains one row per duplicated raw ``key``, regardless of the time between occurrences.

    A ``version_count`` of 1 means exact duplicates; a higher count means that the rows conflict.
    """

    def __init__(
        self,
        rows: DataFrame,
        output_dir: str,
        key_column: str,
        order_by: str = "row_seq",
        settings: Settings | None = None,
    ) -> None:
        super().__init__(rows, output_dir)
        key = rows[key_column].cast("string")
        self._keyed = rows.where(~is_missing(key, settings or Settings())).select(
            key.alias("key"),
            rows[order_by].alias("row_seq"),
            row_fingerprint(rows, order_by).alias("fingerprint"),
        )
        self.repeated = UpsertTable(
            self.spark,
            f"{self.output_dir}/repeated_keys",
            """key string, row_count bigint, further_versions bigint,
                first_row_seq bigint, last_row_seq bigint""",
            key=["key"],
            merge={
                "row_count": "max",
                "further_versions": "sum",
                "first_row_seq": "min",
                "last_row_seq": "max",
            },
            most_parts=32,
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        totals_df = aggregate_stream(
            self._keyed,
            ["key"],
            row_count="count(*)",
            first_row_seq="min(row_seq)",
            last_row_seq="max(row_seq)",
        ).withColumnRenamed("is_new", "is_new_key")
        versions_df = deduplicate_stream(self._keyed, ["key", "fingerprint"]).drop(
            "fingerprint"
        )
        updates_df = union_all([totals_df, versions_df])
        return {
            "repeated_keys": updates_df.writeStream.outputMode("update").foreachBatch(
                self._merge
            )
        }

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert duplicate keys. First versions are not counted, as unique keys are not stored."""
        changes_df = aggregate_by(
            batch_df,
            ["key"],
            row_count="max(row_count)",
            further_versions="count_if(is_new) - count_if(is_new_key)",
            first_row_seq="min(first_row_seq)",
            last_row_seq="max(last_row_seq)",
        )
        self.repeated.upsert(changes_df.where("row_count > 1"), batch_id)

    def result(self) -> DataFrame:
        return self.repeated.read().selectExpr(
            "key",
            "row_count",
            "further_versions + 1 AS version_count",
            "first_row_seq",
            "last_row_seq",
        )
