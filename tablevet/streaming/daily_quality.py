"""Tracks data quality metrics for an event stream by event date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tablevet.functions.shapes import detect_date_layout, to_timestamp_ntz
from tablevet.functions.text import stripped
from tablevet.streaming.runtime import Monitor, deduplicate_stream, row_fingerprint
from tablevet.streaming.upserts import UpsertTable
from tablevet.support.frames import with_columns, with_columns_no_inline, union_all


class DailyQualityMonitor(Monitor):
    """Counts total rows, duplicate rows and rows matching each of ``checks`` per ``day``.

    Rows without a valid timestamp in ``time_column`` are written to a quarantine table instead.
    """

    def __init__(
        self,
        events: DataFrame,
        output_dir: str,
        time_column: str,
        checks: Mapping[str, Column],
        order_by: str = "row_seq",
    ) -> None:
        super().__init__(events, output_dir)
        self._time_column = time_column
        self._checks = dict(checks)
        self._order_by = order_by
        self._quarantine = f"{self.output_dir}/quarantine"
        count_columns = ["row_count", *checks, "duplicate_row_count"]
        self.days = UpsertTable(
            self.spark,
            f"{self.output_dir}/days",
            "day date, " + ", ".join(f"{name} bigint" for name in count_columns),
            key=["day"],
            merge=dict.fromkeys(count_columns, "sum"),
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        time_text = col("_time")
        layout = col("_layout")
        events_df = with_columns(
            self.stream, _time=stripped(self.stream[self._time_column])
        )
        events_df = with_columns(events_df, _layout=detect_date_layout(time_text))
        events_df = with_columns_no_inline(
            events_df, _day=to_timestamp_ntz(time_text, layout).cast("date")
        )
        valid_df = events_df.where("_day IS NOT NULL").select(
            col("_day").alias("day"),
            row_fingerprint(self.stream, self._order_by).alias("fingerprint"),
            *(check.alias(name) for name, check in self._checks.items()),
        )
        flagged_df = union_all(
            [valid_df, deduplicate_stream(valid_df, ["day", "fingerprint"])]
        )
        invalid_df = events_df.where("_day IS NULL").drop("_time", "_layout", "_day")
        return {
            "days": flagged_df.drop("fingerprint")
            .writeStream.outputMode("update")
            .foreachBatch(self._merge),
            "quarantine": invalid_df.writeStream.format("parquet").option(
                "path", self._quarantine
            ),
        }

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the daily counts, computing duplicates as total rows minus first occurrences."""
        changes_df = batch_df.selectExpr(
            "day",
            "IF(is_new, 0L, 1L) AS row_count",
            *(f"IF({name}, 1L, 0L) AS {name}" for name in self._checks),
            "IF(is_new, -1L, 1L) AS duplicate_row_count",
        )
        self.days.upsert(changes_df, batch_id)

    def quarantined(self) -> DataFrame:
        """Return each row without a valid timestamp exactly once, with all its columns."""
        return self.spark.read.schema(self.stream.schema).parquet(self._quarantine)

    def result(self) -> DataFrame:
        return self.days.read()
