"""Incrementally maintains the column profile of a streaming table."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pandas_udf
from pyspark.sql.streaming import DataStreamWriter

from tablevet.operators.values import hash_long_text, describe_values
from tablevet.settings import Settings
from tablevet.sources.tables import DataFrameSource
from tablevet.streaming.runtime import Monitor, deduplicate_stream
from tablevet.streaming.upserts import UpsertTable
from tablevet.support.frames import with_columns, aggregate_by, union_all

_VALUE_KEYS = ["column_position", "raw_value"]

# The contribution of each distinct value in a micro-batch to its column's counts.
_COUNT_EXPRS = {
    "row_count": "frequency",
    "null_count": "IF(is_missing, frequency, 0)",
    "distinct_count": "IF(is_new AND NOT is_missing, 1L, 0L)",
    "number_count": "IF(number IS NULL, 0, frequency)",
    "negative_count": "IF(number < 0, frequency, 0)",
}
_MERGE_AGGREGATES = dict.fromkeys(_COUNT_EXPRS, "sum") | {
    "min_value": "min",
    "max_value": "max",
}
# A binary exponent such that number / 2^exponent is an integer that fits in 64 bits.
_EXPONENT_EXPR = "greatest(floor(log2(abs(number))) - 54, -1074)"


class ColumnProfileMonitor(Monitor):
    """Upserts each micro-batch into a profile table with one row per column and binary exponent.

    Streaming state tracks previously seen values, so distinct counts stay exact and the cost of a
    batch depends only on its own distinct values. Numbers are summed as integer mantissas, so the
    mean is exact and independent of row order and batching.
    """

    def __init__(
        self,
        rows: DataFrame,
        output_dir: str,
        order_by: str = "row_seq",
        settings: Settings | None = None,
    ) -> None:
        super().__init__(rows, output_dir)
        self._order_by = order_by
        self._settings = settings or Settings()
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_EXPRS)
        self.profile = UpsertTable(
            self.spark,
            f"{self.output_dir}/profile",
            f"""column_name string, exponent bigint, {counts_ddl}, min_value double, max_value double,
            mantissa_sum decimal(38)""",
            key=["column_name", "exponent"],
            merge=_MERGE_AGGREGATES | {"mantissa_sum": "sum"},
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        # Row order does not affect the profile, so the stream does not need an order column.
        rows_df = with_columns(self.stream, **{self._order_by: "0L"})
        source = DataFrameSource.of(self.spark, {"stream": rows_df}, self._order_by)
        cells_df = hash_long_text(source.cells()).select(*_VALUE_KEYS)
        flagged_df = union_all([cells_df, deduplicate_stream(cells_df, _VALUE_KEYS)])
        return {
            "profile": flagged_df.writeStream.outputMode("update").foreachBatch(
                self._merge
            )
        }

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        value_counts_df = aggregate_by(
            batch_df,
            _VALUE_KEYS,
            frequency="count_if(is_new IS NULL)",
            is_new="count(is_new) > 0",
        )
        column_names = lit(
            [name for name in self.stream.columns if name != self._order_by]
        )
        described_df = with_columns(
            describe_values(value_counts_df, self._settings),
            column_name=column_names[col("column_position")],
            exponent=_EXPONENT_EXPR,
        )
        changes_df = described_df.selectExpr(
            "column_name",
            "exponent",
            *(f"{expr} AS {name}" for name, expr in _COUNT_EXPRS.items()),
            # Adding zero normalizes -0.0 to 0.0, so min and max do not depend on arrival order.
            "number + 0 AS min_value",
            "number + 0 AS max_value",
            "CAST(bigint(number / pow(2, exponent)) AS decimal(17)) * frequency AS mantissa_sum",
        )
        self.profile.upsert(changes_df, batch_id)

    def result(self) -> DataFrame:
        @pandas_udf("double")
        def exact_mean(sums: pd.Series, counts: pd.Series) -> pd.Series:
            def compute_mean(mantissa_sums: dict, count: int) -> float | None:
                total = sum(
                    int(mantissa) * Fraction(2) ** int(exponent)
                    for exponent, mantissa in mantissa_sums.items()
                )
                return float(total / int(count)) if count else None

            return pd.Series(map(compute_mean, sums, counts), dtype="float64")

        profile_df = aggregate_by(
            self.profile.read(),
            ["column_name"],
            **{
                name: f"{agg_func}({name})"
                for name, agg_func in _MERGE_AGGREGATES.items()
            },
            sums="map_from_entries(collect_list(struct(exponent, coalesce(mantissa_sum, 0))))",
        )
        return with_columns(
            profile_df, mean_value=exact_mean("sums", "number_count")
        ).drop("sums")
