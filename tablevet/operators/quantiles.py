"""Compute exact quartiles for columns of any size without a full sort.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
locates each target rank by histogram refinement: a range containing the rank is split into buckets,
and the bucket containing it becomes the next range. Once a range is small enough for one task to
sort, it is resolved to individual values. Each pass is a scan with map-side aggregation and shrinks
a range by a factor of a few thousand, so a trillion distinct values take about three passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, aggregate_by
from tablevet.support.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_NUM_BUCKETS = 4096


def compute_exact_quartiles(
    tables: TableSet, values_df: DataFrame, columns_df: DataFrame, rows_per_task: int
) -> DataFrame:
    """Compute unrounded ``q1``, ``median`` and ``q3`` per numeric column by linear interpolation."""
    numbers_df = values_df.where("number IS NOT NULL").select(
        *COLUMN, "number", "frequency", "first_row"
    )
    ranges_df = columns_df.where("is_numeric").selectExpr(
        *COLUMN,
        "row_count",
        "number_count",
        "least_number AS low",
        "greatest_number AS high",
        "0L AS cells_below",
        "distinct_count AS values_inside",
    )
    needs_bucketing_sql = f"values_inside > {rows_per_task} AND {_log_scale_sql('low')} < {_log_scale_sql('high')}"
    while not ranges_df.where(needs_bucketing_sql).isEmpty():
        ranges_df = materialize(
            _refine_ranges(tables, numbers_df, ranges_df, needs_bucketing_sql),
            "quartile-spans",
        )
    return _interpolate_quartiles(
        _refine_ranges(tables, numbers_df, ranges_df, "false")
    )


def _quantile_position_sql(quantile: float) -> str:
    return f"(number_count - 1) * {quantile}D"


def _log_scale_sql(value_sql: str) -> str:
    """Build a monotonic log transform, so an extreme value cannot force the rest into one bucket."""
    return f"(signum({value_sql}) * log1p(abs({value_sql})))"


def _refine_ranges(
    tables: TableSet,
    numbers_df: DataFrame,
    ranges_df: DataFrame,
    needs_bucketing_sql: str,
) -> DataFrame:
    """Split each range into buckets and keep those that contain a target rank."""
    offset_sql = f"({_log_scale_sql('number')} - {_log_scale_sql('low')}) / ({_log_scale_sql('high')} - {_log_scale_sql('low')})"
    range_keys = [*COLUMN, "cells_below"]
    bucket_sql = f"IF({needs_bucketing_sql}, floor({offset_sql} * {_NUM_BUCKETS}), number) AS bucket"
    buckets_df = aggregate_by(
        tables.attach(numbers_df, ranges_df, COLUMN).where(
            "number BETWEEN low AND high"
        ),
        [*range_keys, "row_count", "number_count", bucket_sql],
        cells="sum(frequency)",
        values_inside="count(*)",
        low="min(number)",
        high="max(number)",
    )
    window_sql = (
        f"PARTITION BY {', '.join(range_keys)} ORDER BY bucket ROWS UNBOUNDED PRECEDING"
    )
    cumulative_df = with_columns(
        buckets_df, cells_below=f"cells_below + sum(cells) OVER ({window_sql}) - cells"
    )
    predicates = (
        _contains_quantile_sql(rounding, quantile)
        for quantile in QUARTILES.values()
        for rounding in ("floor", "ceil")
    )
    return cumulative_df.where(" OR ".join(predicates))


def _contains_quantile_sql(rounding: str, quantile: float) -> str:
    """Build a predicate for ranges that contain the ``floor`` or ``ceil`` of a quantile's rank."""
    return f"{rounding}({_quantile_position_sql(quantile)}) - cells_below BETWEEN 0 AND cells - 1"


def _interpolate_quartiles(ranges_df: DataFrame) -> DataFrame:
    """Linearly interpolate the quartiles from single-value ranges."""

    def interpolate_sql(quantile: float) -> str:
        lower, upper = (
            f"max(IF({_contains_quantile_sql(rounding, quantile)}, low, NULL))"
            for rounding in ("floor", "ceil")
        )
        weight = f"({_quantile_position_sql(quantile)} - floor({_quantile_position_sql(quantile)}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"

    quartile_exprs = {
        name: interpolate_sql(quantile) for name, quantile in QUARTILES.items()
    }
    return aggregate_by(
        ranges_df, [*COLUMN, "row_count", "number_count"], **quartile_exprs
    )
