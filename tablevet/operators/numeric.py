"""Numeric statistics that require a second pass: mean, standard deviation and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.functions.formats import format_statistic
from tablevet.operators.samples import count_with_samples
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, aggregate_by

# Allow a small tolerance at each fence so that floating-point error does not create outliers.
IS_OUTLIER = "(low_fence - number > 1e-9 OR number - high_fence > 1e-9)"


def compute_mean_and_stddev(profiled_values_df: DataFrame) -> DataFrame:
    """Compute ``mean_value`` and the sample standard deviation ``std_value`` per numeric column.

    Both use deviations from ``centre``, an initial estimate of the mean (the corrected two-pass
    algorithm), so they are numerically stable for large values with low variance. Deviations are
    scaled by ``unit``, which is close to the largest magnitude, so squaring cannot overflow.
    """
    deviation_sql = "(number / unit - centre / unit)"
    sums_df = aggregate_by(
        profiled_values_df.where("is_numeric AND number IS NOT NULL"),
        [*COLUMN, "centre", "unit"],
        n="sum(frequency)",
        drift=f"sum(frequency * {deviation_sql})",
        squares=f"sum(frequency * {deviation_sql} * {deviation_sql})",
    )
    variance_sql = "try_divide(greatest(squares - drift * drift / n, 0), n - 1)"
    return sums_df.selectExpr(
        *COLUMN,
        f"{format_statistic('(centre / unit + drift / n) * unit')} AS mean_value",
        f"{format_statistic(f'sqrt({variance_sql}) * unit')} AS std_value",
    )


def with_fences(quartiles_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the unrounded IQR outlier bounds ``low_fence`` and ``high_fence``."""
    margin_sql = f"{settings.fence_factor}D * (q3 - q1)"
    return with_columns(
        quartiles_df, low_fence=f"q1 - {margin_sql}", high_fence=f"q3 + {margin_sql}"
    )


def summarize_outliers(
    tables: TableSet, values_df: DataFrame, fences_df: DataFrame, limit: int
) -> DataFrame:
    """Add each column's ``outlier_count`` and its largest distinct ``outlier_samples``."""
    outliers_df = aggregate_by(
        tables.attach(values_df.where("number IS NOT NULL"), fences_df, COLUMN).where(
            IS_OUTLIER
        ),
        [*COLUMN, "number"],
        cells="sum(frequency)",
    )
    summary_df = count_with_samples(
        outliers_df,
        COLUMN,
        "outlier",
        item=format_statistic("number"),
        order="-number",
        limit=limit,
        weight="cells",
    )
    return with_columns(
        fences_df.join(summary_df, COLUMN, "left"),
        outlier_count="coalesce(outlier_count, 0)",
        outlier_samples="coalesce(outlier_samples, array())",
    )
