"""Assign consecutive row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablevet.support.frames import with_columns, aggregate_by, estimate_num_partitions
from tablevet.support.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    rows_per_task: int,
) -> DataFrame:
    """Add a 1-based row number within each group. ``df`` should be cheap to rescan.

    A window sorts each group in a single task, so it is used only when all rows fit in one task.
    Otherwise the rows are range-partitioned and sorted, and each partition's numbers are offset
    by the group's row count in the preceding partitions.
    """
    row_count = df.count()
    if row_count <= rows_per_task:
        window_sql = f"PARTITION BY {group_col} ORDER BY {', '.join(order_by)}"
        return with_columns(
            df, **{output_col: f"bigint(row_number() OVER ({window_sql}))"}
        )

    sort_keys = [expr(key) for key in (group_col, *order_by)]
    num_partitions = min(
        row_count // rows_per_task + 1, 10 * estimate_num_partitions(df)
    )
    partitioned_df = with_columns(
        df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        _range="spark_partition_id()",
        _serial="monotonically_increasing_id()",
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_stats_df = aggregate_by(
        partitioned_df, [group_col, "_range"], size="count(*)", last="max(_serial)"
    )
    offsets_df = partition_stats_df.selectExpr(
        group_col,
        "_range",
        f"sum(size) OVER (PARTITION BY {group_col} ORDER BY _range) - last AS _shift",
    )
    numbered_df = with_columns(
        partitioned_df.join(offsets_df, [group_col, "_range"]),
        **{output_col: "_serial + _shift"},
    )
    return numbered_df.drop("_range", "_serial", "_shift")
