"""Collect sample values and examples of failed checks for each column.

Row order is determined only by ``row_seq``, never by storage layout or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tablevet.operators.faults import ValueCheck
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import (
    with_columns,
    top_n_per_group,
    collect_sorted_sql,
    aggregate_by,
    estimate_num_partitions,
)


def count_with_samples(
    df: DataFrame,
    keys: Sequence[str],
    prefix: str,
    *,
    item: str,
    order: str,
    limit: int,
    weight: str = "1",
) -> DataFrame:
    """Return each group's total weight (``<prefix>_count``) and first items (``<prefix>_samples``).

    The input is read once. To handle skew, each group is salted across all tasks, and each shard
    emits only its subtotal and its own first items.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}, _shard"
    salted = with_columns(
        with_columns(
            df, _shard=f"pmod(xxhash64({order}), {estimate_num_partitions(df)})"
        ),
        _place=f"row_number() OVER ({partition_clause} ORDER BY {order})",
        _subtotal=f"sum({weight}) OVER ({partition_clause})",
    )
    aggregates = {
        f"{prefix}_count": "sum(IF(_place = 1, _subtotal, 0))",
        f"{prefix}_samples": f"slice({collect_sorted_sql(item, order)}, 1, {limit})",
    }
    return aggregate_by(salted.where(f"_place <= {limit}"), keys, **aggregates)


def get_first_distinct_values(
    values: DataFrame, limit: int, output_col: str = "sample_values"
) -> DataFrame:
    """Collect each column's first distinct non-missing values into ``output_col``, in row order."""
    first_values = top_n_per_group(
        values.where("NOT is_missing"), COLUMN, "first_row", limit
    )
    return aggregate_by(
        first_values, COLUMN, **{output_col: collect_sorted_sql("raw_value")}
    )


def get_most_frequent_values(values: DataFrame, limit: int) -> DataFrame:
    """Return each column's most frequent non-missing values, with their rank in ``place``.

    Ties are broken by first occurrence.
    """
    return top_n_per_group(
        values.where("NOT is_missing"), COLUMN, "frequency DESC, first_row", limit
    )


def get_sample_and_top_values(values: DataFrame, limit: int) -> DataFrame:
    """Compute each column's ``sample_values``, ``top_values`` and ``top_counts`` in one pass.

    A value that occurs once can only be among the most frequent if it is also among the first, so
    only repeated values are ranked a second time.
    """
    weight_sql = "explode(IF(frequency > 1, array(0L, frequency), array(0L))) AS weight"
    weighted = values.where("NOT is_missing").selectExpr(
        *COLUMN, "raw_value", "frequency", "first_row", weight_sql
    )
    ranked = top_n_per_group(
        weighted, [*COLUMN, "weight = 0"], "weight DESC, first_row", limit
    )
    dedup_filter = "weight > 0 OR frequency = 1"
    top_values_sql = collect_sorted_sql(
        "struct(raw_value, frequency)", "struct(-frequency, first_row)", dedup_filter
    )
    value_lists = aggregate_by(
        ranked,
        COLUMN,
        sample_values=collect_sorted_sql("raw_value", where="weight = 0"),
        top=f"slice({top_values_sql}, 1, {limit})",
    )
    return with_columns(
        value_lists, top_values="top.raw_value", top_counts="top.frequency"
    ).drop("top")


def fault_samples(
    profiled_values: DataFrame, checks: Iterable[ValueCheck], limit: int
) -> DataFrame:
    """Collect the first distinct values that fail each check, per column, in a single pass."""
    conditions = {check: f"({check.is_sought} AND {check.test})" for check in checks}
    names_sql = ", ".join(
        f"IF({condition}, '{check.name}', NULL)"
        for check, condition in conditions.items()
    )
    invalid = (
        profiled_values.where(" OR ".join(conditions.values()))
        .selectExpr(
            *COLUMN, "raw_value", "first_row", f"explode(array({names_sql})) AS fault"
        )
        .where("fault IS NOT NULL")
    )
    aggregates = {
        check.samples: collect_sorted_sql("raw_value", where=f"fault = '{check.name}'")
        for check in conditions
    }
    return aggregate_by(
        top_n_per_group(invalid, [*COLUMN, "fault"], "first_row", limit),
        COLUMN,
        **aggregates,
    )


def sample_invalid_cells(
    tables: TableSet,
    samples: DataFrame,
    columns: DataFrame,
    checks: Iterable[ValueCheck],
    limit: int,
) -> DataFrame:
    """Collect the first cells that fail each check, per column, including duplicates.

    Those cells can only contain the first distinct invalid values, so rows are matched against
    ``samples`` by equality, and only in the columns that have samples.
    """
    checks = list(checks)
    stack_args = ", ".join(f"'{check.name}', {check.samples}" for check in checks)
    invalid_values = samples.selectExpr(
        *COLUMN, f"stack({len(checks)}, {stack_args}) AS (fault, sought)"
    )
    invalid_values = invalid_values.where("size(sought) > 0")
    lookup = invalid_values.join(columns.select(*COLUMN, "row_count"), COLUMN)
    matches = (
        tables.attach(tables.rows(invalid_values), lookup, ["table_id"], row="row_seq")
        .where("array_contains(sought, get(cells, column_position))")
        .selectExpr(
            *COLUMN, "fault", "row_seq", "get(cells, column_position) AS raw_value"
        )
    )
    aggregates = {
        check.cells: collect_sorted_sql("raw_value", where=f"fault = '{check.name}'")
        for check in checks
    }
    return aggregate_by(
        top_n_per_group(matches, [*COLUMN, "fault"], "row_seq", limit),
        COLUMN,
        **aggregates,
    )
