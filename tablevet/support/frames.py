"""Helpers for DataFrame operations used throughout the library.

Wherever an expression is expected, a string is parsed as Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevet.support.storage import get_file_size

Expression = str | Column

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 << 20


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, names: str, /, **expressions: str) -> DataFrame:
    """Select the space-separated ``names`` in order; keywords supply SQL for computed columns."""
    return df.selectExpr(
        *(f"{expressions.get(name, name)} AS {name}" for name in names.split())
    )


def with_columns(df: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace the named columns."""
    return df.withColumns({name: _to_column(expr) for name, expr in columns.items()})


def with_columns_no_inline(df: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    When Catalyst pushes a filter through a projection, it inlines the projected expression at
    every reference in the predicate. A single-row generator prevents this pushdown.
    """
    fields = (_to_column(expr).alias(name) for name, expr in columns.items())
    return df.select("*", inline_outer(array(struct(*fields))))


def aggregate_by(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Expression
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    agg_columns = (_to_column(expr).alias(name) for name, expr in aggregates.items())
    return df.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit within each input partition, which avoids shuffling entire groups.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return with_columns(df, place=row_number_sql).where(f"place <= {limit}")


def collect_sorted_sql(item: str, order: str = "place", where: str = "true") -> str:
    """Return SQL that collects ``item`` by ascending ``order``. Groups must be bounded in size."""
    entries_sql = f"collect_list(named_struct('at', {order}, 'item', {item})) FILTER (WHERE {where})"
    comparator_sql = (
        "(l, r) -> CASE WHEN l.at < r.at THEN -1 WHEN l.at > r.at THEN 1 ELSE 0 END"
    )
    return (
        f"transform(array_sort({entries_sql}, {comparator_sql}), entry -> entry.item)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def left_join_all(
    base_df: DataFrame, other_dfs: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join ``base_df`` with each of ``other_dfs`` on the same join keys."""
    return reduce(lambda acc, df: acc.join(df, list(on), "left"), other_dfs, base_df)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a local relation from a few metadata rows, which Spark reads without running a job."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count for work that is bound by compute rather than by data size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition files too small for Spark to split across all cores; leave larger scans as is."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < num_cores
        and sum(get_file_size(spark, f) for f in files) < num_cores * _SPLIT_BYTES
    ):
        return df.repartition(num_cores)
    return df
