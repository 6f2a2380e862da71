"""Input tables and output locations for the predefined jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablevet.plans.diagnosis import Diagnosis, create_single_dataset
from tablevet.plans.profile import Profile
from tablevet.settings import Settings
from tablevet.sources.tables import DataFrameSource, TableInput
from tablevet.support.scratch import get_checkpoint_dir

# The raw exports that together form the trade dataset.
EXPORTS = (
    "categories",
    "shippers",
    "employees",
    "trade_customers",
    "products",
    "trade_orders",
    "order_details",
    "shipment_scans",
)

# The exports run through the end of 2024, so later dates count as future dates.
SETTINGS = Settings(as_of=datetime(2025, 1, 1))


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from Parquet without transforming it."""
    return spark.read.parquet(get_table_path(data_dir, name))


def build_table_loaders(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = EXPORTS
) -> dict[str, TableInput]:
    """Map each table name to a function that loads the table."""
    return {name: partial(read_table, spark, data_dir, name) for name in table_names}


def open_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = EXPORTS
) -> DataFrameSource:
    """Create a source that exposes the given tables as one dataset."""
    return DataFrameSource.of(spark, build_table_loaders(spark, data_dir, table_names))


def open_columns(
    spark: SparkSession, data_dir: str, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrameSource:
    """Create a source with only ``row_seq`` and the given columns of each table."""

    def load_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name).select(
            "row_seq", *columns_by_table[name]
        )

    return DataFrameSource.of(
        spark, {name: partial(load_table, name) for name in columns_by_table}
    )


def build_trade_profile(spark: SparkSession, data_dir: str) -> Profile:
    """Build a lazily evaluated profile of the trade dataset."""
    return Profile(open_tables(spark, data_dir), SETTINGS)


def build_trade_diagnosis(
    spark: SparkSession, data_dir: str, with_examples: bool = True
) -> Diagnosis:
    """Build a lazily evaluated diagnosis of the trade dataset."""
    tables = open_tables(spark, data_dir)
    dataset = create_single_dataset(
        spark, tables.scope, data_dir, business_context(spark)
    )
    return Diagnosis(Profile(tables, SETTINGS), dataset, with_examples=with_examples)


def business_context(spark: SparkSession) -> str | None:
    """What ``spark.tablevet.businessContext`` tells a review about the data, if anything."""
    return spark.conf.get("spark.tablevet.businessContext", None)


def output_dir(spark: SparkSession, job_name: str) -> str:
    """Return the job's directory under ``spark.tablevet.outputDir``, which reruns overwrite or resume.

    If that config is unset, each call returns a unique path under the shared checkpoint directory.
    """
    if root := spark.conf.get("spark.tablevet.outputDir", None):
        return f"{root.rstrip('/')}/{job_name}"
    return f"{get_checkpoint_dir(spark)}/tablevet-output/{job_name}-{uuid.uuid4().hex[:12]}"
