"""Low-cost approximate statistics for initial exploration of the trade dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.operators import sketches
from tablevet.queries.inputs import SETTINGS, open_columns, open_tables
from tablevet.support.frames import select_columns

_LARGE_MEASURES = {
    "order_details": ("unit_price", "quantity", "discount"),
    "trade_orders": ("freight",),
    "shipment_scans": ("gross_weight",),
}

_IS_KEY = (
    "column_position = 0 AND table_name NOT IN ('order_details', 'shipment_scans')"
)
_IS_REFERENCE = """endswith(column_name, '_id') OR endswith(column_name, '_code')
    OR column_name IN ('parent_category', 'account_manager', 'reports_to')"""


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to within 5% and flag possible keys."""
    return select_columns(
        sketches.estimate_cardinalities(open_tables(spark, data_dir), SETTINGS),
        "table_name column_name value_count null_count approx_distinct maybe_key",
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for the large tables' measures, with a small rank error."""
    return select_columns(
        sketches.estimate_quartiles(
            open_columns(spark, data_dir, _LARGE_MEASURES), SETTINGS
        ),
        "table_name column_name number_count q1 median q3 low_fence high_fence",
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for values that make up at least 1% of a column in the large tables."""
    return select_columns(
        sketches.estimate_frequent_values(
            open_tables(spark, data_dir, _LARGE_MEASURES), SETTINGS
        ),
        "table_name column_name raw_value value_count approx_count",
    )


def approx_key_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for foreign keys by estimating each referencing column's containment in each key.

    Estimates are accurate to within 0.05.
    """
    tables = open_tables(spark, data_dir)
    keys = tables.only(tables.catalog.where(_IS_KEY))
    fk_candidates = tables.only(
        tables.catalog.where(f"({_IS_REFERENCE}) AND NOT ({_IS_KEY})")
    )
    return select_columns(
        sketches.estimate_containment(fk_candidates, keys, SETTINGS),
        "from_table from_column to_table to_column approx_containment is_candidate",
        from_table="table_name",
        from_column="column_name",
    )
