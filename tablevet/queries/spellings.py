"""Jobs that find near-duplicate customer names, customer locations and product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.operators import similarity
from tablevet.plans.profile import build_value_counts
from tablevet.queries.inputs import SETTINGS, open_columns
from tablevet.support.frames import select_columns

_NAME_COLUMNS = {
    "trade_customers": ("company_name", "city", "country"),
    "products": ("product_name",),
}


def similar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all near-duplicate value pairs within each column, regardless of cardinality."""
    tables = open_columns(spark, data_dir, _NAME_COLUMNS)
    spellings = similarity.vocabulary(build_value_counts(tables, SETTINGS), SETTINGS)
    return select_columns(
        tables.named(similarity.find_similar_pairs(spellings, SETTINGS)),
        "table_name column_name first_value second_value first_count second_count similarity",
        first_value="first.spelling",
        second_value="second.spelling",
        first_count="first.frequency",
        second_count="second.frequency",
    )


def typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates and case variants transitively and suggest canonical spellings."""
    tables = open_columns(spark, data_dir, _NAME_COLUMNS)
    spellings = similarity.vocabulary(build_value_counts(tables, SETTINGS), SETTINGS)
    return select_columns(
        tables.named(similarity.cluster_spellings(spellings, SETTINGS)),
        "table_name column_name member_value row_count suggested_value cluster_size",
        member_value="spelling",
        row_count="frequency",
    )
