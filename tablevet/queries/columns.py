"""Jobs that profile the columns of the trade dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.formats import format_sql_list, format_statistic
from tablevet.operators import samples, variants
from tablevet.operators.columns import (
    MAY_BE_NUMERIC,
    MAY_BE_TEMPORAL,
    MAY_BE_TEXTUAL,
    count_missing,
)
from tablevet.operators.drift import compute_monthly_drift
from tablevet.operators.quantiles import QUARTILES
from tablevet.operators.value_formats import count_formats
from tablevet.plans.profile import (
    Profile,
    select_columns_by_name_hints,
    one_pass_profile,
    build_value_counts,
)
from tablevet.queries.inputs import (
    SETTINGS,
    open_tables,
    read_table,
    build_trade_profile,
)
from tablevet.settings import KINDS
from tablevet.sources.base import COLUMN
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import select_columns, spread

_TYPED_TABLES = ("customer", "part", "orders", "lineitem", "events", "documents")
_DISPLAY_QUARTILES = {name: format_statistic(name) for name in QUARTILES}


def _profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_pass_profile(open_tables(spark, data_dir), SETTINGS)


def _build_profile(spark: SparkSession, data_dir: str, name_filter: str) -> Profile:
    return Profile(
        select_columns_by_name_hints(
            open_tables(spark, data_dir), name_filter, SETTINGS
        ),
        SETTINGS,
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    null_counts = count_missing(open_tables(spark, data_dir), SETTINGS)
    return select_columns(
        null_counts, "table_name column_name row_count null_count null_pct"
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count and whether its values are unique."""
    return select_columns(
        _profile_columns(spark, data_dir),
        "table_name column_name value_count distinct_count unique_pct is_unique",
    )


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's values by inferred type."""
    stack_args = ", ".join(
        f"'{value_type}', {value_type}_count" for value_type in KINDS
    )
    unpivot_expr = f"stack({len(KINDS)}, {stack_args}) AS (value_kind, row_count)"
    type_counts = _profile_columns(spark, data_dir).selectExpr(
        "table_name", "column_name", unpivot_expr
    )
    return type_counts.where("row_count > 0")


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's detected type and the expected type inferred from its values and name."""
    return select_columns(
        _profile_columns(spark, data_dir),
        "table_name column_name detected_type expected_type",
    )


def semantic_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's semantic role, before foreign key discovery."""
    return select_columns(
        _profile_columns(spark, data_dir),
        "table_name column_name expected_type semantic_role",
        semantic_role="profiled_role",
    )


def profile_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed warehouse tables like raw tables, treating their values as strings."""

    def load_table(name: str) -> DataFrame:
        return spread(read_table(spark, data_dir, name))

    tables = DataFrameSource.of(
        spark, {name: partial(load_table, name) for name in _TYPED_TABLES}
    )
    return select_columns(
        one_pass_profile(tables, SETTINGS),
        """table_name column_name row_count null_count distinct_count detected_type expected_type
        semantic_role""",
        semantic_role="profiled_role",
    )


def nonconforming_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and first examples of values that do not match their column's expected type."""
    return select_columns(
        build_trade_profile(spark, data_dir).column_facts("fault_samples"),
        "table_name column_name expected_type nonconforming_count nonconforming_samples",
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean, standard deviation, and zero and negative counts per numeric column."""
    return select_columns(
        _build_profile(spark, data_dir, MAY_BE_NUMERIC)
        .column_facts("spread")
        .where("is_numeric"),
        """table_name column_name number_count min_value max_value mean_value std_value zero_count
        negative_count""",
    )


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and median of each numeric column."""
    return select_columns(
        _build_profile(spark, data_dir, MAY_BE_NUMERIC)
        .column_facts("quartiles")
        .where("is_numeric"),
        "table_name column_name number_count q1 median q3",
        **_DISPLAY_QUARTILES,
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences, outlier count and largest outliers of each numeric column."""
    return select_columns(
        _build_profile(spark, data_dir, MAY_BE_NUMERIC)
        .column_facts("outliers")
        .where("is_numeric"),
        "table_name column_name low_fence high_fence outlier_count outlier_samples",
        low_fence=format_statistic("low_fence"),
        high_fence=format_statistic("high_fence"),
    )


def date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the range, formats, and invalid and future dates of each date column."""
    profile = _build_profile(spark, data_dir, MAY_BE_TEMPORAL)
    return select_columns(
        profile.column_facts("fault_samples").where("is_temporal"),
        """table_name column_name min_date max_date invalid_date_count invalid_date_samples
        future_date_count detected_formats""",
    )


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lengths, leading/trailing whitespace and encoding errors of each text column."""
    profile = _build_profile(spark, data_dir, MAY_BE_TEXTUAL)
    return select_columns(
        profile.column_facts("fault_samples").where("is_textual"),
        """table_name column_name min_length max_length whitespace_count whitespace_samples
        invalid_char_count invalid_char_samples""",
    )


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in each text column that differ only by case."""
    profile = _build_profile(spark, data_dir, MAY_BE_TEXTUAL)
    groups = variants.find_case_variants(profile.profiled_values)
    return select_columns(
        profile.tables.named(groups),
        "table_name column_name lower_value spellings row_count",
        row_count="cells",
    )


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct values of each column, in row order."""
    tables = open_tables(spark, data_dir)
    first_values = samples.get_first_distinct_values(
        build_value_counts(tables, SETTINGS), SETTINGS.sample_size
    )
    return select_columns(
        tables.catalog.join(first_values, COLUMN, "left"),
        "table_name column_name sample_values",
        sample_values="coalesce(sample_values, array())",
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each column, with exact counts."""
    tables = open_tables(spark, data_dir)
    most_frequent = samples.get_most_frequent_values(
        build_value_counts(tables, SETTINGS), SETTINGS.sample_size
    )
    return select_columns(
        tables.named(most_frequent),
        "table_name column_name value_rank raw_value row_count",
        value_rank="place",
        row_count="frequency",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile of each column, including type-specific statistics."""
    steps = ("samples", "spread", "outliers", "variants")
    return select_columns(
        build_trade_profile(spark, data_dir).column_facts(*steps),
        """table_name column_name column_position detected_type expected_type semantic_role
        null_count null_pct distinct_count unique_pct is_unique sample_values top_values top_counts
        nonconforming_count min_value max_value mean_value std_value zero_count negative_count
        q1 median q3 outlier_count min_date max_date invalid_date_count future_date_count
        detected_formats min_length max_length whitespace_count invalid_char_count
        case_variants_count""",
        semantic_role="profiled_role",
        **_DISPLAY_QUARTILES,
    )


def value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's values by format to reveal inconsistent formatting."""
    tables = open_tables(spark, data_dir)
    return select_columns(
        tables.named(count_formats(tables, SETTINGS)),
        "table_name column_name value_format row_count share_pct format_rank example",
    )


def monthly_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order and scan column by month and measure the drift between months."""
    date_column_by_table = {
        "trade_orders": "order_date",
        "shipment_scans": "scanned_at",
    }
    tables = open_tables(spark, data_dir, date_column_by_table)
    qualified_names = format_sql_list(
        f"{table}.{column}" for table, column in date_column_by_table.items()
    )
    date_columns = tables.catalog.where(
        f"concat(table_name, '.', column_name) IN ({qualified_names})"
    )
    return select_columns(
        tables.named(compute_monthly_drift(tables, date_columns, SETTINGS)),
        """table_name period column_name row_count null_count distinct_count detected_type
        previous_period new_value_count value_shift""",
    )
