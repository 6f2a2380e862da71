"""One standalone job per data quality rule, each computing only what its rule needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.plans.single_rule import check_rule
from tablevet.queries.inputs import SETTINGS, open_tables

ISSUE_RESULT_COLUMNS = """issue.issue_type issue.severity issue.suggested_action issue.affected_rows
    issue.affected_pct"""

_BASE_COLUMNS = f"table_name column_name {ISSUE_RESULT_COLUMNS}"
_COLUMNS_WITH_EXAMPLES = f"{_BASE_COLUMNS} issue.examples"


def _run_rule(
    spark: SparkSession,
    data_dir: str,
    rule_name: str,
    columns: str = _COLUMNS_WITH_EXAMPLES,
) -> DataFrame:
    issues = check_rule(open_tables(spark, data_dir), rule_name, SETTINGS)
    return issues.selectExpr(*columns.split())


def issue_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables with exact duplicate rows."""
    return _run_rule(spark, data_dir, "issue_duplicate_rows")


def issue_no_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables with no primary key candidate."""
    return _run_rule(spark, data_dir, "issue_no_primary_key", _BASE_COLUMNS)


def issue_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables with duplicate key values."""
    return _run_rule(spark, data_dir, "issue_duplicate_keys")


def issue_orphan_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key relationships with orphan rows."""
    return _run_rule(
        spark,
        data_dir,
        "issue_orphan_foreign_key",
        f"{_COLUMNS_WITH_EXAMPLES} to_table",
    )


def issue_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with missing values, marking those where they are expected.

    Severity depends on the column's role and the percentage of values missing.
    """
    return _run_rule(
        spark, data_dir, "issue_missing_values", f"{_BASE_COLUMNS} issue.is_expected"
    )


def issue_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric or boolean columns that also contain values of another type."""
    return _run_rule(spark, data_dir, "issue_mixed_types")


def issue_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns whose name implies a numeric type but that contain no numbers."""
    return _run_rule(spark, data_dir, "issue_type_mismatch")


def issue_constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with only one distinct value."""
    return _run_rule(spark, data_dir, "issue_constant_column")


def issue_negative_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices, quantities and similar measures with negative values."""
    return _run_rule(spark, data_dir, "issue_negative_measure")


def issue_discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount columns with values outside the range 0 to 1."""
    return _run_rule(spark, data_dir, "issue_discount_range")


def issue_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measures with values outside their IQR fences."""
    return _run_rule(spark, data_dir, "issue_outlier")


def issue_invalid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date columns with invalid dates."""
    return _run_rule(spark, data_dir, "issue_invalid_date")


def issue_inconsistent_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date columns with mixed formats."""
    return _run_rule(spark, data_dir, "issue_inconsistent_format")


def issue_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date columns with dates after the as-of date, excluding columns of planned dates."""
    return _run_rule(spark, data_dir, "issue_future_date")


def issue_ancient_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date columns with dates before 1900."""
    return _run_rule(spark, data_dir, "issue_ancient_date")


def issue_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date column pairs where an end date precedes its start date."""
    return _run_rule(spark, data_dir, "issue_date_order")


def issue_invalid_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text columns with incorrectly decoded characters."""
    return _run_rule(spark, data_dir, "issue_invalid_chars")


def issue_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text columns with leading or trailing whitespace."""
    return _run_rule(spark, data_dir, "issue_whitespace")


def issue_case_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text columns with values that differ only by case."""
    columns = f"{_COLUMNS_WITH_EXAMPLES} case_variants_count"
    issues = _run_rule(spark, data_dir, "issue_case_inconsistency", columns)
    return issues.withColumnRenamed("case_variants_count", "group_count")


def issue_typo_suspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of near-duplicate labels, treating the less frequent one as the likely typo."""
    columns = f"table_name column_name rare_value common_value {ISSUE_RESULT_COLUMNS} issue.confidence"
    return _run_rule(spark, data_dir, "issue_typo_suspected", columns)
