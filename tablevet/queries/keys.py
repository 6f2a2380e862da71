"""Jobs that analyze duplicate rows, keys and relationships in the trade dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.operators.duplicates import find_duplicate_groups
from tablevet.operators.hierarchy import trace_hierarchy
from tablevet.plans.profile import KeyProfile
from tablevet.queries import inputs
from tablevet.queries.inputs import SETTINGS, build_trade_diagnosis, build_trade_profile
from tablevet.support.frames import select_columns

_LINK_NAME_COLUMNS = "from_table from_column to_table to_column"


def _build_key_profile(spark: SparkSession, data_dir: str) -> KeyProfile:
    return KeyProfile(inputs.open_tables(spark, data_dir), SETTINGS)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of exact duplicate rows with its number of redundant copies."""
    tables = inputs.open_tables(spark, data_dir)
    return select_columns(
        tables.named(find_duplicate_groups(tables.rows())),
        "table_name first_row_seq last_row_seq copy_count surplus_count",
        surplus_count="copy_count - 1",
    )


def single_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's unique columns with no missing values, ranking ID-like columns first."""
    tables = _build_key_profile(spark, data_dir).key_prospects
    return select_columns(
        tables.selectExpr("table_name", "posexplode(single_keys) AS (at, key)"),
        "table_name column_name is_id_like candidate_rank",
        column_name="key.column_name",
        is_id_like="key.is_id_like",
        candidate_rank="at + 1",
    )


def composite_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two-column candidate keys for tables without a single-column key."""
    tables = _build_key_profile(spark, data_dir).keys
    return select_columns(
        tables.selectExpr(
            "table_name", "posexplode(composite_keys.names) AS (at, names)"
        ),
        "table_name candidate_rank first_column second_column",
        candidate_rank="at + 1",
        first_column="names[0]",
        second_column="names[1]",
    )


def reference_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column of each table that foreign keys may reference, and why it was chosen."""
    return select_columns(
        _build_key_profile(spark, data_dir).keys, "table_name key_column key_basis"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's size, duplicate row count and primary key candidates."""
    return select_columns(
        _build_key_profile(spark, data_dir).table_facts("duplicates"),
        "table_name row_count column_count duplicate_row_count primary_key_candidates",
    )


def key_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each column's distinct values found in each table's key."""
    return select_columns(
        build_trade_profile(spark, data_dir).containment,
        f"{_LINK_NAME_COLUMNS} distinct_count matched_count containment",
        distinct_count="key_count",
    )


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the key each column most likely references, using name matching and value containment."""
    return select_columns(
        build_trade_diagnosis(spark, data_dir).links,
        f"{_LINK_NAME_COLUMNS} name_match containment",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan counts and samples for each foreign key relationship."""
    return select_columns(
        build_trade_diagnosis(spark, data_dir).links_with_samples,
        f"{_LINK_NAME_COLUMNS} null_count orphan_count match_pct orphan_samples",
    )


def relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign key relationship with its ID, cardinality, match rate and confidence."""
    return select_columns(
        build_trade_diagnosis(spark, data_dir, with_examples=False).relationships,
        f"""relationship_id {_LINK_NAME_COLUMNS} cardinality match_pct orphan_count detection_method
        confidence""",
    )


def foreign_key_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role before and after foreign key discovery; the rules use the latter."""
    return select_columns(
        build_trade_diagnosis(spark, data_dir).column_facts("links"),
        "table_name column_name profiled_role semantic_role to_table is_self_reference",
    )


def hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each employee's reporting chain up to a root, an unknown manager or a cycle."""
    employees = inputs.read_table(spark, data_dir, "employees")
    hierarchy = trace_hierarchy(employees, "employee_id", "reports_to", SETTINGS)
    return select_columns(
        hierarchy, "employee_key outcome top_key depth", employee_key="node"
    )
