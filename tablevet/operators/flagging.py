"""Flag every cell affected by an issue, so that data cleaning is not limited to a few samples."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablevet.functions.text import with_normalized_keys
from tablevet.operators.faults import build_value_checks
from tablevet.operators.values import describe_values
from tablevet.rules.base import Rule
from tablevet.rules.structure import DUPLICATE_KEYS, ORPHAN_FOREIGN_KEY
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, with_columns_no_inline, union_all
from tablevet.support.scratch import materialize
from tablevet.support.threads import map_concurrently

_NEEDS_PARSING = re.compile(r"\b(kind|date_format|number|moment)\b")


def flag_cells(
    tables: TableSet,
    facts_df: DataFrame,
    values_df: DataFrame,
    orphans_df: DataFrame,
    rules: Iterable[Rule],
    settings: Settings,
) -> DataFrame:
    """Return one row per cell and violated rule, with the severity and suggested action.

    Most rules need only the cell's text and its column's entry in ``facts_df``, so they run in a
    single pass. Only duplicate keys and orphans depend on other rows, so only their columns are joined.
    """
    key_columns_df = (
        facts_df.where(DUPLICATE_KEYS.fires).select(*COLUMN, "row_count").distinct()
    )
    duplicates_df = tables.attach(
        values_df.where(build_value_checks(settings)["repeated"].test),
        key_columns_df,
        COLUMN,
    )
    duplicate_join_keys = [*COLUMN, "raw_value"]
    orphan_join_keys = [*COLUMN, "to_table_id", "key"]
    # Materialize first, so cells are shuffled only if there are too many invalid keys to broadcast.
    duplicates_df, orphans_df = map_concurrently(
        tables.spark,
        lambda df: materialize(df, "faulty-keys"),
        [
            duplicates_df.select(*duplicate_join_keys),
            orphans_df.select(*orphan_join_keys),
        ],
    )
    foreign_keys_df = _get_cells_for_rule(tables, facts_df, ORPHAN_FOREIGN_KEY)
    foreign_keys_df = with_normalized_keys(
        foreign_keys_df, settings, key=col("raw_value")
    )
    flagged_dfs = [
        _flag_invalid_cells(
            tables, facts_df, [rule for rule in rules if rule.cell], settings
        ),
        _get_cells_for_rule(tables, facts_df, DUPLICATE_KEYS).join(
            duplicates_df, duplicate_join_keys, "left_semi"
        ),
        foreign_keys_df.join(orphans_df, orphan_join_keys, "left_semi"),
    ]
    return union_all(df.select("row_seq", "raw_value", "flag.*") for df in flagged_dfs)


def _is_active_sql(rule: Rule) -> str:
    return f"{rule.fires} AND NOT {rule.is_expected}"


def _flag_struct_sql(rule: Rule) -> str:
    return f"""struct(
        dataset, table_name, column_name, '{rule.name}' AS rule_name,
        {rule.severity} AS severity, {rule.action} AS suggested_action)"""


def _bitmask_sql(predicates: Iterable[str]) -> str:
    return " | ".join(
        f"IF({predicate}, {1 << bit}L, 0L)" for bit, predicate in enumerate(predicates)
    )


def _get_column_cells(
    tables: TableSet, facts_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    columns_df = facts_df.selectExpr(*COLUMN, "row_count", *extra_exprs)
    return tables.attach(
        tables.cells(columns_df, keep_nulls=True), columns_df, COLUMN, row="row_seq"
    )


def _get_cells_for_rule(tables: TableSet, facts_df: DataFrame, rule: Rule) -> DataFrame:
    active_df = facts_df.where(_is_active_sql(rule))
    return _get_column_cells(
        tables, active_df, "to_table_id", f"{_flag_struct_sql(rule)} AS flag"
    )


def _flag_invalid_cells(
    tables: TableSet, facts_df: DataFrame, rules: list[Rule], settings: Settings
) -> DataFrame:
    """Flag invalid cells using one bit per rule, so a single comparison filters out valid cells."""
    active_df = with_columns(
        facts_df, active=_bitmask_sql(map(_is_active_sql, rules))
    ).where("active != 0")
    flags_sql = f"array({', '.join(map(_flag_struct_sql, rules))}) AS flags"
    extra_exprs = ("expected_type", "low_fence", "high_fence", "active", flags_sql)
    cells_df = _get_column_cells(tables, active_df, *extra_exprs)
    violation_mask_sql = f"active & ({_bitmask_sql(rule.cell for rule in rules)})"
    parse_mask = sum(
        1 << bit for bit, rule in enumerate(rules) if _NEEDS_PARSING.search(rule.cell)
    )
    described_df = describe_values(
        cells_df, settings, parse=f"active & {parse_mask} != 0"
    )
    invalid_df = with_columns_no_inline(described_df, broken=violation_mask_sql).where(
        "broken != 0"
    )
    return with_columns(
        invalid_df,
        flag="explode(filter(flags, (flag, bit) -> getbit(broken, bit) = 1))",
    )
