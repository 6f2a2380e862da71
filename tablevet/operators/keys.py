"""Infer each table's primary key candidates and the reference key that foreign keys may target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.settings import Settings
from tablevet.sources.base import TABLE, TableSet
from tablevet.support.frames import with_columns, collect_sorted_sql, aggregate_by
from tablevet.support.scratch import materialize

_PAIR_KEYS = [*TABLE, "pair_index"]

# Necessary conditions for a composite key, checked from the profile alone: no nulls, enough
# combinations, and enough distinct values in each column to cover the other's most frequent value.
_MAY_BE_COMPOSITE_KEY = """
    a.null_count = 0 AND b.null_count = 0
    AND double(a.distinct_count) * b.distinct_count >= row_count
    AND a.top_frequency <= b.distinct_count AND b.top_frequency <= a.distinct_count"""

_CANDIDATE_PAIRS_SQL = f"""flatten(transform(ranked, (a, i) -> transform(
    filter(ranked, (b, j) -> j > i AND size(single_keys) = 0 AND {_MAY_BE_COMPOSITE_KEY}),
    b -> named_struct(
        'names', array(a.column_name, b.column_name),
        'positions', array(a.column_position, b.column_position)))))"""


def key_prospects(columns_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per table with its size, ``single_keys`` and candidate column ``pairs``.

    ID-like columns rank first. Pairs are generated only for tables without a single-column key;
    for those tables, ``unpaired`` lists the columns excluded by the search limit.
    """
    key_sql = "struct(column_name, column_position, is_id_like)"
    column_stats_sql = "struct(column_name, column_position, null_count, distinct_count, top_frequency)"
    ranked_sql = collect_sorted_sql(
        column_stats_sql, order="struct(NOT is_id_like, column_position)"
    )
    tables_df = aggregate_by(
        columns_df,
        ["scope", *TABLE, "table_name"],
        row_count="max(row_count)",
        column_count="int(count(*))",
        missing_cell_count="sum(null_count)",
        first_column=f"min_by({key_sql}, column_position)",
        single_keys=collect_sorted_sql(
            key_sql, "struct(NOT is_id_like, column_name)", "is_single_key"
        ),
        ranked=ranked_sql,
    )
    limit = (
        "column_count"
        if settings.composite_columns is None
        else settings.composite_columns
    )
    tables_df = with_columns(
        tables_df,
        ranked=f"slice(ranked, 1, {limit})",
        unpaired=f"filter(ranked, (column, at) -> at >= {limit} AND size(single_keys) = 0)",
    )
    return with_columns(tables_df, pairs=_CANDIDATE_PAIRS_SQL).drop("ranked")


def _find_pairs_with_duplicates(
    tables: TableSet, pairs_df: DataFrame, predicate: str
) -> DataFrame:
    """Return the column pairs with duplicates among the value combinations matching ``predicate``."""
    rows_df = tables.rows(
        pairs_df.selectExpr(*TABLE, "explode(positions) AS column_position")
    )
    pair_values_df = with_columns(
        tables.attach(rows_df, pairs_df, TABLE, row="row_seq"),
        a="get(cells, positions[0])",
        b="get(cells, positions[1])",
    )
    counts_df = aggregate_by(
        pair_values_df.where(predicate), [*_PAIR_KEYS, "a", "b"], copies="count(*)"
    )
    return counts_df.where("copies > 1").select(*_PAIR_KEYS)


def _find_non_unique_pair_indexes(
    tables: TableSet, candidates_df: DataFrame, rows_per_task: int
) -> DataFrame:
    """Return the indexes of the non-unique column pairs in each table.

    One duplicate rules out a pair. For large tables with several pairs, a small hash-based sample
    of the value combinations is checked first, and the rest is shuffled only for the remaining pairs.
    """
    pairs_df = candidates_df.selectExpr(
        *TABLE,
        "row_count",
        f"row_count * (size(pairs) - 1) > {4 * rows_per_task} AS is_large",
        "posexplode(pairs.positions) AS (pair_index, positions)",
    )
    if pairs_df.where("is_large").isEmpty():
        non_unique_df = _find_pairs_with_duplicates(tables, pairs_df, "true")
    else:
        in_sample_sql = "(is_large AND shiftrightunsigned(xxhash64(a, b), 58) = 0)"
        pruned_df = _find_pairs_with_duplicates(
            tables, pairs_df.where("is_large"), in_sample_sql
        )
        pruned_df = materialize(pruned_df.distinct(), "early-clashes")
        remaining_df = pairs_df.join(pruned_df, _PAIR_KEYS, "left_anti")
        non_unique_df = pruned_df.union(
            _find_pairs_with_duplicates(tables, remaining_df, f"NOT {in_sample_sql}")
        )
    return aggregate_by(non_unique_df, TABLE, clashing="collect_set(pair_index)")


def infer_table_keys(
    tables: TableSet, candidates_df: DataFrame, settings: Settings
) -> DataFrame:
    """Check column pairs for uniqueness, then select each table's candidate keys and reference key.

    An ID-like first column is the reference key unless it is part of a composite key. This holds
    even if it has duplicates or nulls, which are then reported as issues. If the first column is
    not ID-like, the best ID-like single-column candidate is used.
    """
    unique_pairs_sql = (
        "filter(pairs, (pair, i) -> NOT coalesce(array_contains(clashing, i), false))"
    )
    validated_df = with_columns(
        candidates_df.join(
            _find_non_unique_pair_indexes(
                tables, candidates_df, settings.rows_per_task
            ),
            TABLE,
            "left",
        ),
        composite_keys=f"slice({unique_pairs_sql}, 1, {settings.composite_keys})",
    )
    keys_df = with_columns(
        validated_df,
        primary_key_candidates="""concat(
            transform(single_keys, key -> array(key.column_name)), composite_keys.names)""",
        key="""CASE
            WHEN NOT first_column.is_id_like THEN get(filter(single_keys, k -> k.is_id_like), 0)
            WHEN NOT array_contains(flatten(composite_keys.positions), 0) THEN first_column END""",
    )
    return with_columns(
        keys_df,
        key_position="key.column_position",
        key_column="key.column_name",
        key_basis="""CASE
            WHEN key IS NULL THEN 'none'
            WHEN first_column.is_id_like THEN 'first_column'
            ELSE 'unique_column' END""",
    ).drop("first_column", "pairs", "clashing", "key")
