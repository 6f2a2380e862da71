"""Infer foreign keys from column names and value overlap.

All columns are matched to all keys in a single equi-join on the normalised value. Both sides are
deduplicated per column, so a hot key is one row and duplicate parent keys cause no fan-out.

In a scope with thousands of keys, a value such as 1 would still match them all. Keys with identical
value sets are therefore merged, and values found in more than a few keys are excluded from the join
and counted afterwards, only for pairs whose outcome they can affect. Neither step changes results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablevet.functions.formats import percent_sql
from tablevet.functions.text import normalize_key
from tablevet.operators.values import TEXT
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN, TABLE, TableSet
from tablevet.support.frames import (
    with_columns,
    top_n_per_group,
    collect_sorted_sql,
    select_columns,
    aggregate_by,
    union_all,
)
from tablevet.support.joins import tiled_join
from tablevet.support.scratch import materialize

LINK_KEYS = [*COLUMN, "to_table_id"]

_PAIR_KEYS = [*COLUMN, "key_set"]
# Put the value first: Spark sorts quickly only when the leading key has high cardinality.
_VALUE_JOIN_KEYS = ["key", "scope"]
_KEY_CHECKSUM_SQL = "bit_xor(xxhash64(key))"
_TARGET_NAMES = {"to_table": "table_name", "to_column": "key_column"}


def key_values(profiled_values_df: DataFrame) -> DataFrame:
    """Return the distinct normalised values of each column, with their frequencies."""
    normalized_df = with_columns(
        profiled_values_df.where("NOT is_missing"), key=normalize_key(expr(TEXT))
    )
    return aggregate_by(
        normalized_df,
        ["scope", *COLUMN, "key"],
        frequency="sum(frequency)",
        first_row="min(first_row)",
    )


def _get_parent_key_values(
    tables: TableSet, normalized_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the normalised values of each table's reference key."""
    key_columns_df = keys_df.selectExpr(
        *TABLE, "key_position AS column_position", "row_count"
    )
    return tables.attach(normalized_df, key_columns_df, COLUMN).select(
        "scope", "key", *TABLE
    )


def link_targets(keys_df: DataFrame) -> DataFrame:
    """Return the tables that have a reference key, each with a ``key_set`` ID for its values."""
    return select_columns(
        keys_df.where("key_column IS NOT NULL"),
        "scope table_id table_name key_column key_position row_count key_set",
        key_set="table_id",
    )


def filter_targets_in_large_scopes(targets_df: DataFrame, threshold: int) -> DataFrame:
    """Return targets in scopes with over ``threshold`` targets; only these can have common values."""
    large_scopes_df = targets_df.groupBy("scope").count().where(f"count > {threshold}")
    return targets_df.join(large_scopes_df, "scope", "left_semi")


def merge_equal_keys(
    tables: TableSet,
    normalized_df: DataFrame,
    targets_df: DataFrame,
    candidates_df: DataFrame,
) -> DataFrame:
    """Assign the same ``key_set`` to targets in ``candidates_df`` whose keys have identical values.

    Keys are matched by size and checksum, then an anti-join verifies that no value is missing.
    """
    values_df = _get_parent_key_values(tables, normalized_df, candidates_df)
    checksums_df = aggregate_by(
        values_df, ["scope", *TABLE], size="count(*)", digest=_KEY_CHECKSUM_SQL
    )
    checksums_df = materialize(checksums_df, "key-digests")
    join_keys = ["scope", "size", "digest"]
    canonical_df = materialize(
        aggregate_by(checksums_df, join_keys, twin="min(table_id)"), "key-sets"
    )
    matches_df = (
        checksums_df.join(canonical_df, join_keys)
        .where("twin != table_id")
        .select(*TABLE, "twin")
    )
    collisions_df = values_df.join(matches_df, TABLE).join(
        values_df.selectExpr("table_id AS twin", "key"), ["twin", "key"], "left_anti"
    )
    verified_df = matches_df.join(
        collisions_df.select(*TABLE).distinct(), TABLE, "left_anti"
    )
    merged_df = with_columns(
        targets_df.join(verified_df, TABLE, "left"), key_set="coalesce(twin, table_id)"
    )
    return materialize(merged_df.drop("twin"), "link-targets")


def get_key_set_values(
    tables: TableSet, normalized_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return the values of each key set as (``scope``, ``key``, ``key_set``) rows."""
    canonical_df = targets_df.where("table_id = key_set")
    return _get_parent_key_values(
        tables, normalized_df, canonical_df
    ).withColumnRenamed("table_id", "key_set")


def find_common_values(parents: DataFrame, threshold: int) -> DataFrame:
    """Return the values that occur in more than ``threshold`` key sets within their scope."""
    return (
        parents.groupBy(*_VALUE_JOIN_KEYS)
        .count()
        .where(f"count > {threshold}")
        .drop("count")
    )


def get_foreign_key_candidates(
    normalized_df: DataFrame, columns_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return non-empty columns other than reference keys, with their distinct key counts."""
    non_key_columns_df = columns_df.join(
        keys_df.select(*TABLE, "key_position"), TABLE
    ).where("value_count > 0 AND NOT column_position <=> key_position")
    key_counts_df = aggregate_by(normalized_df, COLUMN, key_count="count(*)")
    return select_columns(
        non_key_columns_df.join(key_counts_df, COLUMN, "left"),
        """scope table_id column_position from_table from_column is_reference_like row_count
        value_count key_count""",
        from_table="table_name",
        from_column="column_name",
    )


def get_source_values(
    tables: TableSet, normalized_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Return the normalised values of the source columns."""
    return tables.attach(normalized_df, sources_df.select(*COLUMN, "row_count"), COLUMN)


def count_overlaps(
    children: DataFrame, parents: DataFrame, common_df: DataFrame | None = None
) -> DataFrame:
    """Count matching values and cells per source and key set, excluding values in ``common_df``."""
    rare_df = (
        parents
        if common_df is None
        else parents.join(common_df, _VALUE_JOIN_KEYS, "left_anti")
    )
    return _count_matches(children.join(rare_df, _VALUE_JOIN_KEYS))


def filter_common_values(values_df: DataFrame, common_df: DataFrame) -> DataFrame:
    """Keep the source or key set values found in ``common_df`` and materialize the result."""
    return materialize(
        values_df.join(common_df, _VALUE_JOIN_KEYS, "left_semi"), "common-values"
    )


def _compute_min_rare_matches(children: DataFrame, needs: DataFrame) -> DataFrame:
    """Compute how many rare values a key must match per source, assuming all common ones match."""
    counts_df = aggregate_by(children, COLUMN, common="count(*)").join(needs, COLUMN)
    return materialize(
        counts_df.selectExpr(*COLUMN, "needed - common AS lacking"), "link-needs"
    )


def complete_known_pairs(
    shared: DataFrame, needs: DataFrame, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Add common-value matches to existing overlaps that could reach the minimum in ``needs``."""
    candidates_df = shared.join(
        _compute_min_rare_matches(children, needs), COLUMN
    ).where("lacking <= matched_count")
    probe_df = tiled_join(
        candidates_df.select(*_PAIR_KEYS), children, COLUMN, ("key_set", "key")
    )
    return aggregate_by(
        union_all(
            [
                shared,
                _count_matches(probe_df.join(parents, [*_VALUE_JOIN_KEYS, "key_set"])),
            ]
        ),
        _PAIR_KEYS,
        matched_count="sum(matched_count)",
        matched_cells="sum(matched_cells)",
    )


def add_unknown_pairs(
    shared: DataFrame, needs: DataFrame, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Add new overlaps for sources whose common values alone could reach the minimum in ``needs``."""
    probe_df = children.join(
        _compute_min_rare_matches(children, needs).where("lacking < 1"),
        COLUMN,
        "left_semi",
    )
    matches_df = tiled_join(
        probe_df, parents, _VALUE_JOIN_KEYS, (", ".join(COLUMN), "key_set")
    )
    return union_all(
        [shared, _count_matches(matches_df).join(shared, _PAIR_KEYS, "left_anti")]
    )


def _count_matches(matches_df: DataFrame) -> DataFrame:
    return aggregate_by(
        matches_df, _PAIR_KEYS, matched_count="count(*)", matched_cells="sum(frequency)"
    )


def compute_min_matches(
    sources_df: DataFrame,
    links_df: DataFrame,
    members_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute the minimum match count per source for a key to compete with those in ``links_df``."""
    threshold_sql = f"ceil({settings.link_containment_pct} * key_count / 100)"
    best_links_df = links_df.select("dataset", *COLUMN, "name_match", "matched_count")
    dataset_sources_df = sources_df.join(members_df.select("dataset", *TABLE), TABLE)
    return aggregate_by(
        dataset_sources_df.join(best_links_df, ["dataset", *COLUMN], "left").where(
            "name_match OR is_reference_like"
        ),
        COLUMN,
        needed=f"min(IF(name_match, matched_count, greatest(matched_count, {threshold_sql})))",
    )


def compute_containment_matrix(
    sources_df: DataFrame, targets_df: DataFrame, shared: DataFrame
) -> DataFrame:
    """Compute the fraction of each source's distinct values contained in each key in its scope."""
    keys_df = select_columns(
        targets_df, "scope key_set to_table to_column", **_TARGET_NAMES
    )
    pairs_df = sources_df.join(keys_df, "scope").join(
        shared, [*COLUMN, "key_set"], "left"
    )
    return with_columns(
        pairs_df.fillna(0, ["matched_count"]), containment="matched_count / key_count"
    )


def _join_keys_sql(name_col: str, name_only_predicate: str) -> str:
    """Build SQL that generates the join keys on which a source can match a target.

    Within a key set, they can match by column name, by table or by values alone. Where
    ``name_only_predicate`` holds, they can also match by name without any value overlap.
    """
    return f"""explode(array(
        concat(key_set, ' named ', lower({name_col})),
        concat(key_set, ' in ', table_id),
        concat(key_set, ' anywhere'),
        IF({name_only_predicate}, concat('named ', lower({name_col})), NULL)))"""


def shortlist_targets(targets_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the top two targets per dataset and join key (``route``).

    Targets on the same route tie on everything but name. The last by name is selected unless it
    belongs to the source's own table, so two candidates are always enough.
    """
    candidates_df = select_columns(
        targets_df.join(members_df.select("dataset", *TABLE), TABLE),
        "dataset route to_table_id to_table to_column",
        route=_join_keys_sql("key_column", "true"),
        to_table_id="table_id",
        **_TARGET_NAMES,
    )
    order_by = "to_table DESC, to_column DESC, to_table_id DESC"
    return top_n_per_group(candidates_df, ["dataset", "route"], order_by, 2)


def select_best_links(
    sources_df: DataFrame,
    shortlist_df: DataFrame,
    shared: DataFrame,
    members_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Select the most likely referenced key for each dataset and source column.

    A key qualifies if it has the column's name, or contains most of the values of a column with a
    reference-like name. Name matches rank above value overlap. Ties go to the table's own key, then
    to the table whose name sorts last. ``members_df`` lists the tables of each dataset; links never
    cross datasets.
    """
    members_df = members_df.select("dataset", *TABLE)
    unmatched_df = with_columns(
        sources_df.select(*COLUMN), matched_count="0L", matched_cells="0L"
    )
    candidates_df = (
        union_all([shared, unmatched_df])
        .join(sources_df, COLUMN)
        .join(members_df, TABLE)
    )
    candidates_df = with_columns(
        candidates_df, route=_join_keys_sql("from_column", "matched_count = 0")
    )
    is_contained_sql = (
        f"100 * matched_count >= {settings.link_containment_pct} * key_count"
    )
    eligible_df = with_columns(
        candidates_df.join(shortlist_df, ["dataset", "route"]),
        name_match="lower(from_column) = lower(to_column) AND table_id != to_table_id",
    ).where(
        f"name_match OR (is_reference_like AND key_count > 1 AND {is_contained_sql})"
    )
    source_cols = [
        "dataset",
        *COLUMN,
        "from_table",
        "from_column",
        "row_count",
        "value_count",
    ]
    best_links_df = aggregate_by(
        eligible_df,
        [*source_cols, "key_count"],
        best="""max(struct(
            name_match, matched_count, table_id = to_table_id AS is_self_reference,
            to_table, to_column, to_table_id, matched_cells))""",
    )
    return with_columns(
        best_links_df.selectExpr(*source_cols, "key_count", "best.*"),
        containment="matched_count / key_count",
        cardinality="IF(key_count = value_count, 'one_to_one', 'many_to_one')",
        null_count="row_count - value_count",
        orphan_count="value_count - matched_cells",
        match_pct=percent_sql("matched_cells", "value_count"),
        detection_method=f"IF(name_match, IF({is_contained_sql}, 'both', 'name_match'), 'value_overlap')",
        confidence=f"IF(name_match, IF({is_contained_sql}, 0.95D, 0.7D), 0.6D)",
    )


def with_link_roles(columns_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add each column's link details and ``semantic_role``, marking linked columns as foreign keys."""
    join_keys = ["dataset", *COLUMN]
    existing_cols = set(columns_df.columns)
    link_cols = [name for name in links_df.columns if name not in existing_cols]
    return with_columns(
        columns_df.join(links_df.selectExpr(*join_keys, *link_cols), join_keys, "left"),
        semantic_role="IF(to_table_id IS NULL, profiled_role, 'foreign_key')",
        is_self_reference="coalesce(is_self_reference, false)",
    )


def find_orphan_values(
    tables: TableSet, normalized_df: DataFrame, keys_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each link's distinct normalised source values that are missing from the parent key."""
    broken_links_df = (
        links_df.where("orphan_count > 0").select(*LINK_KEYS, "row_count").distinct()
    )
    parents = _get_parent_key_values(tables, normalized_df, keys_df).withColumnRenamed(
        "table_id", "to_table_id"
    )
    return tables.attach(normalized_df, broken_links_df, COLUMN).join(
        parents, ["key", "to_table_id"], "left_anti"
    )


def orphan_samples(orphans_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` orphan values, in code point order, for each link with orphans."""
    samples_df = top_n_per_group(orphans_df, LINK_KEYS, "key", limit)
    return aggregate_by(samples_df, LINK_KEYS, orphan_samples=collect_sorted_sql("key"))
