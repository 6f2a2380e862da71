"""Check whether a self-referencing table forms a valid hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.functions.text import with_normalized_keys
from tablevet.operators.graph import find_root_ancestors
from tablevet.settings import Settings
from tablevet.support.frames import aggregate_by, union_all
from tablevet.support.scratch import materialize


def trace_hierarchy(
    df: DataFrame,
    key_col: str,
    parent_col: str,
    settings: Settings,
    order_by: str = "row_seq",
) -> DataFrame:
    """Trace the ancestors of each distinct normalised ``key_col`` value through ``parent_col``.

    ``outcome`` is ``root`` if the path ends at a row without a parent and ``orphan`` if it ends at
    a row whose parent is unknown; ``top_key`` is that row's key and ``depth`` the distance to it.
    Otherwise it is ``cycle`` for keys on a cycle and ``into_cycle`` for keys that lead into one.
    A duplicated key takes the parent from its first row.
    """
    cells_df = df.select(df[key_col], df[parent_col], df[order_by]).toDF(
        "id", "above", "row_seq"
    )
    normalized_df = with_normalized_keys(
        cells_df, settings, node=cells_df["id"], named_parent=cells_df["above"]
    )
    nodes_df = aggregate_by(
        normalized_df.where("node IS NOT NULL"),
        ["node"],
        named_parent="min_by(named_parent, row_seq)",
    )
    nodes_df = materialize(nodes_df, "hierarchy")
    parent_lookup_df = nodes_df.selectExpr("node AS named_parent", "node AS parent")
    ancestors_df = find_root_ancestors(
        nodes_df.join(parent_lookup_df, "named_parent", "left")
    )

    root_outcomes_df = nodes_df.selectExpr(
        "node AS ancestor", "IF(named_parent IS NULL, 'root', 'orphan') AS outcome"
    )
    resolved_df = ancestors_df.where("ends").join(root_outcomes_df, "ancestor")
    unresolved_df = ancestors_df.where("NOT ends")
    cycle_nodes_df = unresolved_df.selectExpr(
        "ancestor AS node", "'cycle' AS outcome"
    ).distinct()
    return union_all(
        [
            resolved_df.selectExpr(
                "node", "outcome", "ancestor AS top_key", "int(steps) AS depth"
            ),
            unresolved_df.join(cycle_nodes_df, "node", "left").selectExpr(
                "node", "coalesce(outcome, 'into_cycle') AS outcome"
            ),
        ]
    )
