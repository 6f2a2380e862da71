"""Find root ancestors and connected components in a logarithmic number of iterations.

Each iteration is materialized to a scratch table, which truncates lineage and survives executor
loss. Joins then read plain tables, so adaptive query execution can handle skew from hot nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.support.frames import with_columns, aggregate_by, union_all
from tablevet.support.scratch import materialize

_JUMPS_PER_PASS = 3


def find_root_ancestors(pointers_df: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``parent`` to its root (a node with a null parent) by pointer jumping.

    If ``ends`` is true, ``ancestor`` is the root and ``steps`` is the distance to it. Otherwise
    ``ancestor`` lies on a cycle, and every node on a cycle is the ancestor of some node.
    """
    unresolved_df = pointers_df.selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "IF(parent IS NULL, 0L, 1L) AS steps",
        "parent IS NULL AS ends",
    )
    resolved_dfs: list[DataFrame] = []
    previous_counts = None
    while True:
        current_df = materialize(unresolved_df, "pointers")
        all_nodes_df = union_all([*resolved_dfs, current_df])
        unresolved_df = current_df.where("NOT ends")
        counts = unresolved_df.selectExpr(
            "count(*)", "count(DISTINCT ancestor)"
        ).first()
        # Once an iteration resolves no nodes and merges no ancestors, jumps only go around cycles.
        if counts[0] == 0 or counts == previous_counts:
            return all_nodes_df
        previous_counts = counts
        resolved_dfs.append(current_df.where("ends"))
        next_hop_df = all_nodes_df.selectExpr(
            "node AS ancestor", "struct(ancestor, steps, ends) AS ahead"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved_df = unresolved_df.join(next_hop_df, "ancestor").selectExpr(
                "node", "ahead.ancestor", "steps + ahead.steps AS steps", "ahead.ends"
            )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``'s smallest node.

    Each node points to its smallest neighbour if that is smaller than itself. The resulting trees
    are contracted to their roots, and the edges between different roots feed the next iteration.
    Every two iterations at least halve the node count.
    """
    edges_df = materialize(edges_df, "edges")
    labels_df = edges_df.selectExpr("explode(array(a, b)) AS node").distinct()
    labels_df = with_columns(labels_df, component="node")
    while not edges_df.isEmpty():
        bidirectional_df = edges_df.selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)"
        )
        pointers_df = aggregate_by(
            bidirectional_df,
            ["node"],
            parent="min(IF(neighbour < node, neighbour, NULL))",
        )
        roots_df = find_root_ancestors(pointers_df)
        labels_df = _relabel(labels_df, "component", roots_df)
        contracted_df = _relabel(_relabel(edges_df, "a", roots_df), "b", roots_df)
        edges_df = materialize(contracted_df.where("a != b").distinct(), "edges")
    return labels_df.select("node", "component")


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    lookup_df = roots_df.selectExpr(f"node AS {column}", "ancestor AS root")
    joined_df = df.join(lookup_df, column, "left")
    return with_columns(joined_df, **{column: f"coalesce(root, {column})"}).drop("root")
