"""Tests for hierarchies and connected components with long chains, cycles and high-degree nodes."""

import random

from tablevet.operators.graph import connected_components
from tablevet.operators.hierarchy import trace_hierarchy
from tablevet.support.frames import create_local_df
from tests.brute.answers import resolve_hierarchy
from tests.helpers import SETTINGS, create_raw_df


def collect_hierarchy(spark, rows):
    raw_df = create_raw_df(spark, ["id", "boss"], rows)
    return sorted(map(tuple, trace_hierarchy(raw_df, "id", "boss", SETTINGS).collect()))


def test_hierarchy_classifies_roots_orphans_and_cycles(spark):
    rows = [("1", "NA"), ("2.0", " 1"), ("2", "9"), ("3", "77")]
    rows += [("4", "4"), ("5", "4"), (None, "1")]
    assert collect_hierarchy(spark, rows) == [
        ("1", "root", "1", 0),
        ("2", "root", "1", 1),
        ("3", "orphan", "3", 0),
        ("4", "cycle", None, None),
        ("5", "into_cycle", None, None),
    ]


def test_empty_hierarchy(spark):
    assert collect_hierarchy(spark, []) == []


def test_deep_chains_and_long_cycles_match_brute_force(spark):
    rng = random.Random(8)
    parents = {f"chain{i}": f"chain{i - 1}" if i else None for i in range(70)}
    parents |= {f"ring{i}": f"ring{(i + 1) % 64}" for i in range(64)}
    parents |= {f"tail{i}": f"tail{i - 1}" if i else "ring0" for i in range(1100)}
    parents |= {f"any{i}": f"any{rng.randrange(305)}" for i in range(300)}
    parents |= {f"fan{i}": "chain3" for i in range(700)}
    assert collect_hierarchy(spark, parents.items()) == sorted(
        resolve_hierarchy(parents)
    )


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = random.Random(9).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 900)),
    ]
    edges_df = create_local_df(
        spark, ({"a": a, "b": b} for a, b in [*edges, (-2, -1)]), "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(500, 900), 999], 500),
        **dict.fromkeys([-2, -1], -2),
    }
