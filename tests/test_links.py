"""Tests that relationship discovery stays exact and has bounded cost with very many keys."""

import random
from dataclasses import replace

import pytest
from tablevet.operators import links
from tablevet.support.joins import tiled_join
from tests.helpers import (
    SETTINGS,
    diagnose,
    collect_rows,
    make_table,
)

RELATIONSHIP_COLUMNS = (
    "dataset from_table from_column to_table to_column match_pct orphan_count".split()
)


def make_csv(header, *columns):
    return "\n".join(
        [header, *(",".join(map(str, row)) for row in zip(*columns))]
    ).encode()


def test_column_names_match_even_when_case_changes_tokenization(spark):
    people = make_table("people", orcid_id=[1, 2])
    papers = make_table("papers", ORCID_iD=[1, 1, 7])
    [relationship] = collect_rows(diagnose(spark, people, papers).links)
    assert (relationship["from_column"], relationship["to_column"]) == (
        "ORCID_iD",
        "orcid_id",
    )


def test_tiled_join_spreads_key_skewed_on_both_sides_across_partitions(spark):
    left_df = spark.range(90).selectExpr("IF(id < 60, 0, id) AS k", "id AS a")
    right_df = left_df.toDF("k", "b")
    joined_df = tiled_join(left_df, right_df, ["k"], ("a", "b"), side=10)
    assert sorted(joined_df.collect()) == sorted(left_df.join(right_df, "k").collect())
    assert (
        joined_df.where("k = 0").selectExpr("spark_partition_id()").distinct().count()
        > 1
    )
