"""Tests for sketch-based estimates on inputs too large for the sketches to be exact."""

import pytest

from tablevet.operators import sketches
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import with_columns
from tests.helpers import SETTINGS, collect_by_key

NUM_ROWS = 300_000


def generate_source(spark, num_rows, **column_exprs):
    df = with_columns(spark.range(num_rows, numPartitions=7), **column_exprs).drop("id")
    return DataFrameSource.of(spark, {"generated": df})


def test_estimates_cardinalities(spark):
    source = generate_source(
        spark, NUM_ROWS, whole="id", half="id DIV 2", holed="nullif(id, 7)", none="'NA'"
    )
    actual = collect_by_key(
        sketches.estimate_cardinalities(source, SETTINGS), "column_name"
    )
    assert actual["half"]["approx_distinct"] == pytest.approx(NUM_ROWS / 2, rel=0.05)
    assert actual["none"]["approx_distinct"] == 0
    assert [name for name, row in actual.items() if row["maybe_key"]] == ["whole"]


def test_estimates_quartiles(spark):
    source = generate_source(spark, NUM_ROWS, rank="id + 1", words="'many'")
    actual = collect_by_key(
        sketches.estimate_quartiles(source, SETTINGS), "column_name"
    )
    quartiles = [actual["rank"][field] / NUM_ROWS for field in ("q1", "median", "q3")]
    assert quartiles == pytest.approx([0.25, 0.5, 0.75], abs=0.005)
    assert (actual["words"]["number_count"], actual["words"]["low_fence"]) == (0, None)


def test_estimates_frequent_values_in_long_tailed_data(spark):
    value_expr = """CASE
        WHEN id % 3 = 0 THEN 'hot' WHEN id < 4500 THEN 'edge' WHEN id < 6700 THEN 'low' END"""
    source = generate_source(
        spark, NUM_ROWS, code=f"coalesce({value_expr}, string(id))"
    )
    actual = collect_by_key(
        sketches.estimate_frequent_values(source, SETTINGS), "raw_value"
    )
    counts = {value: row["approx_count"] for value, row in actual.items()}
    assert counts == pytest.approx(
        {"hot": NUM_ROWS / 3, "edge": NUM_ROWS / 100}, abs=0.005 * NUM_ROWS
    )


def test_estimates_containment_across_cardinality_ratios(spark):
    sources = generate_source(
        spark,
        NUM_ROWS,
        tiny="id % 5 - 1",
        large="id + 120000",
        skewed="IF(id < 200000, 1, -id)",
    )
    targets = generate_source(spark, NUM_ROWS, key="concat(id, '.0')")
    actual = collect_by_key(
        sketches.estimate_containment(sources, targets, SETTINGS), "column_name"
    )
    containment = {name: row["approx_containment"] for name, row in actual.items()}
    assert containment == pytest.approx(
        {"tiny": 0.8, "large": 0.6, "skewed": 0}, abs=0.05
    )
    assert [name for name, row in actual.items() if row["is_candidate"]] == ["tiny"]
