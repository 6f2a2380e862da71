"""Tests for column and table profiling: thresholds, edge-case tables and partitioned execution."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tablevet.plans.profile import COLUMN_DETAILS, Profile, one_pass_profile
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import create_local_df
from tests.brute.tables import Table
from tests.helpers import (
    SETTINGS,
    assert_rows_approx_equal,
    collect_by_key,
    make_source,
    collect_rows,
    make_table,
)

PROFILE_COLUMNS = """table_name column_name detected_type expected_type null_count null_pct distinct_count
    unique_pct is_unique sample_values top_values top_counts nonconforming_count
    nonconforming_samples min_value max_value mean_value std_value zero_count negative_count q1
    median q3 low_fence high_fence outlier_count outlier_samples min_date max_date
    invalid_date_count invalid_date_samples future_date_count detected_formats min_length max_length
    whitespace_count whitespace_samples invalid_char_count invalid_char_samples
    case_variants_count""".split()

EDGE_CASE_TABLE = make_table(
    "edges",
    nine_in_ten=[*range(9), "word"],
    eight_in_ten=[*range(8), "word", "other"],
    three_in_five=list("aabbc"),
    four_in_five=list("aabcd"),
    zero_one=[0, 1, 1],
    three_spellings=["Y", "y", "N"],
    far_out=[1, 2, 3, 4, 100],
    on_the_fence=[1, 2, 3, 4, 7],
    lone=["-0"],
    shifted=[10**12 + step / 4 for step in range(10)],
    price=[None, "NA"],
    created_at=[
        "2020-01-01",
        "2020-01-01 10:00",
        "31/02/2020",
        "soon",
        "2025-01-01 00:00:01",
    ],
    # The mis-encoded names are synthetic test data.
    place=[
        "Évry ",
        "évry",
        "ÉVRY",
        "CafÃ©",
        "caf\N{REPLACEMENT CHARACTER}",
        "ΟΔΟΣ",
        "οδος",
        "😀",
    ],
)
EMPTY_TABLE = Table("empty", ["order_id", "odd `name`.1", "total"], [])


@pytest.fixture(scope="module")
def profile(spark):
    return Profile(make_source(spark, EDGE_CASE_TABLE, EMPTY_TABLE), SETTINGS)


@pytest.fixture(scope="module")
def column(profile):
    return collect_by_key(profile.column_facts(*COLUMN_DETAILS), "column_name")


def test_profile_matches_brute_force(column):
    expected = [col.profile for col in EDGE_CASE_TABLE.columns + EMPTY_TABLE.columns]
    assert_rows_approx_equal(column.values(), expected, PROFILE_COLUMNS)


@pytest.mark.parametrize(
    ("name", "detected", "expected", "role"),
    [
        ("nine_in_ten", "mixed", "integer", "measure"),
        ("eight_in_ten", "mixed", "string", "text"),
        ("three_in_five", "string", "string", "category"),
        ("four_in_five", "string", "string", "text"),
        ("zero_one", "integer", "integer", "flag"),
        ("three_spellings", "boolean", "boolean", "text"),
        ("price", "string", "float", "measure"),
        ("created_at", "mixed", "date", "date"),
        ("order_id", "string", "string", "identifier"),
    ],
)
def test_infers_types_and_roles(column, name, detected, expected, role):
    row = column[name]
    assert (row["detected_type"], row["expected_type"]) == (detected, expected)
    assert row["profiled_role"] == role


def test_computes_quartiles_and_outlier_fences(column):
    fields = ("q1", "median", "q3", "low_fence", "high_fence", "outlier_samples")
    assert [column["far_out"][field] for field in fields] == [2, 3, 4, -1, 7, [100]]
    assert column["on_the_fence"]["outlier_count"] == 0


def test_stddev_is_stable_with_large_offset_and_null_for_single_value(column):
    assert column["shifted"]["std_value"] == 0.7569
    assert (column["lone"]["std_value"], column["lone"]["zero_count"]) == (None, 1)


def test_every_column_pair_is_candidate_key_for_empty_table(profile):
    stats = collect_by_key(profile.table_facts("duplicates"), "table_name")["empty"]
    assert (stats["row_count"], stats["duplicate_row_count"], stats["key_column"]) == (
        0,
        0,
        None,
    )
    assert len(stats["primary_key_candidates"]) == 3


def test_multi_pass_quartiles_are_exact(spark):
    rng = random.Random(3)
    table = make_table(
        "numbers",
        uniform=[rng.uniform(-5, 5) for _ in range(1500)],
        hot=[rng.choice([7, 7, rng.gauss(7, 1)]) for _ in range(1499)],
        wild=[1e150, -1e150, *(1e6 + rng.random() / 1000 for _ in range(1496))],
        same_double=[10**30 + step for step in range(1497)],
    )
    profile = Profile(make_source(spark, table), replace(SETTINGS, rows_per_task=8))
    for name, row in collect_by_key(
        profile.column_facts("quartiles"), "column_name"
    ).items():
        expected = [table[name].quantile(q) for q in (0.25, 0.5, 0.75)]
        assert [row["q1"], row["median"], row["q3"]] == pytest.approx(
            expected, rel=1e-14
        )


@pytest.mark.parametrize("rows_per_task", [1, SETTINGS.rows_per_task])
def test_detects_primary_key_candidates(spark, rows_per_task):
    grid = [(x, y) for x in range(30) for y in range(30)]
    xs = [x for x, _ in grid]
    ys = [y for _, y in grid]
    sums = [(x + y) % 30 for x, y in grid]
    tables = [
        make_table(
            "single",
            name=["b", "a"],
            zone_code=[1, 2],
            area_id=[3, 4],
            gap_id=[1, None],
        ),
        make_table(
            "lines", order_id=xs, copy=xs, line_no=ys, total=sums, other=sums[::-1]
        ),
        make_table("one_clash", order_id=xs, line_no=[1, *ys[1:31], 0, *ys[32:]]),
        make_table(
            "repeats", a=["x"] * 3 + ["x,"], b=[",y"] * 3 + ["y"], c=[None, "", "", ""]
        ),
        make_table(
            "eleventh", **{f"c{i}": [0, 0, 1, 1] for i in range(10)}, last=[0, 1, 0, 1]
        ),
    ]
    profile = Profile(
        make_source(spark, *tables), replace(SETTINGS, rows_per_task=rows_per_task)
    )
    actual = collect_by_key(profile.table_facts("duplicates"), "table_name")
    for table in tables:
        keys = [[column] for column in table.single_keys] + table.composite_keys
        assert actual[table.name]["primary_key_candidates"] == [
            [c.name for c in k] for k in keys
        ]
    assert {
        name: (row["key_column"], row["key_basis"]) for name, row in actual.items()
    } == {
        "single": ("area_id", "unique_column"),
        "lines": (None, "none"),
        "one_clash": ("order_id", "first_column"),
        "repeats": (None, "none"),
        "eleventh": (None, "none"),
    }
    assert actual["repeats"]["duplicate_row_count"] == 2


def test_one_pass_profile_preserves_types_and_distinct_counts_of_long_values(spark):
    long_text = "many words " * 500
    table = make_table(
        "long",
        texts=[long_text, long_text, long_text + " ", long_text + "x"],
        numbers=["1" * 300, "2" * 300 + "e5"],
        gaps=[" " * 300 + "n/a", "\t" * 300 + "yes"],
    )
    profile_df = one_pass_profile(make_source(spark, table), SETTINGS)
    fields = ["column_name", "null_count", "distinct_count", "detected_type"]
    assert_rows_approx_equal(
        collect_rows(profile_df), [column.profile for column in table.columns], fields
    )


def test_typed_columns_are_profiled_by_string_representation(spark):
    cases = {
        "whole double": ([5.0, 0.0, -0.0, float("nan")], "float", 3),
        "endless double": ([1e7, float("inf")], "mixed", 2),
        "exact decimal(6,2)": ([Decimal("1.50")], "float", 1),
        "truth boolean": ([True, False], "boolean", 2),
        "day date": ([date(2020, 1, 1)], "date", 1),
        "skipped_hour timestamp_ntz": (
            [datetime(2024, 3, 10, hour) for hour in (0, 2, 3)],
            "datetime",
            3,
        ),
        "repeated_hour timestamp": (
            [datetime(2024, 11, 3, hour, tzinfo=UTC) for hour in (5, 6)],
            "datetime",
            2,
        ),
        "tags array<string>": ([["a, b"], ["a", "b"]], "string", 2),
    }
    rows = [
        {
            column_ddl.split()[0]: (values + [None] * 4)[i]
            for column_ddl, (values, *_) in cases.items()
        }
        for i in range(4)
    ]
    source = DataFrameSource.of(
        spark, {"typed": create_local_df(spark, rows, ", ".join(cases))}
    )
    actual = sorted(
        collect_rows(Profile(source, SETTINGS).columns),
        key=lambda c: c["column_position"],
    )
    assert [(row["detected_type"], row["distinct_count"]) for row in actual] == [
        (detected_type, distinct_count)
        for _, detected_type, distinct_count in cases.values()
    ]
