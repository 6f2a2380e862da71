"""Tests for relationships, rules, issue ranking and scoring on small datasets with known issues."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tablevet import profile_tables
from tablevet.operators.scoring import summarize_datasets, score_tables
from tablevet.plans.diagnosis import create_single_dataset
from tablevet.rules.base import Rule
from tests.brute.datasets import Dataset, rank_issues
from tests.brute.tables import Table
from tests.helpers import (
    SETTINGS,
    assert_rows_approx_equal,
    diagnose,
    tables_to_dfs,
    collect_by_key,
    collect_rows,
    make_table,
)

ISSUE_COLUMNS = """issue_id table_name column_name rule_name issue_type severity suggested_action
    affected_rows affected_pct is_expected related_issues detected_by confidence""".split()
RELATIONSHIP_COLUMNS = """relationship_id from_table from_column to_table to_column cardinality containment
    match_pct orphan_count orphan_samples null_count detection_method confidence""".split()
SCORE_COLUMNS = "table_name row_count relationships_count issues_count penalty quality_score".split()

HUNDRED_IDS = range(1, 101)
TABLES = [
    make_table("teams", team_id=range(1, 10), label=list("abcdeghij")),
    make_table(
        "staff", staff_id=HUNDRED_IDS, reports_to=[None] * 5 + [2, 5, 8] * 31 + [2, 5]
    ),
    make_table("crowd", crowd_id=range(501, 601), boss=[None] * 6 + [501, 502] * 47),
    make_table(
        "links",
        link_code=list("pqrsu"),
        four_in_five_ref=[597, 598, 599, 600, 601],
        three_in_five_ref=[598, 599, 600, 601, 602],
        one_value_ref=[600] * 5,
        TEAM_ID=["5.0", " 5 ", "05", "NULL", "77"],
    ),
    make_table(
        "gaps",
        gap_code=[f"g{i}" for i in range(99)],
        four=range(96),
        five=range(95),
        fifty=range(50),
        shipped_date=["2020-01-01", "2020-01-02"] * 10,
        full=HUNDRED_IDS,
    ),
    make_table(
        "orders",
        order_no=["A", "A", "A", "B", "C", "D"],
        order_date=["2020-01-05"] * 3 + ["31/12/1899", "2025-01-02", "31/02/2020"],
        date_due=["2020-01-04"] * 3 + ["2030-01-01", "2025-01-02", "2020-01-01"],
        discount=["-0.1"] * 3 + ["15", "1", "oops"],
        fee=["EUR 1"] * 6,
        # The mojibake and typos in these labels are intentional, synthetic test data.
        country=["Germany"] * 3 + ["Germny ", "GERMANY", "EspaÃ±a"],
        vehicle=["automobile"] * 3 + ["automobila", "Austria", "Australia\ufffd"],
    ),
    make_table("keyless", colour=["red", "red", "blue"], size=["s", "s", "m"]),
]


@pytest.fixture(scope="module")
def diagnosis(spark):
    return diagnose(spark, *TABLES)


@pytest.fixture(scope="module")
def issue(diagnosis):
    return collect_by_key(diagnosis.issues, "table_name", "column_name", "rule_name")


def assert_matches_brute_force(diagnosis, tables):
    dataset = Dataset(tables)
    assert_rows_approx_equal(
        collect_rows(diagnosis.issues), rank_issues(dataset.findings), ISSUE_COLUMNS
    )
    assert_rows_approx_equal(
        collect_rows(diagnosis.relationships),
        dataset.links.values(),
        RELATIONSHIP_COLUMNS,
    )
    assert_rows_approx_equal(
        collect_rows(diagnosis.tables), dataset.scores(), SCORE_COLUMNS
    )
    assert_rows_approx_equal(
        collect_rows(diagnosis.summary), [dataset.summary()], list(dataset.summary())
    )


def test_diagnosis_matches_brute_force(diagnosis):
    assert_matches_brute_force(diagnosis, TABLES)


def test_every_table_rule_fires(diagnosis, issue):
    fired_rules = {rule_name for *_, rule_name in issue}
    assert diagnosis.rules.keys() - fired_rules == {
        "issue_unreadable_file",
        "issue_file_encoding",
    }


def test_detects_relationships(diagnosis):
    relationships = collect_by_key(diagnosis.relationships, "from_column")
    assert {
        name: (row["to_table"], row["detection_method"])
        for name, row in relationships.items()
    } == {
        "reports_to": ("staff", "value_overlap"),
        "boss": ("crowd", "value_overlap"),
        "four_in_five_ref": ("crowd", "value_overlap"),
        "TEAM_ID": ("teams", "name_match"),
    }
    assert (
        relationships["TEAM_ID"]["orphan_samples"],
        relationships["TEAM_ID"]["match_pct"],
    ) == (["05", "77"], 50)


@pytest.mark.parametrize(
    ("table", "column", "severity", "action"),
    [
        ("gaps", "four", "low", "impute_median"),
        ("gaps", "five", "medium", "impute_median"),
        ("gaps", "fifty", "high", "impute_median"),
        ("gaps", "gap_code", "critical", "drop_rows"),
        ("gaps", "shipped_date", "info", "keep_as_null"),
        ("staff", "reports_to", "info", "keep_as_null"),
        ("crowd", "boss", "high", "investigate"),
    ],
)
def test_missing_value_severity_and_suggested_action(
    issue, table, column, severity, action
):
    actual = issue[table, column, "issue_missing_values"]
    assert (actual["severity"], actual["suggested_action"]) == (severity, action)
    assert actual["is_expected"] == (severity == "info")


@pytest.mark.parametrize(
    ("column", "rule", "affected", "examples"),
    [
        ("order_no", "duplicate_keys", 3, ["A"]),
        ("discount", "negative_measure", 3, ["-0.1"] * 3),
        ("discount", "discount_range", 4, ["-0.1"] * 3 + ["15.0"]),
        ("order_date,date_due", "date_order", 3, ['["2020-01-05","2020-01-04"]'] * 3),
        ("order_date", "future_date", 1, ["2025-01-02"]),
        ("vehicle", "typo_suspected", 1, ["automobila", "automobile"]),
        ("country", "case_inconsistency", 0, ['["GERMANY","Germany"]']),
    ],
)
def test_issues_report_affected_rows_and_examples(
    issue, column, rule, affected, examples
):
    actual = issue["orders", column, f"issue_{rule}"]
    assert (actual["affected_rows"], actual["examples"]) == (affected, examples)


def test_flagged_cell_counts_match_affected_rows(diagnosis, issue):
    flagged_counts = Counter(
        (cell["table_name"], cell["column_name"], cell["rule_name"])
        for cell in collect_rows(diagnosis.flagged_cells)
    )
    assert len({rule_name for *_, rule_name in flagged_counts}) == 13
    assert all(
        issue[key]["affected_rows"] == count for key, count in flagged_counts.items()
    )


def test_applies_custom_rule(diagnosis):
    rule = Rule(
        name="wide_range",
        issue_type="other",
        description="{column_name} spans {max_value - min_value}.",
        criterion="A measure spans less than 99.",
        advice="Check the unit.",
        when="semantic_role = 'measure' AND max_value - min_value >= 99",
        severity="'low'",
        action="'investigate'",
        needs=("links",),
    )
    assert [
        row["description"] for row in collect_rows(diagnosis.apply_rules([rule]))
    ] == ["full spans 99.0."]


def test_random_tables_with_small_partitions_match_brute_force(spark):
    rng = random.Random(11)
    column_names = "a_id b_id A_ID bid parent price discount order_date ship_date label note qty".split()
    value_pools = [
        ["1", "2", "3", "4", "5", "2.0", " 3", "-4", "0", "900"],
        ["2020-01-01", "02/01/2020", "1800-01-01", "2030-01-01T00:00", "2020-02-30"],
        [
            "Rotterdam",
            "Roterdam",
            "rotterdam",
            "Rotterdam ",
            "Amsterdam",
            "Amsterdan",
            "y",
            "n",
        ],
    ]
    tables = []
    for i in range(14):
        header = rng.sample(column_names, rng.randint(1, 6))
        column_pools = [
            rng.choice(value_pools) + rng.choice([[], [None, "", "n/a", "x"]])
            for _ in header
        ]
        rows = [
            tuple(map(rng.choice, column_pools))
            for _ in range(rng.choice([0, 1, 3, 5, 25]))
        ]
        tables.append(Table(f"t{i}", header, rows))
    diagnosis = diagnose(spark, *tables, settings=replace(SETTINGS, rows_per_task=3))
    assert_matches_brute_force(diagnosis, tables)


def test_scores_are_clamped_at_zero_row_weighted_and_rounded_half_even(spark):
    def create_df(schema, rows):
        return spark.createDataFrame(
            [("d", *row) for row in rows], f"dataset string, {schema}"
        )

    severities = {1: ["critical"] * 5, 2: ["medium", "low", "info"], 3: []}
    issues_df = create_df(
        "table_id long, severity string, is_expected boolean, issue_type string",
        [
            (table_id, level, False, "other")
            for table_id, levels in severities.items()
            for level in levels
        ],
    )
    relationships_df = create_df("table_id long, to_table_id long", [])
    row_counts_df = create_df("table_id long, row_count long", [(1, 2), (2, 1), (3, 1)])
    scores_df = score_tables(row_counts_df, relationships_df, issues_df)
    assert {
        table_id: row["quality_score"]
        for table_id, row in collect_by_key(scores_df, "table_id").items()
    } == {
        1: 0,
        2: 93,
        3: 100,
    }
    sources_df = create_df("read_status string", [("ok",)] * 3)
    datasets_df = create_single_dataset(spark, "d")
    [summary] = collect_rows(
        summarize_datasets(
            datasets_df, sources_df, scores_df, relationships_df, issues_df
        )
    )
    assert (summary["global_quality_score"], summary["ready_for_cleaning"]) == (
        48.2,
        True,
    )


def test_future_date_rule_flags_only_values_after_as_of_date(spark):
    dfs = tables_to_dfs(
        spark, [make_table("days", seen_at=["2021-05-01", "2021-05-01 00:01"])]
    )
    results_df = profile_tables(spark, dfs, as_of=date(2021, 5, 1)).check(
        "issue_future_date"
    )
    assert [row["issue"]["examples"] for row in collect_rows(results_df)] == [
        ["2021-05-01 00:01"]
    ]


def test_tables_that_cannot_be_opened_or_scanned_are_logged_and_skipped(
    spark, tmp_path
):
    tables = tables_to_dfs(spark, TABLES[:1]) | {
        "absent": lambda: spark.read.parquet(str(tmp_path / "absent")),
        "failing": spark.range(3).selectExpr(
            "IF(id = 2, raise_error('bad block'), id) AS a"
        ),
    }
    diagnosis = profile_tables(spark, tables)
    errors = collect_by_key(diagnosis.errors, "table_name")
    assert errors.keys() == {"absent", "failing"}
    assert errors["failing"]["stage"] == "load"
    assert "bad block" in errors["failing"]["message"]
    [summary] = collect_rows(diagnosis.summary)
    assert (summary["tables_count"], summary["critical_count"]) == (1, 2)
    assert (summary["global_quality_score"], summary["ready_for_cleaning"]) == (
        100,
        False,
    )
