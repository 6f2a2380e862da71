"""Rank issues, compute table quality scores and summarize each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.functions.formats import quoted, format_sql_list, format_message
from tablevet.operators.numbering import with_row_number
from tablevet.settings import SEVERITIES, SEVERITY_PENALTIES, Settings
from tablevet.support.frames import (
    with_columns,
    left_join_all,
    collect_sorted_sql,
    aggregate_by,
    union_all,
)

DATASET_TABLE_KEYS = ["dataset", "table_id"]

_ISSUE_ORDER = (
    f"array_position(array({format_sql_list(SEVERITIES)}), severity)",
    "table_name",
    "column_name",
    "issue_type",
    "tie_break",
    "table_id",
    "description",
)
_PENALTIES = ", ".join(
    f"'{name}', {points}L" for name, points in SEVERITY_PENALTIES.items()
)
_SCORE_METHOD = (
    "Each table starts at 100 and loses, per issue that is not expected, "
    + ", ".join(f"{points} for {name}" for name, points in SEVERITY_PENALTIES.items())
    + ". The global score is the mean of the table scores, weighted by rows."
)
_NARRATIVE_TEMPLATE = (
    "{tables_count} table(s) with {total_rows} row(s) were profiled, and {issues_count} issue(s) "
    "were found, {critical_count} of them critical and {high_count} high. "
    "The global quality score is {global_quality_score} out of 100."
)


def rank_issues(issues: DataFrame, settings: Settings) -> DataFrame:
    """Number each dataset's issues, most severe first, and link encoding errors within a table."""
    numbered = with_columns(
        with_row_number(
            issues, "dataset", _ISSUE_ORDER, "issue_no", settings.rows_per_task
        ),
        issue_id="format_string('ISS-%03d', issue_no)",
    )
    # A table has at most one encoding error per column. Its other issues are unbounded, so they
    # are bucketed to keep the window partitions small.
    is_encoding_error = "issue_type = 'encoding_error'"
    related_ids_sql = f"""collect_list(IF({is_encoding_error}, issue_id, NULL)) OVER (
        PARTITION BY dataset, table_id, IF({is_encoding_error}, -1, issue_no DIV 1000)
        ORDER BY issue_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    return with_columns(
        numbered, related_issues=f"array_remove({related_ids_sql}, issue_id)"
    )


def priority_issues(ranked_issues: DataFrame, settings: Settings) -> DataFrame:
    """Return each dataset's top-ranked issues of medium or higher severity."""
    severity_filter = "severity IN ('critical', 'high', 'medium')"
    return ranked_issues.where(
        f"{severity_filter} AND issue_no <= {settings.priority_size}"
    )


def score_tables(
    tables: DataFrame, relationships: DataFrame, issues: DataFrame
) -> DataFrame:
    """Add relationship and issue counts, ``penalty`` and ``quality_score`` to each table."""
    aggregates = {
        "relationships_count": "count(to_table_id)",
        "issues_count": "count(severity)",
        "penalty": f"sum(IF(is_expected, 0, map({_PENALTIES})[severity]))",
    }
    inputs = [
        relationships.select(*DATASET_TABLE_KEYS, "to_table_id"),
        issues.select(*DATASET_TABLE_KEYS, "severity", "is_expected"),
    ]
    totals = aggregate_by(union_all(inputs), DATASET_TABLE_KEYS, **aggregates)
    with_totals = tables.join(totals, DATASET_TABLE_KEYS, "left").fillna(
        0, list(aggregates)
    )
    return with_columns(with_totals, quality_score="double(greatest(100 - penalty, 0))")


def summarize_datasets(
    datasets: DataFrame,
    sources: DataFrame,
    scores: DataFrame,
    relationships: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Return totals, global score, readiness and a narrative per dataset, including empty ones."""
    combined = union_all(
        [
            sources.select("dataset", "read_status"),
            scores.select("dataset", "row_count", "quality_score"),
            relationships.select("dataset", "to_table_id"),
            issues.select("dataset", "severity"),
        ]
    )
    aggregates = {
        "files_count": "count(read_status)",
        "unreadable_count": "count_if(read_status = 'error')",
        "tables_count": "count(row_count)",
        "total_rows": "sum(row_count)",
        "relationships_count": "count(to_table_id)",
        "issues_count": "count(severity)",
        **{f"{name}_count": f"count_if(severity = '{name}')" for name in SEVERITIES},
        "global_quality_score": """bround(
            try_divide(sum(quality_score * row_count), sum(row_count)), 1)""",
    }
    type_counts_sql = collect_sorted_sql(
        "struct(issue_type, issues)", "struct(-issues, issue_type)"
    )
    type_counts = aggregate_by(
        aggregate_by(issues, ["dataset", "issue_type"], issues="count(*)"),
        ["dataset"],
        issues_by_type=f"map_from_entries({type_counts_sql})",
    )
    metric_dfs = [aggregate_by(combined, ["dataset"], **aggregates), type_counts]
    severity_counts_sql = ", ".join(f"'{name}', {name}_count" for name in SEVERITIES)
    return with_columns(
        left_join_all(datasets, metric_dfs, ["dataset"]).fillna(0, list(aggregates)),
        issues_by_severity=f"map({severity_counts_sql})",
        issues_by_type="coalesce(issues_by_type, map())",
        quality_score_method=quoted(_SCORE_METHOD),
        ready_for_cleaning="tables_count > 0 AND unreadable_count = 0",
        narrative=format_message(_NARRATIVE_TEMPLATE),
    )


def unpivot_issue_counts(summaries: DataFrame) -> DataFrame:
    """Unpivot issue counts into rows: the total, each severity and each observed issue type."""
    stack_sql = """stack(3,
        'total', map('all', issues_count),
        'severity', issues_by_severity,
        'issue_type', issues_by_type) AS (breakdown, counts)"""
    return summaries.selectExpr("dataset", stack_sql).selectExpr(
        "dataset", "breakdown", "explode(counts) AS (label, issues_count)"
    )
