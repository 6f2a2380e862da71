"""Validate proposals from human or LLM reviews and merge the valid ones.

A review targets one table and contains three lists: role corrections, suspected values and
missing-value assessments. Reviews can be numerous and heavily skewed toward one column, so they are
only reduced with aggregates that support map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablevet.functions.formats import quoted, format_sql_list
from tablevet.functions.text import stripped
from tablevet.operators.values import TEXT
from tablevet.rules.base import Rule, Subject
from tablevet.settings import ROLES
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, aggregate_by

PROPOSALS_SCHEMA = """
    role_corrections array<struct<column_name: string, semantic_role: string, reason: string>>,
    suspected_values array<struct<
        column_name: string, cell_value: string, issue_type: string, suggested_value: string,
        reason: string, confidence: double>>,
    missing_assessments array<struct<column_name: string, is_expected: boolean, reason: string>>"""

# The issue types that a review may propose, and the source that its changes are attributed to.
PROPOSABLE_TYPES = ("typo_suspected", "out_of_range", "other")
REVIEW_SOURCE = "llm"

# Validation condition for each list's entries, in addition to a non-null column name and reason.
_VALID_ENTRY_CONDITIONS = {
    "role_corrections": f"entry.semantic_role IN ({format_sql_list(ROLES)})",
    "suspected_values": f"""entry.cell_value IS NOT NULL AND entry.confidence BETWEEN 0 AND 1
        AND entry.issue_type IN ({format_sql_list(PROPOSABLE_TYPES)})""",
    "missing_assessments": "entry.is_expected IS NOT NULL",
}

_DATASET_COLUMN_KEYS = ["dataset", *COLUMN]

SUSPECTED_VALUE = Rule(
    name="issue_suspected_value",
    subject=Subject.PROPOSAL,
    issue_type="{entry.issue_type}",
    description='A review doubts "{entry.cell_value}" in {column_name}: {entry.reason}',
    criterion="No value that a review doubts occurs in the data.",
    advice="""{IF(has_fix,
        concat('If confirmed, write "', entry.suggested_value, '".'),
        'Ask the owner of the data.')}""",
    when="matching_rows > 0",
    severity="'low'",
    action="IF(has_fix, 'correct_value', 'investigate')",
    affected_rows="matching_rows",
    confidence="bround(entry.confidence, 2)",
    detected_by=quoted(REVIEW_SOURCE),
    examples="IF(has_fix, array(entry.cell_value, entry.suggested_value), array(entry.cell_value))",
    tie_break="array(1, review_id, entry_no)",
)


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row per ``review_id`` with its entry counts and any rejection ``causes``.

    A single invalid entry rejects the whole review, as does a ``failure`` to fetch it. Downstream
    steps check whether the referenced tables, columns and values exist.
    """
    failure_sql = "failure" if "failure" in reviews.columns else "string(NULL)"
    causes_sql = ", ".join(
        f"""transform(coalesce({list_name}, array()), (entry, at) -> IF(
            entry.column_name IS NOT NULL AND entry.reason IS NOT NULL AND {condition},
            NULL,
            concat('entry ', at + 1, ' of {list_name} lacks a field or has a value out of range')))"""
        for list_name, condition in _VALID_ENTRY_CONDITIONS.items()
    )
    checked = with_columns(
        reviews.dropDuplicates(["review_id"]), causes=f"concat({causes_sql})"
    )
    with_counts = with_columns(
        checked,
        proposal_count="size(causes)",
        invalid_count="size(array_compact(causes))",
        causes=f"array_compact(array_append(causes, {failure_sql}))",
    )
    return with_columns(with_counts, is_valid="size(causes) = 0")


def build_rejection_log(validated: DataFrame) -> DataFrame:
    """Build an error log entry for each rejected review."""
    return validated.where("NOT is_valid").selectExpr(
        "review_id",
        *get_table_join_keys(validated),
        "'review' AS stage",
        "concat('Review ', review_id, ' was rejected: ', array_join(causes, '; ')) AS message",
    )


def get_table_join_keys(reviews: DataFrame) -> list[str]:
    """Return the review-to-table join keys. Without ``dataset``, reviews apply to all datasets."""
    return [name for name in ("dataset", "table_name") if name in reviews.columns]


def proposals(
    tables: TableSet, validated: DataFrame, roles: DataFrame, list_name: str
) -> DataFrame:
    """Explode one list of the valid reviews, keeping each ``entry`` that names an existing column.

    ``turn`` is the sort key that determines the order in which entries are applied.
    """
    join_keys = get_table_join_keys(validated)
    entries = with_columns(
        validated.where("is_valid").selectExpr(
            *join_keys, "review_id", f"posexplode({list_name}) AS (at, entry)"
        ),
        column_name="entry.column_name",
        entry_no="at + 1",
        turn="struct(review_id, at)",
    )
    return entries.join(tables.small(roles), [*join_keys, "column_name"])


def apply_role_corrections(
    tables: TableSet, roles: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply role corrections in order and record the latest change for each column.

    A foreign key is confirmed by the data and never overridden, so corrections after the first one
    to that role are ignored. The last remaining correction determines the final role. The change
    is attributed to the first correction after the last one that proposed a different role.
    """
    eligible = corrections.where("semantic_role != 'foreign_key'")
    foreign_key_cutoffs = aggregate_by(
        eligible,
        _DATASET_COLUMN_KEYS,
        lock="min(IF(entry.semantic_role = 'foreign_key', turn, NULL))",
    )
    applicable = eligible.join(
        tables.small(foreign_key_cutoffs), _DATASET_COLUMN_KEYS
    ).where("lock IS NULL OR turn <= lock")
    latest_conflicts = aggregate_by(
        aggregate_by(
            applicable,
            [*_DATASET_COLUMN_KEYS, "entry.semantic_role AS role"],
            turn="max(turn)",
        ),
        _DATASET_COLUMN_KEYS,
        asked="sort_array(collect_list(struct(turn, role)), false)",
    ).selectExpr(*_DATASET_COLUMN_KEYS, "get(asked, 1) AS rival")
    changes = aggregate_by(
        applicable.join(tables.small(latest_conflicts), _DATASET_COLUMN_KEYS).where(
            "IF(rival IS NULL, entry.semantic_role != semantic_role, turn > rival.turn)"
        ),
        _DATASET_COLUMN_KEYS,
        change="min_by(struct(entry, coalesce(rival.role, semantic_role) AS previous), turn)",
    )
    return with_columns(
        roles.join(changes, _DATASET_COLUMN_KEYS, "left"),
        semantic_role="coalesce(change.entry.semantic_role, semantic_role)",
        previous_role="change.previous",
        role_source=f"nvl2(change, {quoted(REVIEW_SOURCE)}, NULL)",
        role_reason="change.entry.reason",
    ).drop("change")


def mark_expected_missing_values(
    issues: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Mark missing-value issues as expected if any review assesses them as such."""
    join_keys = ["dataset", "table_id", "column_name"]
    waivers = aggregate_by(
        assessments.where("entry.is_expected"),
        join_keys,
        waiver_reason="min_by(entry.reason, turn)",
    )
    with_waivers = with_columns(
        issues.join(waivers, join_keys, "left"),
        waiver_reason="IF(issue_type = 'missing_values' AND NOT is_expected, waiver_reason, NULL)",
    )
    return with_columns(
        with_waivers,
        is_expected="is_expected OR waiver_reason IS NOT NULL",
        severity="nvl2(waiver_reason, 'info', severity)",
        suggested_action="nvl2(waiver_reason, 'keep_as_null', suggested_action)",
        suggested_action_details="""coalesce(
            concat('A review calls these gaps normal: ', waiver_reason),
            suggested_action_details)""",
    )


def verify_suspected_values(
    values: DataFrame, suspected: DataFrame, typos: DataFrame
) -> DataFrame:
    """Return the suspected values that occur in their column, with a ``matching_rows`` count.

    Both sides are trimmed before matching. Values already reported by the typo rule are excluded.
    """
    candidates = with_columns(
        suspected,
        text=stripped(col("entry.cell_value")),
        rare_value="entry.cell_value",
        has_fix="coalesce(entry.suggested_value != '', false)",
    )
    trimmed = with_columns(values, text=TEXT)
    matched = trimmed.join(
        candidates.select(*COLUMN, "text").distinct(), [*COLUMN, "text"]
    )
    match_counts = aggregate_by(
        matched, [*COLUMN, "text"], matching_rows="sum(frequency)"
    )
    return candidates.join(
        typos, [*_DATASET_COLUMN_KEYS, "rare_value"], "left_anti"
    ).join(match_counts, [*COLUMN, "text"])
