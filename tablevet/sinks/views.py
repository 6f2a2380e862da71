"""Five flat views of the report for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.plans.diagnosis import Diagnosis
from tablevet.support.frames import select_columns

_MAX_DISPLAY_EXAMPLES = 3


def files_view(diagnosis: Diagnosis) -> DataFrame:
    """Return each source with its CSV dialect and read status."""
    return select_columns(
        diagnosis.sources,
        """dataset table_name file_name size_bytes encoding delimiter has_header read_status
        read_message""",
    )


def dictionary_view(diagnosis: Diagnosis) -> DataFrame:
    """Return each column with its types, semantic role, range and sample values."""
    return select_columns(
        diagnosis.dictionary,
        """dataset table_name column_position column_name detected_type expected_type semantic_role
        null_pct distinct_count min_value max_value min_date max_date examples""",
        examples=f"array_join(slice(sample_values, 1, {_MAX_DISPLAY_EXAMPLES}), ', ')",
    )


def relationships_view(diagnosis: Diagnosis) -> DataFrame:
    """Return each relationship with its match rate."""
    return select_columns(
        diagnosis.relationships,
        """dataset relationship_id from_table from_column to_table to_column cardinality match_pct
        orphan_count detection_method confidence""",
    )


def issues_view(diagnosis: Diagnosis) -> DataFrame:
    """Return each issue with its first few examples."""
    return select_columns(
        diagnosis.issues,
        """dataset issue_id severity table_name column_name issue_type affected_rows affected_pct
        description examples suggested_action is_expected detected_by""",
        examples=f"slice(examples, 1, {_MAX_DISPLAY_EXAMPLES})",
    )


def scores_view(diagnosis: Diagnosis) -> DataFrame:
    """Return each table with its size, primary key candidates and quality score."""
    return select_columns(
        diagnosis.tables,
        """dataset table_name row_count column_count duplicate_row_count primary_key_candidates
        issues_count quality_score""",
    )


VIEWS = {
    "files": files_view,
    "data_dictionary": dictionary_view,
    "relationships": relationships_view,
    "issues": issues_view,
    "scores": scores_view,
}
