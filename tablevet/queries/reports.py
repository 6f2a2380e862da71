"""End-to-end profiling jobs for the trade dataset: ranked issues, quality scores and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.operators import scoring
from tablevet.plans.diagnosis import Diagnosis
from tablevet.plans.jobs import Options, profile_tables
from tablevet.queries import inputs
from tablevet.queries.inputs import SETTINGS
from tablevet.sinks.publication import Publication
from tablevet.sinks.readback import read_report_columns
from tablevet.sinks.writer import JSON_REPORT, READABLE_REPORT
from tablevet.support.frames import select_columns

ISSUE_COLUMNS = """issue_id table_name column_name issue_type severity suggested_action
    affected_rows affected_pct is_expected related_issues detected_by confidence examples
    description"""


def _diagnose(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options
) -> Diagnosis:
    return profile_tables(
        spark,
        inputs.build_table_loaders(spark, data_dir),
        output_dir,
        source_dir=data_dir,
        business_context=inputs.business_context(spark),
        options=Options(settings=SETTINGS, **options),
    )


def _diagnose_without_examples(spark: SparkSession, data_dir: str) -> Diagnosis:
    """Build a diagnosis without collecting examples, which counts and scores do not need."""
    return _diagnose(spark, data_dir, None, with_examples=False)


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source tables, write the JSON report and return the ranked issues."""
    output_dir = inputs.output_dir(spark, "profile_dataset")
    diagnosis = _diagnose(spark, data_dir, output_dir, report_parts=JSON_REPORT)
    return select_columns(diagnosis.issues, ISSUE_COLUMNS)


def profile_dataset_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source tables, validating and merging reviews before ranking and scoring."""
    output_dir = inputs.output_dir(spark, "profile_dataset_reviewed")
    reviews = inputs.read_table(spark, data_dir, "table_reviews")
    return select_columns(
        _diagnose(spark, data_dir, output_dir, reviews=reviews).issues, ISSUE_COLUMNS
    )


def model_review_status(
    spark: SparkSession, data_dir: str, model_name: str = "recorded"
) -> DataFrame:
    """Summarize a model's recorded responses per table, including rejections and applied changes."""
    diagnosis = _diagnose(
        spark,
        data_dir,
        inputs.output_dir(spark, "model_review_status"),
        reviews=inputs.read_table(spark, data_dir, "table_reviews"),
        model_name=model_name,
        report_parts=JSON_REPORT,
    )
    return select_columns(
        diagnosis.review_status,
        """table_name answers_count rejected_count is_reviewed roles_changed gaps_waived
        issues_added score_before score_after model_enabled model_name tables_reviewed
        model_status""",
    )


def report_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report and return the column profiles read back from it."""
    output_dir = inputs.output_dir(spark, "report_json_sink")
    _diagnose(spark, data_dir, output_dir, report_parts=JSON_REPORT)
    return select_columns(
        read_report_columns(Publication(spark, output_dir)),
        """table_name column_name column_position row_count quality_score expected_type
        semantic_role null_count sample_values relationship_id issue_ids""",
    )


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five human-readable report tables and return the saved data dictionary."""
    output_dir = inputs.output_dir(spark, "report_views")
    _diagnose(spark, data_dir, output_dir, report_parts=READABLE_REPORT)
    return (
        Publication(spark, output_dir)
        .read("data_dictionary")
        .drop("dataset", "column_position")
    )


def table_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's quality score from 0 to 100, based on the severity of its issues."""
    tables = _diagnose_without_examples(spark, data_dir).tables
    return select_columns(
        tables, "table_name row_count issues_count penalty quality_score"
    )


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues in total, by severity and by type."""
    return scoring.unpivot_issue_counts(
        _diagnose_without_examples(spark, data_dir).summary
    ).drop("dataset")


def priority_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-priority issues for data cleaning."""
    return select_columns(
        scoring.priority_issues(
            _diagnose_without_examples(spark, data_dir).issues, SETTINGS
        ),
        """priority_rank issue_id table_name column_name issue_type severity suggested_action
        affected_rows""",
        priority_rank="int(issue_no)",
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary with totals, the row-weighted score and readiness for cleaning."""
    return select_columns(
        _diagnose_without_examples(spark, data_dir).summary,
        """tables_count total_rows issues_count critical_count high_count global_quality_score
        ready_for_cleaning narrative""",
    )
