"""Jobs that prepare, generate, validate and merge reviews of the trade dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.chat import get_configured_model
from tablevet.operators import assistant, review, scoring
from tablevet.plans.reviewed import ReviewedDiagnosis
from tablevet.queries import inputs
from tablevet.queries.inputs import SETTINGS, build_trade_diagnosis
from tablevet.queries.issues import ISSUE_RESULT_COLUMNS
from tablevet.rules.base import apply_rule
from tablevet.sinks.publication import TableOutput, Publication
from tablevet.support.frames import with_columns, select_columns
from tablevet.support.scratch import materialize


def _build_reviewed_diagnosis(spark: SparkSession, data_dir: str) -> ReviewedDiagnosis:
    base_diagnosis = build_trade_diagnosis(spark, data_dir)
    reviews = inputs.read_table(spark, data_dir, "table_reviews")
    return ReviewedDiagnosis(
        base_diagnosis.profile, base_diagnosis.datasets, reviews=reviews
    )


def review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON digest per table for reviewers and return the column-level entries."""
    diagnosis = build_trade_diagnosis(spark, data_dir)
    digests = TableOutput(diagnosis.table_digests, "json")
    Publication(spark, inputs.output_dir(spark, "review_digest")).replace(
        {"digests": digests}
    )
    return select_columns(
        diagnosis.column_digests,
        """table_name column_name row_count semantic_role expected_type null_count distinct_count
        sample_values distinct_values range_min range_max""",
    )


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted reviews against the review schema and log the rejected ones."""
    columns = "review_id table_name proposal_count invalid_count is_valid"
    validated = review.validate_reviews(
        inputs.read_table(spark, data_dir, "table_reviews")
    )
    results = materialize(
        select_columns(validated, f"{columns} causes"), "review-verdicts"
    )
    errors = TableOutput(review.build_rejection_log(results), "json")
    Publication(spark, inputs.output_dir(spark, "validate_reviews")).replace(
        {"errors": errors}
    )
    return select_columns(results, columns)


def apply_role_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role after review corrections, with audit fields for the last change."""
    return select_columns(
        _build_reviewed_diagnosis(spark, data_dir).reported_roles,
        "table_name column_name semantic_role previous_role role_source role_reason",
    )


def apply_missing_waivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value issues, downgrading those that a review marks as expected."""
    diagnosis = _build_reviewed_diagnosis(spark, data_dir)
    missing_value_issues = diagnosis.apply_rules(
        [diagnosis.rules["issue_missing_values"]]
    )
    return select_columns(
        diagnosis.with_waivers(missing_value_issues),
        "table_name column_name affected_rows severity suggested_action is_expected waiver_reason",
    )


def verify_suspected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each value that is flagged by a review and present in the data."""
    issues = apply_rule(
        _build_reviewed_diagnosis(spark, data_dir).confirmed_suspects,
        review.SUSPECTED_VALUE,
    )
    columns = f"""review_id entry_no table_name column_name {ISSUE_RESULT_COLUMNS}
        issue.examples issue.detected_by issue.confidence"""
    return issues.selectExpr(*columns.split())


def model_table_review(
    spark: SparkSession, data_dir: str, model: assistant.LanguageModel | None = None
) -> DataFrame:
    """Review each table with the given or configured model, using its digest and business context.

    ``status`` is ``reviewed``, ``rejected`` (see ``causes``) or, if no model is available, ``not
    reviewed``. ``confirmed_count`` counts the newly flagged values that are present in the data.
    """
    diagnosis = build_trade_diagnosis(spark, data_dir)
    model = model or get_configured_model(spark)
    responses = assistant.review_tables(diagnosis.table_digests, model)
    reviewed = ReviewedDiagnosis(
        diagnosis.profile, diagnosis.datasets, reviews=responses
    )
    results = with_columns(
        reviewed.reviews, status="'not reviewed'", confirmed_count="0L"
    )
    if model:
        confirmed_counts = reviewed.confirmed_suspects.groupBy("review_id").count()
        results = with_columns(
            results.join(confirmed_counts, "review_id", "left"),
            status="IF(is_valid, 'reviewed', 'rejected')",
            confirmed_count="coalesce(count, 0)",
        )
    return select_columns(
        results,
        """table_name status question role_corrections suspected_values missing_assessments
        proposal_count confirmed_count causes""",
    )


def model_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the diagnosis with the configured language model, falling back to a template."""
    diagnosis = build_trade_diagnosis(spark, data_dir, with_examples=False)
    summary, issues = diagnosis.compute("summary", "issues")
    priority_issues = scoring.priority_issues(issues, SETTINGS)
    return select_columns(
        assistant.generate_narratives(
            summary, priority_issues, get_configured_model(spark)
        ),
        "issues_count global_quality_score narrative written_by failure",
    )
