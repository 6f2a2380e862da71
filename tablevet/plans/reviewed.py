"""A diagnosis that incorporates the valid proposals from its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablevet.operators import assistant, review, scoring
from tablevet.plans.diagnosis import Diagnosis
from tablevet.plans.profile import Profile
from tablevet.rules.base import apply_rules
from tablevet.sources.base import COLUMN
from tablevet.support.frames import (
    with_columns,
    left_join_all,
    select_columns,
    aggregate_by,
    union_all,
)
from tablevet.support.scratch import materialize
from tablevet.support.threads import locked_cached_property


class ReviewedDiagnosis(Diagnosis):
    """A diagnosis that ranks and scores issues after applying reviews.

    Rules are not re-evaluated when a review changes a column's role. If ``reviews`` is not provided,
    ``model`` generates them from the table digests. When set, ``model`` also generates the narratives.
    """

    def __init__(
        self,
        profile: Profile,
        datasets: DataFrame,
        sources: DataFrame | None = None,
        with_examples: bool = True,
        *,
        reviews: DataFrame | None = None,
        model: assistant.LanguageModel | None = None,
        model_name: str | None = None,
    ) -> None:
        if reviews is None and model is None:
            raise ValueError("A reviewed diagnosis needs reviews or a model.")
        super().__init__(profile, datasets, sources, with_examples)
        self._deliveries = reviews
        self._model = model
        self._model_name = model_name or getattr(model, "model", None)

    @locked_cached_property
    def reviews(self) -> DataFrame:
        """One row per review, valid or rejected."""
        raw_reviews = self._deliveries
        if raw_reviews is None:
            raw_reviews = assistant.review_tables(self.table_digests, self._model)
        return materialize(review.validate_reviews(raw_reviews), "reviews")

    def _proposals(self, name: str) -> DataFrame:
        reviews, roles = self.compute("reviews", "roles")
        return review.proposals(self.profile.tables, reviews, roles, name)

    @locked_cached_property
    def reported_roles(self) -> DataFrame:
        """``roles`` with corrections applied, including the previous role and reason for each."""
        corrections = materialize(
            self._proposals("role_corrections"), "role-corrections"
        )
        corrected_roles = review.apply_role_corrections(
            self.profile.tables, self.roles, corrections
        )
        return materialize(corrected_roles, "corrected-roles")

    def with_waivers(self, issues: DataFrame) -> DataFrame:
        """Mark missing-value issues as expected where a review has waived them."""
        return review.mark_expected_missing_values(
            issues, self._proposals("missing_assessments")
        )

    @locked_cached_property
    def confirmed_suspects(self) -> DataFrame:
        """Values flagged by reviews that exist in the data, excluding already detected typos."""
        typos = self.check("issue_typo_suspected").select(
            "dataset", *COLUMN, "rare_value"
        )
        suspected_values = materialize(self._proposals("suspected_values"), "suspects")
        verified_values = review.verify_suspected_values(
            self.profile.values, suspected_values, typos
        )
        return materialize(verified_values, "confirmed-suspects")

    @locked_cached_property
    def findings(self) -> DataFrame:
        """Unranked issues from both rules and reviews."""
        rule_issues, suspected_values = self.compute(
            "rule_findings", "confirmed_suspects"
        )
        issues_with_waivers = self.with_waivers(rule_issues)
        review_issues = apply_rules(suspected_values, [review.SUSPECTED_VALUE])
        return materialize(
            union_all([issues_with_waivers, review_issues]), "reviewed-findings"
        )

    @locked_cached_property
    def answers(self) -> DataFrame:
        """Total and rejected review counts per table, and whether the table has a valid review."""
        join_keys = review.get_table_join_keys(self.reviews)
        count_exprs = {
            "answers_count": "count(*)",
            "rejected_count": "count_if(NOT is_valid)",
        }
        counts = self.members.join(
            aggregate_by(self.reviews, join_keys, **count_exprs), join_keys, "left"
        )
        counts = counts.fillna(0, list(count_exprs))
        counts = with_columns(counts, is_reviewed="answers_count > rejected_count")
        return materialize(counts, "answers")

    @locked_cached_property
    def review_status(self) -> DataFrame:
        """``answers`` joined with each table's change counts and its scores before and after review."""
        roles, findings, summary = self.compute("reported_roles", "findings", "summary")
        table_keys = scoring.DATASET_TABLE_KEYS
        count_exprs = {
            "roles_changed": "count(role_source)",
            "gaps_waived": "count(waiver_reason)",
            "issues_added": f"count_if(detected_by = '{review.REVIEW_SOURCE}')",
        }
        scores_before = scoring.score_tables(
            self.members.select(*table_keys), self.links, self.rule_findings
        )
        table_metrics = [
            aggregate_by(union_all([roles, findings]), table_keys, **count_exprs),
            scores_before.selectExpr(*table_keys, "quality_score AS score_before"),
            self.tables.selectExpr(*table_keys, "quality_score AS score_after"),
        ]
        model_info = select_columns(
            summary, "dataset model_enabled model_name tables_reviewed model_status"
        )
        return left_join_all(self.answers, table_metrics, table_keys).join(
            model_info, "dataset"
        )

    def _finish_summaries(self, summaries: DataFrame) -> DataFrame:
        counts = aggregate_by(
            self.answers, ["dataset"], tables_reviewed="count_if(is_reviewed)"
        )
        enriched_summaries = with_columns(
            summaries.join(counts, "dataset", "left").fillna(0, ["tables_reviewed"]),
            model_enabled="true",
            model_name=lit(self._model_name).cast("string"),
            model_status="IF(tables_reviewed = tables_count, 'ok', 'partial')",
        )
        if self._model is None:
            return enriched_summaries
        priority_issues = scoring.priority_issues(self.issues, self.settings)
        return assistant.generate_narratives(
            enriched_summaries, priority_issues, self._model
        )

    def _error_logs(self) -> list[DataFrame]:
        logs = [
            *super()._error_logs(),
            review.build_rejection_log(self.reviews).drop("review_id"),
        ]
        unreviewed_tables = self.answers.where("NOT is_reviewed").select(
            "dataset", "table_name"
        )
        logs.append(
            with_columns(
                unreviewed_tables,
                stage="'unreviewed'",
                message="'It has no valid review.'",
            )
        )
        if self._model is not None:
            failures = self.summary.where("failure IS NOT NULL")
            logs.append(
                failures.selectExpr(
                    "dataset", "'narrative' AS stage", "failure AS message"
                )
            )
        return logs
