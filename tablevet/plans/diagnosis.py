"""Dataset-level diagnosis: foreign keys, final semantic roles, issues, scores and summaries."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablevet.operators import digest, links, scoring
from tablevet.operators.flagging import flag_cells
from tablevet.operators.numbering import with_row_number
from tablevet.plans.profile import COLUMN_DETAILS, Profile
from tablevet.rules.base import Rule, Subject, apply_rule, apply_rules
from tablevet.rules.catalog import build_all_rules
from tablevet.sources.base import COLUMN, TABLE
from tablevet.support.frames import (
    with_columns,
    create_local_df,
    collect_sorted_sql,
    aggregate_by,
    union_all,
)
from tablevet.support.scratch import materialize
from tablevet.support.threads import (
    LockedCacheBase,
    map_concurrently,
    locked_cached_property,
)

DATASET_SCHEMA = "dataset string, source_dir string, business_context string"

_PROFILE_STEPS = {*COLUMN_DETAILS, "fault_cells"}


class Diagnosis(LockedCacheBase):
    """Data quality results for one or more datasets, as DataFrames with a ``dataset`` column.

    Results are computed lazily, running only the steps they depend on. Independent steps run
    concurrently.

    ``datasets`` has one row per dataset and follows ``DATASET_SCHEMA``. By default, each scope of
    the profiled tables is a dataset. Pass ``sources`` to override this mapping. A table can belong
    to multiple datasets and is still profiled only once.
    """

    def __init__(
        self,
        profile: Profile,
        datasets: DataFrame,
        sources: DataFrame | None = None,
        with_examples: bool = True,
    ) -> None:
        self.profile = profile
        self.settings = profile.settings
        self.spark = profile.spark
        self.datasets = datasets
        if sources is None:
            sources = profile.tables.sources.withColumnRenamed("scope", "dataset")
        self.sources = sources
        self.with_examples = with_examples
        self.rules = build_all_rules(self.settings)
        # The diagnosis of the deduplicated datasets.
        self.distinct = self

    def for_each_dataset(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each ``distinct`` dataset for all of its duplicates."""
        return df

    @locked_cached_property
    def files(self) -> DataFrame:
        """The ``sources`` of each dataset, numbered in name order."""
        order_by = ("coalesce(file_name, table_name)", "table_id")
        return with_row_number(
            self.sources, "dataset", order_by, "file_no", self.settings.rows_per_task
        )

    @locked_cached_property
    def members(self) -> DataFrame:
        """The readable tables of each dataset."""
        return self.sources.where("read_status != 'error'").select(
            "dataset", *TABLE, "table_name"
        )

    @locked_cached_property
    def links(self) -> DataFrame:
        """Inferred foreign keys: one row per column that references a key in the same dataset."""
        profile = self.profile
        members = self.members
        settings = self.settings
        sources, targets, common_values = profile.compute(
            "link_sources", "link_targets", "common_key_values"
        )
        children = links.get_source_values(profile.tables, profile.key_values, sources)
        parents = links.get_key_set_values(profile.tables, profile.key_values, targets)
        shortlist = links.shortlist_targets(targets, members)
        overlaps = links.count_overlaps(children, parents, common_values)
        if common_values is not None:
            shortlist = materialize(shortlist, "shortlist")
            children, parents = (
                links.filter_common_values(df, common_values)
                for df in (children, parents)
            )
            for extend_overlaps in (
                links.complete_known_pairs,
                links.add_unknown_pairs,
            ):
                overlaps = materialize(overlaps, "overlaps")
                best_links = links.select_best_links(
                    sources, shortlist, overlaps, members, settings
                )
                min_matches = links.compute_min_matches(
                    sources, best_links, members, settings
                )
                overlaps = extend_overlaps(overlaps, min_matches, children, parents)
        return materialize(
            links.select_best_links(sources, shortlist, overlaps, members, settings),
            "links",
        )

    @locked_cached_property
    def orphans(self) -> DataFrame:
        """The distinct values of each foreign key that have no match in the referenced key."""
        links_df, profile = self.links, self.profile
        return links.find_orphan_values(
            profile.tables, profile.key_values, profile.keys, links_df
        )

    @locked_cached_property
    def links_with_samples(self) -> DataFrame:
        """``links`` with the first orphan values of each link as samples."""
        samples = links.orphan_samples(self.orphans, self.settings.sample_size)
        links_df = with_columns(
            self.links.join(samples, links.LINK_KEYS, "left"),
            orphan_samples="coalesce(orphan_samples, array())",
        )
        return materialize(links_df, "sampled-links")

    @locked_cached_property
    def relationships(self) -> DataFrame:
        """The foreign key relationships of each dataset, numbered in table and column order."""
        if self.with_examples:
            links_df = self.links_with_samples
        else:
            links_df = with_columns(
                self.links, orphan_samples="CAST(NULL AS array<string>)"
            )
        order_by = ("from_table", *COLUMN)
        numbered = with_row_number(
            links_df, "dataset", order_by, "link_no", self.settings.rows_per_task
        )
        return with_columns(
            numbered, relationship_id="format_string('REL-%03d', link_no)"
        )

    @locked_cached_property
    def roles(self) -> DataFrame:
        """One row per column, with its ``semantic_role`` after foreign key inference."""
        output_cols = (
            "dataset",
            *COLUMN,
            "table_name",
            "column_name",
            "row_count",
            "semantic_role",
        )
        return materialize(self.column_facts("links").selectExpr(*output_cols), "roles")

    @locked_cached_property
    def reported_roles(self) -> DataFrame:
        """``roles`` with audit columns for role corrections, which are null without a review."""
        audit_exprs = dict.fromkeys(
            ("previous_role", "role_source", "role_reason"), "string(NULL)"
        )
        return with_columns(self.roles, **audit_exprs)

    @locked_cached_property
    def columns(self) -> DataFrame:
        """One row per column, with its full profile."""
        return materialize(
            self._with_reported_roles(*COLUMN_DETAILS), "column-profiles"
        )

    @locked_cached_property
    def dictionary(self) -> DataFrame:
        """Data dictionary: one row per column, with only single-pass statistics and samples."""
        return self._with_reported_roles("samples")

    def _with_reported_roles(self, *steps: str) -> DataFrame:
        facts, [roles] = self._side_by_side(steps, ["reported_roles"])
        return facts.join(roles.drop("table_name", "column_name", "row_count"), COLUMN)

    @locked_cached_property
    def rule_findings(self) -> DataFrame:
        """The issues detected by the rules."""
        return materialize(self.apply_rules(self.rules.values()), "findings")

    @property
    def findings(self) -> DataFrame:
        """All issues, before ranking."""
        return self.rule_findings

    @locked_cached_property
    def issues(self) -> DataFrame:
        """The issues of each dataset, ranked from highest to lowest priority."""
        return materialize(scoring.rank_issues(self.findings, self.settings), "issues")

    @locked_cached_property
    def tables(self) -> DataFrame:
        """One row per table: size, duplicates, keys and quality score."""
        findings = self.findings
        tables = self._in_datasets(self.profile.table_facts("duplicates"))
        return materialize(scoring.score_tables(tables, self.links, findings), "tables")

    @locked_cached_property
    def skipped_checks(self) -> DataFrame:
        """One row per column and ``check`` skipped because of a configured limit."""
        return self._in_datasets(self.profile.skipped_checks)

    @locked_cached_property
    def listed_tables(self) -> DataFrame:
        """``tables`` enriched for reporting with file details and the columns each check skipped."""
        agg_exprs = {
            check: collect_sorted_sql(
                "column_name", "column_position", f"check = '{check}'"
            )
            for check in ("typos", "key_pairs")
        }
        files = self.files.select(*scoring.DATASET_TABLE_KEYS, "file_name", "file_no")
        skipped = aggregate_by(self.profile.skipped_checks, TABLE, **agg_exprs)
        joined = self.tables.join(files, scoring.DATASET_TABLE_KEYS).join(
            skipped, TABLE, "left"
        )
        fields = ", ".join(
            f"coalesce({check}, array()) AS {check}" for check in agg_exprs
        )
        return materialize(
            with_columns(joined, skipped_checks=f"struct({fields})"), "listed-tables"
        )

    @locked_cached_property
    def summary(self) -> DataFrame:
        """One row per dataset: totals, global score, readiness for cleaning and a narrative."""
        summaries = scoring.summarize_datasets(
            self.datasets, self.sources, self.tables, self.links, self.findings
        )
        return materialize(self._finish_summaries(summaries), "summary")

    def _finish_summaries(self, summaries: DataFrame) -> DataFrame:
        return with_columns(
            summaries,
            model_enabled="false",
            model_name="string(NULL)",
            model_status="'disabled'",
            tables_reviewed="0L",
        )

    @locked_cached_property
    def errors(self) -> DataFrame:
        """Non-fatal errors from the run: dataset, stage, table_name and message."""
        return union_all(self._error_logs())

    def _error_logs(self) -> list[DataFrame]:
        unreadable_sources = self.sources.where("read_status = 'error'")
        empty_datasets = self.datasets.join(self.sources, "dataset", "left_anti")
        base_exprs = ("dataset", "'load' AS stage")
        logs = [
            unreadable_sources.selectExpr(
                *base_exprs, "table_name", "read_message AS message"
            )
        ]
        if "list_failure" in self.datasets.columns:
            listing_failures = self.datasets.where("list_failure IS NOT NULL")
            logs.append(
                listing_failures.selectExpr(*base_exprs, "list_failure AS message")
            )
            empty_datasets = empty_datasets.where("list_failure IS NULL")
        return [
            *logs,
            empty_datasets.selectExpr(
                *base_exprs, "'No CSV file or table was found.' AS message"
            ),
        ]

    @locked_cached_property
    def column_digests(self) -> DataFrame:
        """One row per column, with the profile fields needed for a review."""
        facts = self.column_facts("links", "samples")
        digests = digest.column_digests(
            self.profile.tables, self.profile.values, facts, self.settings
        )
        output_cols = (
            "dataset",
            *COLUMN,
            "table_name",
            "column_name",
            "row_count",
            *digest.DIGEST_FIELDS,
        )
        return materialize(digests.selectExpr(*output_cols), "digests")

    @locked_cached_property
    def table_digests(self) -> DataFrame:
        """One nested record per table, used as input to a review."""
        return digest.table_digests(self.column_digests, self.datasets)

    @locked_cached_property
    def flagged_cells(self) -> DataFrame:
        """One row per cell and rule that flags it. This can be as large as the source data."""
        facts = materialize(
            self.column_facts("links", "keys", "outliers"), "cell-rules"
        )
        tables = self.profile.tables
        values = self.profile.values
        return flag_cells(
            tables, facts, values, self.orphans, self.rules.values(), self.settings
        )

    def check(self, rule_name: str) -> DataFrame:
        """Apply a single rule and return the facts that trigger it, each with an ``issue`` struct."""
        rule = self.rules[rule_name]
        return apply_rule(
            self._facts(rule.subject, {*rule.needs, *rule.examples_need}), rule
        )

    def apply_rules(self, rules: Iterable[Rule]) -> DataFrame:
        """Apply built-in or custom rules and return the unranked issues."""
        rules = list(rules)

        def apply_subject_rules(subject: Subject) -> DataFrame:
            subject_rules = [rule for rule in rules if rule.subject is subject]
            steps = {name for rule in subject_rules for name in rule.needs}
            if self.with_examples:
                steps |= {name for rule in subject_rules for name in rule.examples_need}
            return apply_rules(
                self._facts(subject, steps), subject_rules, self.with_examples
            )

        subjects = dict.fromkeys(rule.subject for rule in rules)
        return union_all(map_concurrently(self.spark, apply_subject_rules, subjects))

    def column_facts(self, *steps: str) -> DataFrame:
        """Return one row per dataset and column, with the results of the given per-column steps.

        ``keys`` adds the position of the table's key. ``links`` adds the column's foreign key link
        and final role. ``orphan_samples``, combined with ``links``, adds the first orphan values.
        """
        profile_steps = sorted(_PROFILE_STEPS.intersection(steps))
        link_step = "links_with_samples" if "orphan_samples" in steps else "links"
        facts, link_dfs = self._side_by_side(
            profile_steps, [link_step] if "links" in steps else []
        )
        facts = self._in_datasets(facts)
        if "keys" in steps:
            facts = facts.join(self.profile.keys.select(*TABLE, "key_position"), TABLE)
        return links.with_link_roles(facts, *link_dfs) if link_dfs else facts

    def _side_by_side(
        self, profile_steps: Sequence[str], diagnosis_steps: Sequence[str]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Compute the profile's column facts and the given diagnosis steps concurrently."""
        tasks = [
            partial(self.profile.column_facts, *profile_steps),
            partial(self.compute, *diagnosis_steps),
        ]
        return tuple(map_concurrently(self.spark, operator.call, tasks))

    def _in_datasets(self, facts: DataFrame) -> DataFrame:
        return facts.drop("table_name").join(self.members, TABLE)

    def _facts(self, subject: Subject, steps: Collection[str]) -> DataFrame:
        match subject:
            case Subject.COLUMN:
                return self.column_facts(*steps)
            case Subject.TABLE:
                tables = with_columns(
                    self.profile.table_facts(*steps), column_name="string(NULL)"
                )
                return self._in_datasets(tables)
            case Subject.PERIOD:
                periods = with_columns(
                    self.profile.periods, column_name="start_name || ',' || end_name"
                )
                return self._in_datasets(periods)
            case Subject.TYPO:
                return self.profile.typos.join(self.column_facts("links"), COLUMN)
            case Subject.FILE:
                return build_file_facts(self.profile, self.sources)
        raise ValueError(f"A diagnosis has no facts about a {subject.value}.")


def build_file_facts(profile: Profile, sources: DataFrame) -> DataFrame:
    """Add the count and samples of UTF-8 decoding errors to each source."""
    files = sources.join(profile.garbled, TABLE, "left")
    return with_columns(
        files, column_name="string(NULL)", garbled_count="coalesce(garbled_count, 0)"
    )


def create_single_dataset(
    spark: SparkSession,
    name: str,
    source_dir: str | None = None,
    business_context: str | None = None,
) -> DataFrame:
    """Create the ``datasets`` DataFrame for a single-dataset diagnosis."""
    row = {
        "dataset": name,
        "source_dir": source_dir,
        "business_context": business_context or None,
    }
    return create_local_df(spark, [row], DATASET_SCHEMA)
