"""Apply a single rule to a dataset, computing only what that rule needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.functions.names import with_name_hints
from tablevet.plans.diagnosis import Diagnosis, create_single_dataset
from tablevet.plans.profile import (
    KeyProfile,
    Profile,
    select_columns_by_name_hints,
    one_pass_profile,
)
from tablevet.rules.base import Rule, Subject, apply_rule
from tablevet.rules.catalog import build_all_rules
from tablevet.settings import Settings
from tablevet.sources.tables import DataFrameSource


def check_rule(
    tables: DataFrameSource, rule_name: str, settings: Settings
) -> DataFrame:
    """Return the same rows as ``Diagnosis.check``, optimized for callers that need only one rule."""
    rule = build_all_rules(settings)[rule_name]
    tables = _select_relevant_columns(tables, rule, settings)
    if rule.subject is Subject.COLUMN and not rule.needs + rule.examples_need:
        return apply_rule(one_pass_profile(tables, settings), rule)
    profile = (KeyProfile if rule.subject is Subject.TABLE else Profile)(
        tables, settings
    )
    return Diagnosis(profile, create_single_dataset(tables.spark, tables.scope)).check(
        rule_name
    )


def _select_relevant_columns(
    tables: DataFrameSource, rule: Rule, settings: Settings
) -> DataFrameSource:
    """Prune columns whose names do not match the rule, so they are never read.

    Pruning is skipped if the rule depends on relationships and a matching column might be a
    foreign key, because foreign key discovery needs the keys of every table.
    """
    name_filter = (
        "names_start OR names_end" if rule.subject is Subject.PERIOD else rule.names
    )
    if name_filter == "true":
        return tables
    if "links" in rule.needs:
        fk_candidates = with_name_hints(tables.catalog, settings).where(
            f"({name_filter}) AND may_refer"
        )
        if not fk_candidates.isEmpty():
            return tables
    return select_columns_by_name_hints(tables, name_filter, settings)
