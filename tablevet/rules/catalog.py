"""Catalog of data quality rules."""

from __future__ import annotations

from tablevet.rules.base import Rule
from tablevet.rules.content import build_content_rules
from tablevet.rules.structure import STRUCTURE_RULES
from tablevet.settings import Settings


def build_all_rules(settings: Settings) -> dict[str, Rule]:
    """Return all structure and content rules, keyed by name."""
    return {
        rule.name: rule for rule in (*STRUCTURE_RULES, *build_content_rules(settings))
    }
