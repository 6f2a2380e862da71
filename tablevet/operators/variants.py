"""Detect values with inconsistent casing in text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablevet.operators.samples import count_with_samples
from tablevet.operators.values import TEXT
from tablevet.sources.base import COLUMN
from tablevet.support.frames import aggregate_by


def find_case_variants(profiled_values: DataFrame) -> DataFrame:
    """Return one row per text column and ``lower_value`` that has multiple ``spellings``.

    ``cells`` is the total cell count across those spellings.
    """
    groups = aggregate_by(
        profiled_values.where("is_textual AND NOT is_missing"),
        [f"lower({TEXT}) AS lower_value", *COLUMN],
        spellings=f"sort_array(collect_set({TEXT}))",
        cells="sum(frequency)",
    )
    return groups.where("size(spellings) > 1").select(
        *COLUMN, "lower_value", "spellings", "cells"
    )


def summarize_case_variants(variants: DataFrame, limit: int) -> DataFrame:
    """Per column, its ``case_variants_count`` and the spellings of the first groups by text."""
    return count_with_samples(
        variants,
        COLUMN,
        "case_variants",
        item="spellings",
        order="lower_value",
        limit=limit,
    )
