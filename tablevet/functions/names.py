"""Heuristics for inferring a column's content from its name."""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
)

from tablevet.settings import Settings, Words
from tablevet.support.frames import Expression, with_columns


def name_words(name: Column) -> Column:
    """Split into lowercase words: ``orderID``, ``ORDER_ID`` and ``Order Id`` give [order, id]."""
    spaced = regexp_replace(name, "(?<=[a-z0-9])(?=[A-Z])", " ")
    return regexp_extract_all(lower(spaced), lit("[a-z0-9]+"), 0)


def _regex_alternation(words: Words) -> str:
    return "(?:" + ("|".join(map(re.escape, words)) or "(?!)") + ")"


def with_name_hints(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the tokens of ``column_name`` and a boolean column for each name-based hint.

    ``may_refer`` flags every foreign key candidate: reference-like names, and names such as
    ``orderid`` that could match an ID-like name case-insensitively.
    """
    tokenized_df = with_columns(df, name_words=name_words(col("column_name")))
    return with_columns(tokenized_df, **_build_hint_exprs(settings))


@lru_cache(maxsize=8)
def _build_hint_exprs(settings: Settings) -> dict[str, Expression]:
    padded_name = expr("concat(' ', array_join(name_words, ' '), ' ')")

    def last_word_in(words: Words) -> Column:
        return rlike(padded_name, lit(rf" {_regex_alternation(words)} \z"))

    def any_word_in(words: Words) -> Column:
        return rlike(padded_name, lit(f" {_regex_alternation(words)} "))

    is_id_like = last_word_in(settings.id_words)
    is_reference_like = is_id_like | any_word_in(settings.reference_words)
    has_id_suffix = lower("column_name").rlike(
        rf"{_regex_alternation(settings.id_words)}[^a-z0-9]*\z"
    )
    return {
        "last_word": "coalesce(try_element_at(name_words, -1), '')",
        "is_id_like": is_id_like,
        "is_reference_like": is_reference_like,
        "may_refer": is_reference_like | has_id_suffix,
        "names_date": last_word_in(settings.date_words),
        "names_float": last_word_in(settings.float_words),
        "names_integer": last_word_in(settings.integer_words),
        "names_plan": last_word_in(settings.planned_words),
        "names_non_negative": last_word_in(settings.non_negative_words),
        "names_fraction": last_word_in(settings.fraction_words),
        "names_event": any_word_in(settings.event_words),
        "names_start": any_word_in(settings.start_words),
        "names_end": any_word_in(settings.end_words),
    }


def file_stem(file_name: Column) -> Column:
    """Derive a table name from a file name by stripping its last extension."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")
