"""Data quality rules for column contents: missing values, types, numbers, dates and text."""

from __future__ import annotations

from collections.abc import Iterator

from tablevet.functions.formats import quoted, format_statistic
from tablevet.functions.text import WHITESPACE
from tablevet.operators.columns import MAY_BE_TEMPORAL, MAY_BE_TEXTUAL
from tablevet.operators.faults import ValueCheck, build_value_checks
from tablevet.operators.numeric import IS_OUTLIER
from tablevet.rules.base import Rule, Subject
from tablevet.settings import Settings


def build_content_rules(settings: Settings) -> tuple[Rule, ...]:
    """Build all content rules using the thresholds in ``settings``."""
    checks = build_value_checks(settings)
    return (
        _build_missing_values_rule(settings),
        *_build_type_rules(checks["nonconforming"]),
        *_build_numeric_rules(checks, settings),
        *_build_date_rules(checks, settings),
        *_build_text_rules(checks, settings),
    )


def _build_missing_values_rule(settings: Settings) -> Rule:
    is_event_date = "semantic_role = 'date' AND names_event"
    has_few_nulls = f"null_count = 1 OR 100 * null_count <= {settings.hierarchy_root_pct} * row_count"
    is_expected = f"(({is_event_date}) OR (is_self_reference AND ({has_few_nulls})))"
    return Rule(
        name="issue_missing_values",
        issue_type="missing_values",
        description="{column_name} is missing in {null_count} row(s), or {null_pct}%.",
        criterion="A cell is neither empty nor a placeholder such as NA or NULL.",
        advice=f"""{{CASE
            WHEN NOT {is_expected} THEN 'Find out why the cells are empty before filling them.'
            WHEN is_self_reference THEN 'These rows are probably the top of the hierarchy.'
            ELSE 'The event has probably not happened yet.' END}}""",
        when="null_count > 0",
        severity=f"""CASE
            WHEN {is_expected} THEN 'info'
            WHEN semantic_role = 'identifier' THEN 'critical'
            WHEN semantic_role = 'foreign_key' THEN 'high'
            WHEN null_pct >= {settings.high_missing_pct} THEN 'high'
            WHEN null_pct >= {settings.medium_missing_pct} THEN 'medium'
            ELSE 'low' END""",
        action=f"""CASE
            WHEN {is_expected} THEN 'keep_as_null'
            WHEN semantic_role = 'identifier' THEN 'drop_rows'
            WHEN semantic_role = 'foreign_key' THEN 'investigate'
            WHEN semantic_role = 'measure' THEN 'impute_median'
            WHEN semantic_role = 'category' THEN 'impute_constant'
            WHEN semantic_role = 'flag' THEN 'impute_mode'
            ELSE 'keep_as_null' END""",
        affected_rows="null_count",
        is_expected=is_expected,
        needs=("links",),
        cell="is_missing",
    )


def _build_type_rules(type_check: ValueCheck) -> Iterator[Rule]:
    yield Rule(
        name="issue_mixed_types",
        issue_type="mixed_types",
        description="{nonconforming_count} cell(s) of {column_name} are not {expected_type}.",
        criterion="All values of a numeric or boolean column are of its type.",
        advice="Cast to {expected_type}, and correct or empty the cells that do not convert.",
        when="detected_type = 'mixed' AND expected_type IN ('integer', 'float', 'boolean')",
        severity="IF(semantic_role = 'measure', 'high', 'medium')",
        action="'cast_type'",
        affected_rows=type_check.count,
        examples=type_check.samples,
        needs=("links",),
        examples_need=("fault_samples",),
        cell=type_check.test,
    )
    yield Rule(
        name="issue_type_mismatch",
        issue_type="type_mismatch",
        description="The name {column_name} promises numbers, but its type is {detected_type}.",
        criterion="A column named like a measure holds numbers.",
        advice="Take the number out of each cell and cast it to {expected_type}.",
        names="names_float OR names_integer",
        when="""expected_type IN ('integer', 'float')
            AND detected_type NOT IN ('integer', 'float', 'mixed')""",
        severity="'high'",
        action="'cast_type'",
        affected_rows=type_check.count,
        examples=type_check.samples,
        examples_need=("fault_samples",),
        cell=type_check.test,
    )
    yield Rule(
        name="issue_constant_column",
        issue_type="constant_column",
        description="{column_name} holds the same value wherever it has one.",
        criterion="A column has more than one distinct value.",
        advice="Check whether the column is filled as meant, or leave it out of the analysis.",
        when="distinct_count = 1 AND row_count > 1",
        severity="'low'",
        action="'investigate'",
        affected_rows="row_count",
        examples="sample_values",
        examples_need=("samples",),
    )


def _build_numeric_rules(
    checks: dict[str, ValueCheck], settings: Settings
) -> Iterator[Rule]:
    def cast_to_doubles(array_sql: str) -> str:
        return (
            f"transform({array_sql}, cell -> double(btrim(cell, {quoted(WHITESPACE)})))"
        )

    negative = checks["negative"]
    non_fraction = checks["non_fraction"]
    yield Rule(
        name="issue_negative_measure",
        issue_type="out_of_range",
        description="{column_name} is negative in {negative_count} row(s).",
        criterion="{column_name} is at least 0.",
        advice="Check whether these rows are returns, corrections or sign errors.",
        names=negative.matters,
        when=f"semantic_role = 'measure' AND {negative.count} > 0",
        severity="'high'",
        action="'investigate'",
        affected_rows=negative.count,
        examples=cast_to_doubles(negative.cells),
        needs=("links",),
        examples_need=("fault_cells",),
        cell=negative.test,
    )
    yield Rule(
        name="issue_discount_range",
        issue_type="out_of_range",
        description="{column_name} lies outside 0 to 1 in {non_fraction_count} row(s).",
        criterion="{column_name} is a fraction from 0 to 1.",
        advice="Values above 1 may be percentages that need dividing by 100.",
        names=non_fraction.matters,
        when=f"semantic_role = 'measure' AND {non_fraction.count} > 0",
        severity="'medium'",
        action="'investigate'",
        affected_rows=non_fraction.count,
        examples=cast_to_doubles(non_fraction.cells),
        needs=("links",),
        examples_need=("fault_cells",),
        cell=non_fraction.test,
    )
    yield Rule(
        name="issue_outlier",
        issue_type="outlier",
        description="{outlier_count} value(s) of {column_name} lie outside "
        f"{{{format_statistic('low_fence')}}} to {{{format_statistic('high_fence')}}}.",
        criterion=f"Values lie within {settings.fence_factor} interquartile ranges of a quartile.",
        advice="Large values can be genuine; look before changing them.",
        when="semantic_role = 'measure' AND outlier_count > 0",
        severity="'low'",
        action="'flag_only'",
        affected_rows="outlier_count",
        examples="outlier_samples",
        needs=("links", "outliers"),
        cell=IS_OUTLIER,
    )


def _build_date_rules(
    checks: dict[str, ValueCheck], settings: Settings
) -> Iterator[Rule]:
    invalid = checks["invalid_date"]
    future = checks["future_date"]
    too_old = checks["ancient_date"]
    yield Rule(
        name="issue_invalid_date",
        issue_type="invalid_date",
        description="{invalid_date_count} cell(s) of {column_name} are no valid date.",
        criterion="Every value of a date column is a real day in a known layout.",
        advice="Cast to a date, which empties the cells that are none.",
        names=MAY_BE_TEMPORAL,
        when=f"{invalid.count} > 0",
        severity="'medium'",
        action="'cast_type'",
        affected_rows=invalid.count,
        examples=invalid.samples,
        examples_need=("fault_samples",),
        cell=invalid.test,
    )
    yield Rule(
        name="issue_inconsistent_format",
        issue_type="inconsistent_format",
        description="{column_name} mixes the layouts {array_join(detected_formats, ', ')}.",
        criterion="A date column uses one layout.",
        advice="Rewrite all dates in the ISO layout.",
        names=MAY_BE_TEMPORAL,
        when="size(detected_formats) > 1",
        severity="'medium'",
        action="'standardize_format'",
        examples=f"slice(detected_formats, 1, {settings.sample_size})",
    )
    yield Rule(
        name="issue_future_date",
        issue_type="out_of_range",
        description="{column_name} lies in the future in {future_date_count} row(s).",
        criterion=f"{{column_name}} is no later than {settings.as_of}.",
        advice="Look for mistyped years and for placeholder dates.",
        names=f"({MAY_BE_TEMPORAL}) AND {future.matters}",
        when=f"{future.count} > 0",
        severity="'low'",
        action="'investigate'",
        affected_rows=future.count,
        examples=future.cells,
        examples_need=("fault_cells",),
        cell=future.test,
    )
    yield Rule(
        name="issue_ancient_date",
        issue_type="out_of_range",
        description="{column_name} is implausibly old in {ancient_date_count} row(s).",
        criterion=f"{{column_name}} is no earlier than {settings.earliest_plausible.date()}.",
        advice="Such dates often stand in for an unknown one.",
        names=MAY_BE_TEMPORAL,
        when=f"{too_old.count} > 0",
        severity="'medium'",
        action="'investigate'",
        affected_rows=too_old.count,
        examples=too_old.cells,
        examples_need=("fault_cells",),
        cell=too_old.test,
    )
    yield Rule(
        name="issue_date_order",
        subject=Subject.PERIOD,
        issue_type="date_logic_violation",
        description="{end_name} comes before {start_name} in {reversed_count} row(s).",
        criterion="{end_name} is no earlier than {start_name}.",
        advice="Check whether the two dates were swapped or one was mistyped.",
        when="reversed_count > 0",
        severity="'high'",
        action="'investigate'",
        affected_rows="reversed_count",
        examples="reversed_samples",
        nested_examples=True,
    )


def _build_text_rules(
    checks: dict[str, ValueCheck], settings: Settings
) -> Iterator[Rule]:
    invalid_char = checks["invalid_char"]
    untrimmed = checks["whitespace"]
    yield Rule(
        name="issue_invalid_chars",
        issue_type="encoding_error",
        description="{invalid_char_count} cell(s) of {column_name} were wrongly decoded.",
        criterion="Text holds no replacement character and no UTF-8 read as Latin-1.",
        advice="Export the source again with its true encoding.",
        names=MAY_BE_TEXTUAL,
        when=f"{invalid_char.count} > 0",
        severity="'medium'",
        action="'reencode'",
        affected_rows=invalid_char.count,
        examples=invalid_char.samples,
        examples_need=("fault_samples",),
        cell=invalid_char.test,
    )
    yield Rule(
        name="issue_whitespace",
        issue_type="whitespace",
        description="{whitespace_count} cell(s) of {column_name} have white space at an edge.",
        criterion="Text neither starts nor ends with white space.",
        advice="Strip tabs, line breaks and no-break spaces as well as spaces.",
        names=MAY_BE_TEXTUAL,
        when=f"{untrimmed.count} > 0",
        severity="'low'",
        action="'trim_whitespace'",
        affected_rows=untrimmed.count,
        examples=untrimmed.samples,
        examples_need=("fault_samples",),
        cell=untrimmed.test,
    )
    yield Rule(
        name="issue_case_inconsistency",
        issue_type="case_inconsistency",
        description="{column_name} spells {case_variants_count} value(s) in several letter cases.",
        criterion="Values that are equal in lower case are spelt alike.",
        advice="Use the commonest spelling of each value.",
        names=MAY_BE_TEXTUAL,
        when="case_variants_count > 0",
        severity="'low'",
        action="'normalize_case'",
        examples="case_variants_samples",
        nested_examples=True,
        needs=("variants",),
    )
    yield Rule(
        name="issue_typo_suspected",
        subject=Subject.TYPO,
        issue_type="typo_suspected",
        description='"{rare_value}" in {column_name} may be a typo for "{common_value}".',
        criterion=f"No two labels of a column are {settings.similarity_pct}% alike.",
        advice='If both mean the same, write "{common_value}".',
        when="semantic_role IN ('category', 'text')",
        severity="'low'",
        action="'correct_value'",
        affected_rows="rare_count",
        confidence="0.6",
        examples="array(rare_value, common_value)",
        tie_break="array(0, better_place, other_place)",
    )
