"""Column profiling: completeness, cardinality, types, role and single-pass statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablevet.functions.formats import (
    percent_sql,
    quoted,
    format_sql_list,
    format_statistic,
)
from tablevet.functions.shapes import DATE_LAYOUTS
from tablevet.functions.text import is_missing
from tablevet.operators.faults import build_value_checks
from tablevet.operators.values import TEXT
from tablevet.settings import KINDS, Settings
from tablevet.sources.base import COLUMN, TableSet
from tablevet.support.frames import with_columns, select_columns, aggregate_by

TEXT_STATISTICS = ("min_length", "max_length", "whitespace_count", "invalid_char_count")
# Statistics that apply to only one column type.
_STATISTICS_BY_TYPE = {
    "is_numeric": (
        "min_value",
        "max_value",
        "zero_count",
        "negative_count",
        "non_fraction_count",
    ),
    "is_temporal": (
        "min_date",
        "max_date",
        "detected_formats",
        "invalid_date_count",
        "future_date_count",
        "ancient_date_count",
    ),
    "is_textual": TEXT_STATISTICS,
}
# Detected date formats are aggregated into a bitmask, one bit per format in this order.
_LAYOUTS = sorted(DATE_LAYOUTS)

# A column's name can rule out a type regardless of its values, so type-specific jobs can skip it.
MAY_BE_NUMERIC = "NOT names_date"
MAY_BE_TEMPORAL = "names_date OR NOT (names_float OR names_integer)"
MAY_BE_TEXTUAL = "NOT (names_date OR names_float OR names_integer)"


def count_missing(tables: TableSet, settings: Settings) -> DataFrame:
    """Compute only the completeness of each column, without shuffling cells or values."""
    counts = aggregate_by(
        tables.cells(),
        COLUMN,
        row_count="count(*)",
        null_count=F.sum(is_missing(col("raw_value"), settings).cast("int")),
    )
    profiles = tables.catalog.join(counts, COLUMN, "left").fillna(0)
    return with_columns(profiles, null_pct=percent_sql("null_count", "row_count"))


def profile_columns(
    catalog: DataFrame, values: DataFrame, settings: Settings
) -> DataFrame:
    """Profile each column in ``catalog`` using its name hints and ``describe_values`` output.

    Numeric, date and text statistics are computed in one fixed-width aggregation before the type
    is inferred; those that do not apply to the column's type are then set to null.
    Columns of empty tables still get a row, with zero counts.
    """
    count_aggs = _build_count_aggs(settings)
    stats = aggregate_by(values, COLUMN, **count_aggs, **_build_min_max_aggs(settings))
    profiles = catalog.join(stats, COLUMN, "left").fillna(0, list(count_aggs))
    profiles = with_columns(
        profiles,
        null_count="row_count - value_count",
        null_pct=percent_sql("row_count - value_count", "row_count"),
        unique_pct=percent_sql("distinct_count", "value_count"),
        is_unique="value_count > 0 AND distinct_count = value_count",
        is_single_key="row_count > 0 AND distinct_count = row_count",
        min_value=format_statistic("least_number"),
        max_value=format_statistic("greatest_number"),
        detected_formats=f"""filter(
            array({format_sql_list(_LAYOUTS)}), (label, bit) -> getbit(layout_bits, bit) = 1)""",
    )
    return _mask_inapplicable_statistics(
        _with_role(_with_types(profiles, settings), settings)
    )


def profile_values(
    tables: TableSet, values: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Join each value with the column profile fields needed for the second pass over values."""
    check_flags = {
        check.is_sought: f"{check.count} > 0 AND {check.matters}"
        for check in build_value_checks(settings).values()
    }
    mean = "try_divide(number_sum, number_count)"
    column_stats = select_columns(
        profiles,
        f"""scope table_id column_position row_count may_refer expected_type profiled_role
        is_numeric is_textual unpadded_distinct_count centre unit {" ".join(check_flags)}""",
        centre=f"greatest(least_number, least(greatest_number, {mean}))",
        # Scale by a power of two so that division is exact.
        unit="pow(2, floor(log2(greatest(-least_number, greatest_number, 2))) - 1)",
        **check_flags,
    )
    return tables.attach(values, column_stats, COLUMN)


def _count_cells_sql(condition: str) -> str:
    return f"sum(IF({condition}, frequency, 0))"


def _build_count_aggs(settings: Settings) -> dict[str, str]:
    # Conformance depends on the inferred type, so that count is derived later from per-kind counts.
    checks = [
        check
        for name, check in build_value_checks(settings).items()
        if name != "nonconforming"
    ]
    return {
        "row_count": "sum(frequency)",
        "value_count": _count_cells_sql("NOT is_missing"),
        "distinct_count": "count_if(NOT is_missing)",
        "unpadded_distinct_count": "count_if(NOT is_missing AND unpadded IS NULL)",
        "top_frequency": "max(IF(is_missing, 0, frequency))",
        **{f"{kind}_count": _count_cells_sql(f"kind = '{kind}'") for kind in KINDS},
        "number_count": _count_cells_sql("number IS NOT NULL"),
        "zero_count": _count_cells_sql("number = 0"),
        **{check.count: _count_cells_sql(check.test) for check in checks},
    }


def _build_min_max_aggs(settings: Settings) -> dict[str, str]:
    boolean_tokens = format_sql_list((*settings.boolean_tokens, "0", "1"))
    format_bit_cases = " ".join(
        f"WHEN {quoted(label)} THEN {1 << bit}" for bit, label in enumerate(_LAYOUTS)
    )
    return {
        "only_flag_words": f"bool_and(is_missing OR lower({TEXT}) IN ({boolean_tokens}))",
        "least_number": "min(number)",
        "greatest_number": "max(number)",
        "number_sum": "sum(number * frequency)",
        "min_date": "min(moment)",
        "max_date": "max(moment)",
        "layout_bits": f"bit_or(CASE date_format {format_bit_cases} END)",
        "min_length": "min(IF(is_missing, NULL, text_length))",
        "max_length": "max(IF(is_missing, NULL, text_length))",
    }


def _dominant_type_sql(min_pct: int) -> str:
    """Build SQL for the type whose family covers at least ``min_pct`` percent of values, or null."""
    families = {
        "integer_count + float_count": "IF(float_count > 0, 'float', 'integer')"
    }
    families |= {f"{kind}_count": quoted(kind) for kind in KINDS[2:]}
    branches = " ".join(
        f"WHEN 100 * ({count}) >= {min_pct} * value_count THEN {label}"
        for count, label in families.items()
    )
    return f"CASE WHEN value_count = 0 THEN 'string' {branches} END"


DETECTED_TYPE = f"coalesce({_dominant_type_sql(100)}, 'mixed')"


def _with_types(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Infer ``detected_type`` from values alone and ``expected_type`` from values and name hints."""
    profiles = with_columns(
        profiles,
        detected_type=DETECTED_TYPE,
        dominant_type=f"coalesce({_dominant_type_sql(settings.dominant_type_pct)}, 'string')",
    )
    profiles = with_columns(
        profiles,
        expected_type="""CASE
            WHEN names_date THEN IF(dominant_type = 'datetime', 'datetime', 'date')
            WHEN dominant_type IN ('integer', 'float') THEN dominant_type
            WHEN names_float THEN 'float'
            WHEN names_integer THEN 'integer'
            ELSE dominant_type END""",
    )
    return with_columns(
        profiles,
        is_numeric="expected_type IN ('integer', 'float') AND number_count > 0",
        is_temporal="expected_type IN ('date', 'datetime')",
        is_textual="expected_type IN ('string', 'boolean') AND value_count > 0",
        nonconforming_count="""value_count - CASE
            WHEN expected_type IN ('integer', 'float') THEN integer_count + float_count
            WHEN expected_type IN ('date', 'datetime') THEN date_count + datetime_count
            WHEN expected_type = 'boolean' THEN boolean_count
            ELSE value_count END""",
    )


def _with_role(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Infer each column's initial role, before relationships between tables are known."""
    return with_columns(
        profiles,
        profiled_role=f"""CASE
            WHEN is_temporal THEN 'date'
            WHEN distinct_count IN (1, 2) AND only_flag_words THEN 'flag'
            WHEN is_id_like THEN 'identifier'
            WHEN expected_type IN ('integer', 'float') THEN 'measure'
            WHEN unique_pct < {settings.category_unique_pct} THEN 'category'
            ELSE 'text' END""",
    )


def _mask_inapplicable_statistics(profiles: DataFrame) -> DataFrame:
    masked_stats = {
        name: f"IF({type_flag}, {name}, NULL)"
        for type_flag, names in _STATISTICS_BY_TYPE.items()
        for name in names
    }
    return with_columns(profiles, **masked_stats)
