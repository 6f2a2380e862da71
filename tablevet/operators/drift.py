"""Month-over-month data drift, and schema drift across same-named tables from different sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablevet.functions.shapes import detect_date_layout, to_timestamp_ntz
from tablevet.functions.text import is_missing, stripped
from tablevet.operators.columns import DETECTED_TYPE
from tablevet.operators.values import hash_long_text, describe_values
from tablevet.settings import KINDS, Settings
from tablevet.sources.base import COLUMN, TABLE, TableSet
from tablevet.support.frames import (
    with_columns,
    with_columns_no_inline,
    aggregate_by,
    union_all,
)
from tablevet.support.scratch import materialize

_PERIOD_KEYS = [*TABLE, "period"]
_COLUMN_MATCH_KEYS = ["table_name", "column_key"]


def compute_monthly_drift(
    tables: TableSet, date_columns: DataFrame, settings: Settings
) -> DataFrame:
    """Profile each column by month and measure its drift from the previous non-empty month.

    ``date_columns`` holds the position of each table's event date column, plus the table's
    ``row_count`` if the source requires it. Rows without a valid date go into the "unknown" period,
    which is excluded from comparisons. ``new_value_count`` counts values unseen in earlier months.
    ``value_shift`` is the total variation distance, with all missing values treated as one value.
    """
    values = materialize(
        _count_monthly_values(tables, date_columns, settings), "monthly-values"
    )
    period_window = "OVER (PARTITION BY table_id ORDER BY period)"
    periods = with_columns(
        aggregate_by(
            values.where("column_position = 0"),
            _PERIOD_KEYS,
            row_count="sum(frequency)",
        ),
        previous_period=f"IF(period = 'unknown', NULL, lag(period) {period_window})",
        previous_rows=f"CAST(lag(row_count) {period_window} AS decimal(18))",
    )
    # Each value has at most one row per month, so window partitions stay small.
    value_window = f"OVER (PARTITION BY {', '.join(COLUMN)}, raw_value ORDER BY period)"
    lagged_values = with_columns(
        values, before=f"lag(struct(period, frequency)) {value_window}"
    )
    # The distance is 1 minus the overlap of the two distributions, scaled here to whole numbers.
    profiles = aggregate_by(
        lagged_values.join(materialize(periods, "months"), _PERIOD_KEYS),
        [*COLUMN, "period", "row_count", "previous_period", "previous_rows"],
        value_count="sum(IF(raw_value IS NULL, 0, frequency))",
        distinct_count="count(raw_value)",
        **{
            f"{kind}_count": f"sum(IF(kind = '{kind}', frequency, 0))" for kind in KINDS
        },
        unseen="count_if(raw_value IS NOT NULL AND before IS NULL)",
        common="""sum(IF(before.period = previous_period, least(
            frequency * previous_rows, before.frequency * CAST(row_count AS decimal(18))), 0))""",
    )
    denominator = "row_count * previous_rows"
    return with_columns(
        profiles,
        null_count="row_count - value_count",
        detected_type=DETECTED_TYPE,
        new_value_count="nvl2(previous_period, unseen, NULL)",
        value_shift=f"nvl2(previous_period, double({denominator} - common) / double({denominator}), NULL)",
    )


def _count_monthly_values(
    tables: TableSet, date_columns: DataFrame, settings: Settings
) -> DataFrame:
    rows = tables.attach(tables.rows(), date_columns, TABLE, row="row_seq")
    rows = with_columns_no_inline(
        rows, clock=stripped(expr("get(cells, column_position)"))
    )
    rows = with_columns_no_inline(rows, layout=detect_date_layout(col("clock")))
    rows = with_columns_no_inline(
        rows, moment=to_timestamp_ntz(col("clock"), col("layout"))
    )
    rows = with_columns_no_inline(
        rows, period="coalesce(left(string(date(moment)), 7), 'unknown')"
    )
    cells = rows.selectExpr(
        *_PERIOD_KEYS, "posexplode_outer(cells) AS (column_position, raw_value)"
    )
    raw_value = col("raw_value")
    cells = hash_long_text(
        with_columns_no_inline(cells, gap=is_missing(raw_value, settings))
    )
    counts = aggregate_by(
        cells,
        [*COLUMN, "period", "IF(gap, NULL, raw_value) AS raw_value"],
        frequency="count(*)",
    )
    return describe_values(counts, settings).select(*counts.columns, "kind")


def detect_schema_drift(profiles: DataFrame) -> DataFrame:
    """Return one row per table and column that deviates from most tables of the same name.

    Columns in ``profiles`` are matched by tokenized name; if a table has duplicates, only the first
    is used. ``deviation`` is ``missing`` or ``retyped`` for a column present in more than half of
    the group's tables, and ``extra`` otherwise.
    """
    found_type_sql = """CASE WHEN value_count = 0 THEN NULL
        WHEN expected_type IN ('integer', 'float') THEN 'numeric' ELSE expected_type END"""
    table_keys = ["scope", *TABLE, "table_name"]
    actual = aggregate_by(
        profiles,
        [*table_keys, "array_join(name_words, '') AS column_key"],
        found_type=f"min_by({found_type_sql}, column_position)",
        is_first="min(column_position) = 0",
    )
    actual = materialize(actual, "column-keys")
    column_stats = aggregate_by(
        aggregate_by(actual, [*_COLUMN_MATCH_KEYS, "found_type"], files="count(*)"),
        _COLUMN_MATCH_KEYS,
        key_files="sum(files)",
        usual_type="min_by(found_type, struct(found_type IS NULL, -files, found_type))",
    )
    group_sizes = aggregate_by(
        actual.where("is_first"), ["table_name"], group_files="count(*)"
    )
    column_stats = materialize(
        column_stats.join(group_sizes, "table_name"), "usual-columns"
    )

    is_majority = "2 * key_files > group_files"
    deviations = with_columns(
        actual.join(column_stats, _COLUMN_MATCH_KEYS),
        deviation=f"IF({is_majority}, IF(found_type != usual_type, 'retyped', NULL), 'extra')",
    )
    # A group has fewer majority columns than twice its mean table width, so this join stays linear.
    expected = (
        actual.where("is_first")
        .select(*table_keys)
        .join(column_stats.where(is_majority), "table_name")
    )
    missing = expected.join(actual, [*TABLE, "column_key"], "left_anti")
    return union_all(
        [
            deviations.where("deviation IS NOT NULL"),
            with_columns(missing, deviation="'missing'"),
        ]
    )
