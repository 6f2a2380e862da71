"""Approximate statistics for initial profiling of very large tables.

These estimators avoid shuffling cells or their distinct values: tasks exchange only fixed-size
sketches or a small hash-based sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from tablevet.functions.shapes import to_number
from tablevet.functions.text import is_missing, stripped, with_normalized_keys
from tablevet.operators.numeric import with_fences
from tablevet.operators.quantiles import QUARTILES
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import with_columns, with_columns_no_inline, aggregate_by
from tablevet.support.scratch import materialize

# HyperLogLog with 2^14 registers has a 0.8% standard error, so 5% is six standard errors.
_APPROX_DISTINCT_SQL = "hll_sketch_estimate(hll_sketch_agg({}, 14))"
_DISTINCT_TOLERANCE = 0.05
# Quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000
# With this many counters, the error in a frequent value's count is below 0.1% of the cell count.
_TRACKED_VALUES = 3000
# A proportion estimated from this many distinct values has a standard error below 0.008.
_SAMPLED_KEYS = 4096
_CONTAINMENT_TOLERANCE_PCT = 5


def _prepare_sketch_input(cells: DataFrame, **columns: Column) -> DataFrame:
    """Precompute inputs with codegen, since sketch aggregates evaluate them in interpreted mode."""
    return with_columns_no_inline(cells, **columns).select(*COLUMN, *columns)


def estimate_cardinalities(tables: DataFrameSource, settings: Settings) -> DataFrame:
    """Return exact cell counts, ``approx_distinct`` and a candidate key flag for each column."""
    raw_value = col("raw_value")
    counts = aggregate_by(
        _prepare_sketch_input(
            tables.cells(),
            hash=when(~is_missing(raw_value, settings), xxhash64(raw_value)),
        ),
        COLUMN,
        cell_count="count(*)",
        value_count="count(hash)",
        estimate=_APPROX_DISTINCT_SQL.format("hash"),
    )
    tolerance_sql = f"greatest(2, {_DISTINCT_TOLERANCE} * value_count)"
    return with_columns(
        tables.catalog.join(counts, COLUMN, "left").fillna(0),
        null_count="cell_count - value_count",
        approx_distinct="least(estimate, value_count)",
        maybe_key=f"""value_count > 0 AND value_count = cell_count
            AND value_count - estimate <= {tolerance_sql}""",
    )


def estimate_quartiles(tables: DataFrameSource, settings: Settings) -> DataFrame:
    """Return each column's exact numeric value count, approximate quartiles and outlier fences."""
    trimmed = with_columns(tables.cells(), text=stripped(col("raw_value")))
    percentiles_sql = ", ".join(map(str, QUARTILES.values()))
    estimates = aggregate_by(
        _prepare_sketch_input(trimmed, number=to_number(col("text"))),
        COLUMN,
        number_count="count(number)",
        estimates=f"percentile_approx(number, array({percentiles_sql}), {_QUANTILE_ACCURACY})",
    )
    quartiles = with_columns(
        tables.catalog.join(estimates, COLUMN, "left").fillna(0),
        **{name: f"estimates[{index}]" for index, name in enumerate(QUARTILES)},
    )
    return with_fences(quartiles, settings)


def estimate_frequent_values(
    tables: DataFrameSource, settings: Settings, min_support: float = 0.01
) -> DataFrame:
    """Find all values that make up at least ``min_support`` of a column's non-missing cells.

    False positives are possible, but none with support below ``min_support / 2``.
    """
    threshold = 0.75 * min_support
    top_k = int(2 / min_support)
    max_tracked = max(_TRACKED_VALUES, 15 * top_k)
    estimates = aggregate_by(
        tables.cells().where(~is_missing(col("raw_value"), settings)),
        COLUMN,
        value_count="count(*)",
        leaders=f"approx_top_k(raw_value, {top_k}, {max_tracked})",
    )
    top_values = estimates.selectExpr(
        *COLUMN, "value_count", "inline(leaders) AS (raw_value, approx_count)"
    )
    return tables.named(top_values.where(f"approx_count >= {threshold}D * value_count"))


def estimate_containment(
    sources: DataFrameSource, targets: DataFrameSource, settings: Settings
) -> DataFrame:
    """Estimate the fraction of each source column's distinct values found in each target column.

    A few thousand distinct values per source are sampled by hash and matched against every target
    in full. Unlike sketch intersection, this is as accurate for a tiny source and a huge target as
    for columns of equal size.
    """
    source_hashes = _hash_keys(sources, settings)
    sampling_rates = aggregate_by(
        source_hashes,
        COLUMN,
        rate=f"{_SAMPLED_KEYS} / {_APPROX_DISTINCT_SQL.format('hash')}",
    )
    sampled_hashes = source_hashes.join(sources.small(sampling_rates), COLUMN).where(
        "shiftrightunsigned(hash, 11) / pow(2, 53) < rate"
    )
    sample = materialize(sampled_hashes.drop("rate").distinct(), "key-sample")
    target_hashes = _hash_keys(targets, settings).selectExpr(
        "struct(table_id, column_position) AS target", "hash"
    )
    match_counts = aggregate_by(
        target_hashes.join(sample, "hash"),
        [*COLUMN, "target"],
        found="count(DISTINCT hash)",
    )
    pairs = sources.named(aggregate_by(sample, COLUMN, sampled="count(*)")).join(
        targets.catalog.selectExpr(
            "scope",
            "struct(table_id, column_position) AS target",
            "table_name AS to_table",
            "column_name AS to_column",
        ),
        "scope",
    )
    candidate_pct = settings.link_containment_pct - _CONTAINMENT_TOLERANCE_PCT
    return with_columns(
        pairs.join(match_counts, [*COLUMN, "target"], "left").fillna(0),
        approx_containment="found / sampled",
        is_candidate=f"100 * found >= {candidate_pct} * sampled",
    )


def _hash_keys(tables: DataFrameSource, settings: Settings) -> DataFrame:
    keyed = with_normalized_keys(tables.cells(), settings, key=col("raw_value"))
    hashed = _prepare_sketch_input(keyed, hash=expr("nvl2(key, xxhash64(key), NULL)"))
    return hashed.where("hash IS NOT NULL")
