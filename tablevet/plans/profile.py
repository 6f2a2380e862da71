"""Table-level profiling, independent of how tables are assigned to datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablevet.functions.names import with_name_hints
from tablevet.operators import (
    columns,
    date_order,
    duplicates,
    keys,
    links,
    numeric,
    samples,
)
from tablevet.operators.faults import build_value_checks
from tablevet.operators.garbling import summarize_decoding_errors
from tablevet.operators.quantiles import compute_exact_quartiles
from tablevet.operators.similarity import get_columns_over_typo_limit, find_label_typos
from tablevet.operators.values import hash_long_text, count_values, describe_values
from tablevet.operators.variants import summarize_case_variants, find_case_variants
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN, TABLE, TableSet
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import (
    with_columns,
    left_join_all,
    create_local_df,
    union_all,
)
from tablevet.support.scratch import materialize
from tablevet.support.threads import LockedCacheBase, locked_cached_property

# The steps that extend ``Profile.columns`` into a full column profile.
COLUMN_DETAILS = ("samples", "spread", "outliers", "fault_samples", "variants")

# Field name -> (default when its step has no result, condition under which the field applies).
_COLUMN_DEFAULTS = {
    "sample_values": ("array()", "true"),
    "top_values": ("array()", "true"),
    "top_counts": ("array()", "true"),
    "nonconforming_samples": ("array()", "true"),
    "invalid_date_samples": ("array()", "is_temporal"),
    "whitespace_samples": ("array()", "is_textual"),
    "invalid_char_samples": ("array()", "is_textual"),
    "case_variants_samples": ("array()", "is_textual"),
    "case_variants_count": ("0", "is_textual"),
    "duplicate_row_count": ("0", "true"),
}


def select_columns_by_name_hints(
    tables: DataFrameSource, condition: str, settings: Settings
) -> DataFrameSource:
    """Select the columns whose name hints match ``condition``. Pruned columns are never read."""
    return tables.only(with_name_hints(tables.catalog, settings).where(condition))


def build_value_counts(tables: TableSet, settings: Settings) -> DataFrame:
    """Build a lazy plan that counts and classifies the distinct values of every column."""
    return describe_values(count_values(tables.cells()), settings)


def one_pass_profile(tables: TableSet, settings: Settings) -> DataFrame:
    """Build ``Profile.columns`` without text statistics, as one query with no materialization."""
    values = describe_values(count_values(hash_long_text(tables.cells())), settings)
    column_profiles = columns.profile_columns(
        with_name_hints(tables.catalog, settings), values, settings
    )
    return column_profiles.drop(*columns.TEXT_STATISTICS)


class Profile(LockedCacheBase):
    """A lazily computed profile of a set of tables.

    Each step runs once, on first access, and is materialized as a scratch table. ``values`` and
    ``duplicates`` require a full scan of the source rows. The few other steps that need rows read
    only the relevant columns, and the rest are derived from the distinct values.
    """

    def __init__(self, tables: TableSet, settings: Settings | None = None) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings or Settings()
        self._limit = self.settings.sample_size

    def scan(self) -> DataFrame:
        """Eagerly read every cell to fail fast on unreadable sources."""
        return self.values

    def column_facts(self, *steps: str) -> DataFrame:
        """Return one row per column: ``columns`` joined with the given per-column steps."""
        return self._widen("columns", steps, COLUMN)

    def table_facts(self, *steps: str) -> DataFrame:
        """Return one row per table: ``keys`` joined with the given per-table steps."""
        return self._widen("keys", [name for name in steps if name != "keys"], TABLE)

    def _widen(
        self, base_step: str, steps: Sequence[str], join_keys: Sequence[str]
    ) -> DataFrame:
        base_df, *step_dfs = self.compute(base_step, *steps)
        joined = left_join_all(
            base_df, (df.drop("row_count") for df in step_dfs), join_keys
        )
        fill_exprs = {
            name: f"IF({condition}, coalesce({name}, {default}), NULL)"
            for name, (default, condition) in _COLUMN_DEFAULTS.items()
            if name in joined.columns
        }
        return with_columns(joined, **fill_exprs)

    @locked_cached_property
    def catalog(self) -> DataFrame:
        """One row per column, with the hints inferred from its name."""
        return with_name_hints(self.tables.catalog, self.settings)

    @locked_cached_property
    def values(self) -> DataFrame:
        """One row per column and distinct raw value, with its count and classification."""
        return materialize(build_value_counts(self.tables, self.settings), "values")

    @locked_cached_property
    def columns(self) -> DataFrame:
        """Completeness, cardinality, types, role and single-pass statistics for each column."""
        catalog, values = self.compute("catalog", "values")
        return materialize(
            columns.profile_columns(catalog, values, self.settings), "columns"
        )

    @locked_cached_property
    def profiled_values(self) -> DataFrame:
        """``values`` joined with each column's type and role.

        If the column profiles are too large to broadcast, the join requires a shuffle. The result
        is then materialized so that downstream steps do not repeat it.
        """
        joined = columns.profile_values(
            self.tables, self.values, self.columns, self.settings
        )
        if (
            self.tables.has_small_catalog
            or self.columns.count() <= self.settings.rows_per_task
        ):
            return joined
        return materialize(joined, "profiled-values")

    @locked_cached_property
    def samples(self) -> DataFrame:
        """Each column's first distinct values, and its most frequent values with their counts."""
        return materialize(
            samples.get_sample_and_top_values(self.values, self._limit), "samples"
        )

    @locked_cached_property
    def spread(self) -> DataFrame:
        """Mean and standard deviation for each numeric column."""
        return materialize(
            numeric.compute_mean_and_stddev(self.profiled_values), "spread"
        )

    @locked_cached_property
    def quartiles(self) -> DataFrame:
        """Exact, unrounded quartiles and outlier fences for each numeric column."""
        quartiles = compute_exact_quartiles(
            self.tables, self.values, self.columns, self.settings.rows_per_task
        )
        quartiles_with_fences = numeric.with_fences(quartiles, self.settings)
        return materialize(quartiles_with_fences.drop("number_count"), "quartiles")

    @locked_cached_property
    def outliers(self) -> DataFrame:
        """``quartiles`` with the outlier count and samples for each numeric column."""
        outlier_summary = numeric.summarize_outliers(
            self.tables, self.values, self.quartiles, self._limit
        )
        return materialize(outlier_summary, "outliers")

    @locked_cached_property
    def fault_samples(self) -> DataFrame:
        """The first distinct values that fail each value check, per column."""
        value_checks = build_value_checks(self.settings).values()
        samples_df = samples.fault_samples(
            self.profiled_values, value_checks, self._limit
        )
        return materialize(samples_df, "fault-samples")

    @locked_cached_property
    def fault_cells(self) -> DataFrame:
        """The first out-of-range cells in each column, including duplicate values."""
        check_names = ("negative", "non_fraction", "future_date", "ancient_date")
        range_checks = map(build_value_checks(self.settings).get, check_names)
        samples_df = samples.sample_invalid_cells(
            self.tables, self.fault_samples, self.columns, range_checks, self._limit
        )
        return materialize(samples_df, "fault-cells")

    @locked_cached_property
    def variants(self) -> DataFrame:
        """The count and samples of case variant groups for each text column."""
        groups = find_case_variants(self.profiled_values)
        return materialize(summarize_case_variants(groups, self._limit), "variants")

    @locked_cached_property
    def _typo_search(self) -> DataFrame:
        return materialize(
            find_label_typos(self.profiled_values, self.settings), "typos"
        )

    @locked_cached_property
    def typos(self) -> DataFrame:
        """One row per pair of similar labels, for columns within the vocabulary size limit."""
        return self._typo_search.where("rare_value IS NOT NULL")

    @locked_cached_property
    def skipped_checks(self) -> DataFrame:
        """One row per column and ``check`` (typos, key_pairs) skipped because of a configured limit."""
        skipped_typos = get_columns_over_typo_limit(
            *self.compute("columns", "_typo_search"), self.settings
        )
        skipped_key_pairs = self.key_prospects.selectExpr(*TABLE, "inline(unpaired)")
        return union_all(
            df.selectExpr(*COLUMN, "column_name", f"'{check}' AS check")
            for check, df in (
                ("typos", skipped_typos),
                ("key_pairs", skipped_key_pairs),
            )
        )

    @locked_cached_property
    def periods(self) -> DataFrame:
        """One row per pair of date columns with at least one end date before its start date."""
        reversed_periods = date_order.find_reversed_periods(
            self.tables, self.columns, self._limit
        )
        return materialize(reversed_periods, "periods")

    @locked_cached_property
    def key_prospects(self) -> DataFrame:
        """Each table's size, single-column keys and column pairs to test as composite keys."""
        return materialize(
            keys.key_prospects(self.columns, self.settings), "key-prospects"
        )

    @locked_cached_property
    def keys(self) -> DataFrame:
        """Each table's size, primary key candidates and reference key."""
        return materialize(
            keys.infer_table_keys(self.tables, self.key_prospects, self.settings),
            "keys",
        )

    @locked_cached_property
    def duplicates(self) -> DataFrame:
        """Duplicate row count and samples per affected table. Tables with a key have no duplicates."""
        keyless_tables = self.keys.where("size(primary_key_candidates) = 0")
        all_positions_expr = "explode(sequence(0, column_count - 1)) AS column_position"
        rows = self.tables.rows(keyless_tables.selectExpr(*TABLE, all_positions_expr))
        groups = duplicates.find_duplicate_groups(rows)
        return materialize(
            duplicates.summarize_duplicates(groups, self._limit), "duplicates"
        )

    @locked_cached_property
    def key_values(self) -> DataFrame:
        """The distinct normalized values of every potential primary or foreign key column."""
        return materialize(
            links.key_values(self.profiled_values.where("may_refer")), "key-values"
        )

    @locked_cached_property
    def link_sources(self) -> DataFrame:
        """The foreign key candidate columns."""
        key_values, table_keys = self.compute("key_values", "keys")
        return links.get_foreign_key_candidates(
            key_values, self.columns.where("may_refer"), table_keys
        )

    @locked_cached_property
    def rival_targets(self) -> DataFrame | None:
        """The reference keys in scopes with many keys, or None if there are no such scopes."""
        targets = links.filter_targets_in_large_scopes(
            links.link_targets(self.keys), self.settings.few_keys
        )
        return None if targets.isEmpty() else targets

    @locked_cached_property
    def link_targets(self) -> DataFrame:
        """The keys that a foreign key can reference."""
        targets = links.link_targets(self.keys)
        large_scope_targets = self.rival_targets
        if large_scope_targets is None:
            return targets
        return links.merge_equal_keys(
            self.tables, self.key_values, targets, large_scope_targets
        )

    @locked_cached_property
    def common_key_values(self) -> DataFrame | None:
        """The values shared by many reference keys in a scope, or None if no scope has enough keys."""
        if self.rival_targets is None:
            return None
        large_scope_targets = self.link_targets.join(
            self.rival_targets, TABLE, "left_semi"
        )
        parents = links.get_key_set_values(
            self.tables, self.key_values, large_scope_targets
        )
        return materialize(
            links.find_common_values(parents, self.settings.few_keys), "common-keys"
        )

    @locked_cached_property
    def all_key_values(self) -> DataFrame:
        """The distinct normalized values of every column, regardless of its name."""
        return materialize(links.key_values(self.profiled_values), "all-key-values")

    @locked_cached_property
    def containment(self) -> DataFrame:
        """The fraction of each column's values contained in each key in the same scope."""
        key_values, table_keys = self.compute("all_key_values", "keys")
        sources = links.get_foreign_key_candidates(key_values, self.columns, table_keys)
        targets = links.link_targets(table_keys)
        overlaps = links.count_overlaps(
            links.get_source_values(self.tables, key_values, sources),
            links.get_key_set_values(self.tables, key_values, targets),
        )
        return links.compute_containment_matrix(sources, targets, overlaps)

    @locked_cached_property
    def garbled(self) -> DataFrame:
        """The decoding errors that each non-UTF-8 file would produce if read as UTF-8."""
        rows = self.tables.rows_as_utf8()
        if rows is None:
            schema = (
                "table_id bigint, garbled_count bigint, garbled_samples array<string>"
            )
            return create_local_df(self.tables.spark, [], schema)
        return materialize(summarize_decoding_errors(rows, self._limit), "garbled")


class KeyProfile(Profile):
    """A lightweight profile for callers that only need ``table_facts``.

    Key inference depends only on counts, so distinct values are not classified or materialized.
    """

    @locked_cached_property
    def columns(self) -> DataFrame:
        return one_pass_profile(self.tables, self.settings)
