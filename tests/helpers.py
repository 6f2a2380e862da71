"""Shared test data builders and assertion helpers."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame

from tablevet import Diagnosis, Options, profile_tables
from tablevet.queries.inputs import SETTINGS
from tablevet.sources.tables import DataFrameSource
from tablevet.support.frames import create_local_df
from tests.brute.files import File
from tests.brute.tables import Table


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, int | float):
        return 1, round(value, 3)
    return (0, "") if value is None else (2, str(value))


def _approx_equal(left, right) -> bool:
    """Compare with a tolerance, as float summation order can change the last reported decimal."""
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1.01e-4)
    return left == right


def assert_df_matches_rows(
    df: DataFrame, expected: Iterable[Mapping], ignoring=()
) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing only its own columns."""
    assert_rows_approx_equal(
        collect_rows(df), expected, [c for c in df.columns if c not in ignoring]
    )


def assert_rows_approx_equal(
    actual: Iterable[Mapping], expected: Iterable[Mapping], column_names
) -> None:
    actual_rows, expected_rows = (
        sorted(([row[name] for name in column_names] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{column_names}\n got: {actual_row}\nwant: {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def create_raw_df(spark, column_names, rows, first_row_seq=1) -> DataFrame:
    """Create a raw DataFrame with ``row_seq``, reversed to expose reliance on physical order."""
    aliases = [f"c{i}" for i in range(len(column_names))]
    records = [
        {"row_seq": row_seq, **dict(zip(aliases, row, strict=True))}
        for row_seq, row in enumerate(rows, first_row_seq)
    ]
    schema = ", ".join(["row_seq bigint", *(f"{alias} string" for alias in aliases)])
    return create_local_df(spark, reversed(records), schema).toDF(
        "row_seq", *column_names
    )


def make_table(name: str, /, **columns) -> Table:
    """Build a reference table from column values, padding shorter columns with nulls."""
    row_count = max(map(len, columns.values()))
    string_columns = (
        [None if cell is None else str(cell) for cell in cells]
        for cells in columns.values()
    )
    padded = (cells + [None] * (row_count - len(cells)) for cells in string_columns)
    return Table(name, list(columns), list(zip(*padded, strict=True)))


def tables_to_dfs(spark, tables: Iterable[Table]) -> dict[str, DataFrame]:
    """Convert reference tables to DataFrames, keyed by table name."""
    return {
        table.name: create_raw_df(
            spark, [column.name for column in table.columns], table.rows
        )
        for table in tables
    }


def make_source(spark, *tables: Table) -> DataFrameSource:
    return DataFrameSource.of(spark, tables_to_dfs(spark, tables))


def diagnose(spark, *tables: Table, settings=SETTINGS, **options) -> Diagnosis:
    dfs = tables_to_dfs(spark, tables)
    return profile_tables(spark, dfs, options=Options(settings=settings, **options))


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by one column's value, or by a tuple for several columns."""
    return {itemgetter(*key_columns)(row): row for row in collect_rows(df)}


def make_files(contents: Mapping[str, bytes]) -> list[File]:
    """Build reference files from a {"folder/name": bytes} mapping."""
    return [
        File(
            file_id,
            *path.rsplit("/", 1),
            raw,
            datetime(2024, 1, 1) + timedelta(hours=file_id),
        )
        for file_id, (path, raw) in enumerate(contents.items())
    ]


def write_files(root: Path, contents: Mapping[str, bytes]) -> None:
    for path, raw in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(raw)


@contextmanager
def configured(spark, settings: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
