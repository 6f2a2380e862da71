"""A salted join for keys that may be skewed on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablevet.support.frames import (
    with_columns,
    aggregate_by,
    estimate_num_partitions,
    union_all,
)
from tablevet.support.scratch import materialize


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    id_columns: tuple[str, str],
    side: int = 256,
) -> DataFrame:
    """Inner join with salting, splitting each key's pairs into tiles of about ``side`` by ``side``.

    Adaptive execution detects skew by input size, so it misses a key with few input rows but many
    output pairs. ``id_columns`` are the left and right columns that identify rows within a key.
    Both inputs are read twice.
    """
    keys_df = union_all(
        [left_df.selectExpr(*on, "true AS is_left"), right_df.select(*on)]
    )
    tile_counts_df = aggregate_by(
        keys_df,
        on,
        _height=f"ceil(count(is_left) / {side})",
        _width=f"ceil(count_if(is_left IS NULL) / {side})",
    )
    tile_counts_df = materialize(
        tile_counts_df.where("_height * _width > 1"), "join-tiles"
    )
    salted_keys = [*on, "_height", "_width"]

    def salt_and_replicate(
        df: DataFrame, id_column: str, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt_exprs = {
            salt_column: f"pmod(xxhash64({id_column}), coalesce({salt_column}, 1))",
            replica_column: f"explode(sequence(0L, coalesce({replica_column}, 1) - 1))",
        }
        salted_df = with_columns(
            df.join(tile_counts_df, list(on), "left"), **salt_exprs
        )
        return salted_df.repartition(estimate_num_partitions(df), *salted_keys)

    left_df = salt_and_replicate(left_df, id_columns[0], "_height", "_width")
    right_df = salt_and_replicate(right_df, id_columns[1], "_width", "_height")
    return left_df.join(right_df, salted_keys).drop("_height", "_width")
