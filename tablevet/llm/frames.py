"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from tablevet.llm.arrays import bounded_slices, numbers
from tablevet.support.frames import quoted_col, estimate_num_partitions
from tablevet.support.scratch import materialize

Transform = Callable[[pa.Array], pa.Array]

# Normalises document text to non-null, valid UTF-8 for the operators.
TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"

# Approximate bytes of text processed at a time. A task needs about 40 times this much memory.
SLICE_SIZE = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: rows can be megabytes, and a reader may load a whole row group at once.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name, _WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    A task holds several copies of each batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def sliced_udf(
    transform_factory: Callable[[], Transform], schema: str, size_fn: Transform
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds its transform once per task and applies it to small slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            for row_slice in bounded_slices(
                numbers(size_fn(batch).fill_null(0)) + 1, SLICE_SIZE
            ):
                yield transform(batch[row_slice])

    return arrow_udf(apply, schema)


def text_udf(
    transform_factory: Callable[[], Transform], schema: str
) -> Callable[[Column], Column]:
    """Create a ``sliced_udf`` over text coerced to valid UTF-8, with nulls as empty strings."""
    udf = sliced_udf(transform_factory, schema, pc.binary_length)
    return lambda text: udf(coalesce(make_valid_utf8(text.cast("string")), lit("")))


def attach(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same name."""
    field_names = StructType.fromDDL(schema).names
    passthrough_cols = (
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*passthrough_cols, inline(array(struct_col)))


def nest_row(df: DataFrame, /, **keys: str) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside the join ``keys`` to avoid name collisions."""
    return df.selectExpr(
        "struct(*) AS row", *(f"{sql} AS {name}" for name, sql in keys.items())
    )


def unnest_row(df: DataFrame, /, **extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, replacing columns with the same name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: expr(sql).alias(name) for name, sql in extra_cols.items()}
    return df.select(*columns.values())


def compute_num_buckets(df: DataFrame, total: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total`` units of work, at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total // bucket_size)
    )


def group_by_bucket(df: DataFrame, bucket_col: str, num_buckets: int) -> GroupedData:
    """Group by an integer id below ``num_buckets``, distributing groups evenly across partitions.

    These groups are far more expensive to compute than their size suggests, so this bypasses hash
    partitioning and the coalescing of small partitions.
    """
    num_partitions = min(num_buckets, estimate_num_partitions(df))
    assigned_df = df.withColumn("task", expr(f"int({bucket_col} % {num_partitions})"))
    return assigned_df.repartitionById(num_partitions, "task").groupBy(
        "task", bucket_col
    )
