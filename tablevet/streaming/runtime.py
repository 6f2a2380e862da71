"""Shared monitor runtime: stream source, query lifecycle and exact streaming deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit, sha2, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablevet.support.frames import quoted_col, with_columns, aggregate_by

# Exact deduplication needs unbounded state, so keep it on disk rather than on the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Read a growing Parquet folder, or a single Parquet file, as a stream.

    A backlog is processed in micro-batches of about ``batch_bytes`` to limit work lost on restart.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a path to a single file, but accepts it as a single-alternative glob.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def aggregate_stream(
    stream: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute running aggregates per group; ``is_new`` flags a group's first update.

    In a stream, ``current_timestamp`` is the micro-batch timestamp, which is stable on replay.
    """
    timestamped_df = with_columns(stream, batch_time="current_timestamp()")
    return aggregate_by(
        timestamped_df, keys, is_new="min(batch_time) = max(batch_time)", **aggregates
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the micro-batch where it first appears.

    Unlike a streaming ``dropDuplicates``, an aggregation uses a map-side combine, which avoids
    shuffling every row of a skewed key to a single task.
    """
    return aggregate_stream(stream, keys).where("is_new")


def row_fingerprint(df: DataFrame, order_by: str) -> Column:
    """Hash all columns except ``order_by`` with SHA-256 to avoid storing full rows in state."""
    cells = (
        coalesce(quoted_col(name).cast("string"), lit(""))
        for name in df.columns
        if name != order_by
    )
    return unhex(sha2(to_json(array(*cells)), 256))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless the session configures otherwise."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class Monitor(ABC):
    """A streaming job that stores its tables and checkpoints under one ``output_dir``.

    Restarting it with the same folder resumes from its checkpoints.
    """

    def __init__(self, stream: DataFrame, output_dir: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.output_dir = str(output_dir).rstrip("/")

    @abstractmethod
    def _writers(self) -> dict[str, DataStreamWriter]:
        """Return the monitor's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries with an optional trigger such as ``processingTime="1 minute"``."""
        with _use_rocksdb_state_store(self.spark):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.output_dir}/_checkpoints/{name}"
                )
                for name, writer in self._writers().items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
