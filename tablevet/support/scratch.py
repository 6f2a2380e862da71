"""Materializes intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. It then survives executor loss, later
steps benefit from column pruning, and the planner knows its actual size when deciding whether to
broadcast it. Aggregates that are joined back on a potentially skewed key are also materialized,
because adaptive execution can split a skewed join only between two plain inputs.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tablevet.support.storage import Folder, OwnedPath

_WRITE_OPTIONS = {
    # A row can be megabytes in size, so check page and row group sizes from the first row.
    "parquet.page.size.row.check.min": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_lock = threading.Lock()
# Active scratch folders, keyed by their parent checkpoint directory.
_process_folders: dict[str, OwnedPath] = {}
_current_folders = ContextVar("scratch_folders", default=_process_folders)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablevet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the current scratch folder."""
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        folders = _current_folders.get()
        if checkpoint_dir not in folders:
            folders[checkpoint_dir] = Folder(spark, checkpoint_dir).claim(
                "tablevet-scratch"
            )
        return f"{folders[checkpoint_dir].path}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, name: str, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.options(**_WRITE_OPTIONS, **(write_options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete scratch tables written in this context on exit, invalidating results that read them.

    Long-running services should wrap each run in this. Other scratch tables last until the process
    exits.
    """
    folders: dict[str, OwnedPath] = {}
    token = _current_folders.set(folders)
    try:
        yield
    finally:
        _current_folders.reset(token)
        for folder in folders.values():
            folder.remove()


@atexit.register
def _clear_scratch_if_spark_is_alive() -> None:
    with contextlib.suppress(Py4JError, OSError):
        for folder in _process_folders.values():
            folder.remove()
