"""Lists folders and reads byte ranges of their files on the executors.

Spark's ``binaryFile`` source skips empty files and names that start with an underscore or a dot,
which an audit must include, and it can only load whole files. Folders may be paths accessible to
every executor, or URIs of any file system that Arrow supports (S3, GCS, HDFS).
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from os import PathLike

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tablevet.support.frames import (
    with_columns,
    create_local_df,
    estimate_num_partitions,
)
from tablevet.support.locations import join_path, folder_name, resolve_filesystem
from tablevet.support.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("folder", "file_name", "location"), pa.string()),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
        "list_failure": pa.string(),
    }
)
_TRANSIENT_ERRORS = (ConnectionError, TimeoutError, InterruptedError)
_LINE_BREAK = re.compile(rb"[\r\n]")
_PROBE_BYTES = 1 << 16
_BATCH_BYTES = 1 << 24


def create_folders_df(
    spark: SparkSession, folders: Sequence[str | PathLike]
) -> DataFrame:
    """Create a DataFrame of the distinct folders, with a single ``folder`` column."""
    names = sorted(set(map(folder_name, folders)))
    return create_local_df(spark, ({"folder": name} for name in names), "folder string")


def list_folder_entries(folder: str) -> list[dict]:
    """List a folder's files and subfolders non-recursively, each with its ``location``.

    A missing folder has no entries. A file path, an inaccessible folder or an invalid URI returns
    one entry with ``list_failure`` set. Transient errors are raised so that the call is retried.
    """
    try:
        filesystem, path = resolve_filesystem(folder)
        if filesystem.get_file_info(path).is_file:
            raise NotADirectoryError("It is a file.")
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    except _TRANSIENT_ERRORS:
        raise
    except (OSError, ValueError, NotImplementedError) as error:
        message = f"The folder cannot be listed. {error}"
        return [{"folder": folder, "is_folder": False, "list_failure": message}]
    return [
        {
            "folder": folder,
            "file_name": entry.base_name,
            "location": join_path(folder, entry.base_name),
            "size_bytes": entry.size,
            "is_folder": not entry.is_file,
        }
        for entry in file_infos
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    ]


def scan_entries(folders_df: DataFrame) -> DataFrame:
    """Lazily apply ``list_folder_entries`` to each ``folder``; every action lists them again."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            for entries in batched(list_folder_entries(folder), 10_000):
                yield pa.RecordBatch.from_pylist(list(entries), _ENTRY_ARROW_SCHEMA)

    distinct_df = (
        folders_df.select("folder")
        .repartition(estimate_num_partitions(folders_df), "folder")
        .distinct()
    )
    return distinct_df.mapInArrow(
        list_partition, from_arrow_schema(_ENTRY_ARROW_SCHEMA)
    )


def list_entries(folders_df: DataFrame) -> DataFrame:
    """Materialize a snapshot of the folders' entries, assigning each a ``file_id``."""
    entries_df = with_columns(
        scan_entries(folders_df), file_id="monotonically_increasing_id()"
    )
    return materialize(entries_df, "listing")


def filter_file_entries(entries_df: DataFrame) -> DataFrame:
    """Return file_id, folder, file_name and size_bytes for the entries that are files."""
    files_df = entries_df.where("NOT is_folder AND list_failure IS NULL")
    return files_df.select("file_id", "folder", "file_name", "size_bytes")


def list_files(folders_df: DataFrame) -> DataFrame:
    """List the files directly in each ``folder``, skipping folders that cannot be listed."""
    return filter_file_entries(list_entries(folders_df))


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    size = file.size()
    while 0 < offset < size:
        chunk = file.read_at(_PROBE_BYTES, offset - 1)
        if line_break := _LINE_BREAK.search(chunk):
            return offset + line_break.start()
        offset += len(chunk)
    return min(offset, size)


def read_lines(ranges: DataFrame) -> DataFrame:
    """Add ``raw_bytes``, the complete lines that start in ``[range_start, range_stop)``.

    ``block_start`` is the offset of the first line. A missing file or a permission error yields
    empty bytes and a ``read_failure``; any other error fails the task so that Spark retries it.
    """
    block_schema = pa.schema(
        {
            "block_start": pa.int64(),
            "raw_bytes": pa.binary(),
            "read_failure": pa.string(),
        }
    )

    def read_block(filesystem: fs.FileSystem, path: str, byte_range: dict) -> dict:
        try:
            with filesystem.open_input_file(
                f"{path}/{byte_range['file_name']}"
            ) as file:
                start = _find_next_line_start(file, byte_range["range_start"])
                content = file.read_at(
                    _find_next_line_start(file, byte_range["range_stop"]) - start, start
                )
                return {"block_start": start, "raw_bytes": content}
        except (FileNotFoundError, PermissionError) as error:
            start = byte_range["range_start"]
            return {"block_start": start, "raw_bytes": b"", "read_failure": str(error)}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_folders = {
                name: resolve_filesystem(name)
                for name in batch["folder"].unique().to_pylist()
            }
            blocks, buffered_bytes = [], 0
            for rows_read, byte_range in enumerate(batch.to_pylist(), start=1):
                blocks.append(
                    read_block(*resolved_folders[byte_range["folder"]], byte_range)
                )
                buffered_bytes += len(blocks[-1]["raw_bytes"])
                if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                    input_slice = batch[rows_read - len(blocks) : rows_read]
                    columns = (
                        input_slice.columns
                        + pa.RecordBatch.from_pylist(blocks, block_schema).columns
                    )
                    yield pa.record_batch(
                        columns, names=input_slice.schema.names + block_schema.names
                    )
                    blocks, buffered_bytes = [], 0

    block_fields = StructType.fromDDL(
        "block_start bigint, raw_bytes binary, read_failure string"
    )
    output_schema = StructType([*ranges.schema, *block_fields])
    return ranges.repartition(
        estimate_num_partitions(ranges), "file_id", "range_start"
    ).mapInArrow(read_partition, output_schema)
