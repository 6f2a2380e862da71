"""Write one text file per dataset on the executors from a DataFrame of lines.

Files are streamed from sorted partitions, so a whole file is never held in a row or in memory.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.formats import quoted
from tablevet.support.frames import estimate_num_partitions
from tablevet.support.locations import resolve_filesystem
from tablevet.support.storage import Folder

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_ORDER = ("section", "item", "detail", "at")

# A sanitized suffix of the dataset name, plus a hash to avoid collisions on any file system.
FILE_STEM = """concat_ws('-',
    nullif(btrim(regexp_replace(right(string(dataset), 40), '[^A-Za-z0-9]+', '-'), '-'), ''),
    left(sha2(string(dataset), 256), 24))"""


def build_document_lines(
    df: DataFrame,
    section: int,
    line_exprs: Iterable[str],
    item: str = "0",
    detail: str = "0",
) -> DataFrame:
    """Explode the SQL ``line_exprs`` into lines with their dataset and ``LINE_ORDER`` sort keys."""
    return df.selectExpr(
        "dataset",
        f"{section} AS section",
        f"bigint({item}) AS item",
        f"{detail} AS detail",
        f"posexplode(array({', '.join(line_exprs)})) AS (at, line)",
    )


def document_path_sql(spark: SparkSession, output_dir: str, suffix: str) -> str:
    """Build the SQL for the file path that ``write_documents`` uses for a row's dataset."""
    prefix = f"{Folder(spark, output_dir).address()}/"
    return f"concat({quoted(prefix)}, {FILE_STEM}, {quoted(suffix)})"


def write_documents(
    lines: DataFrame, output_dir: str, suffix: str, separator: str = ""
) -> None:
    """Write each dataset's lines to a file, with ``separator`` between the items of a section.

    Each file is written to a temporary path and renamed when complete, so task retries are safe.
    """
    target = Folder(lines.sparkSession, output_dir)
    target.create()
    target_uri = target.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(target_uri)
        for stem, file_batches in groupby(
            _split_batches_by_stem(batches), itemgetter(0)
        ):
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                file.writelines(join_lines(map(itemgetter(1), file_batches), separator))
                file.write(b"\n")
            filesystem.move(temp_path, f"{path}/{stem}{suffix}")
        yield from ()

    keyed_lines = lines.selectExpr(
        f"{FILE_STEM} AS stem", *LINE_ORDER, "make_valid_utf8(line) AS line"
    )
    sorted_lines = keyed_lines.repartition(
        estimate_num_partitions(lines), "stem"
    ).sortWithinPartitions("stem", *LINE_ORDER)
    write_plan = sorted_lines.drop("detail", "at").mapInArrow(
        write_partition, "stem string"
    )
    write_plan.write.format("noop").mode("append").save()


def _split_batches_by_stem(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["stem"]).run_ends.to_pylist()]
        ):
            yield batch["stem"][start].as_py(), batch[start:end]


def join_lines(
    batches: Iterable[pa.RecordBatch], separator: str
) -> Iterator[pa.Buffer]:
    """Concatenate a file's lines into one buffer per batch, omitting the final newline."""
    delimiters = pa.array(["\n", f"{separator}\n", ""], pa.large_string())
    prev_item_section = None
    for batch in batches:
        sections = batch["section"].to_numpy()
        item_sections = np.where(
            batch["item"].fill_null(0).to_numpy() != 0, sections, -1
        )
        first_delimiter_idx = (
            2 if prev_item_section is None else int(prev_item_section == sections[0])
        )
        prefixes = delimiters.take(
            np.append(first_delimiter_idx, item_sections[:-1] == sections[1:])
        )
        lines = pc.binary_join_element_wise(
            prefixes, batch["line"].cast(delimiters.type), delimiters[2]
        )
        line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
        yield pc.binary_join(line_list, delimiters[2])[0].as_buffer()
        prev_item_section = item_sections[-1]


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files as one row per ``line``, with the file ``stem`` and a ``place`` sort key."""
    return spark.read.text(input_dir).selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS stem",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value AS line",
    )
