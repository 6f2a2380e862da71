"""Tests that monitors match batch results regardless of ordering, batching, restarts or replays."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tablevet.streaming.duplicate_keys import DuplicateKeyMonitor
from tablevet.streaming.runtime import read_parquet_stream
from tests.brute import cells


def remove_last_batch_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between sink write and commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            path.name for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_running_monitor_distinguishes_redeliveries_from_conflicts_across_batches(
    spark, tmp_path
):
    batches = [
        [("A", "x"), ("B", None), ("NA", "x"), ("C", "x")],
        [("A", "x"), ("B", ""), ("NA", "y"), ("a", "x")],
        [("A", "x "), ("C ", "x")],
    ]
    (tmp_path / "in").mkdir()
    schema = "row_seq bigint, code string, note string"
    stream_df = read_parquet_stream(spark, tmp_path / "in", schema, batch_bytes=1)
    monitor = DuplicateKeyMonitor(stream_df, tmp_path / "out", "code")
    [query] = monitor.start(processingTime="0 seconds")
    try:
        for batch_index, batch in enumerate(batches):
            rows = [
                {"row_seq": 10 * batch_index + row_index, "code": code, "note": note}
                for row_index, (code, note) in enumerate(batch)
            ]
            pq.write_table(pa.Table.from_pylist(rows), tmp_path / "draft")
            (tmp_path / "draft").rename(tmp_path / "in" / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(map(tuple, monitor.catch_up().collect())) == [
        ("A", 3, 2, 0, 20),
        ("B", 2, 1, 1, 11),
    ]
