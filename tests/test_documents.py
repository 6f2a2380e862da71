"""Tests for joining batches of lines into file contents."""

import pyarrow as pa
import pytest

from tablevet.sinks.documents import join_lines


@pytest.mark.parametrize("size", [1, 2, 7])
def test_join_lines_yields_one_chunk_per_batch_with_separators_across_batches(size):
    batches = pa.table(
        {
            "section": [0, 0, 0, 0, 1, 1, 2],
            "item": [0, 1, 2, 3, 0, 1, 0],
            "line": ["[", "1", "é", "", "][", "4", "]"],
        }
    ).to_batches(size)
    chunks = list(join_lines(batches, ","))
    assert len(chunks) == len(batches)
    assert b"".join(chunks).decode() == "[\n1,\né,\n\n][\n4\n]"
