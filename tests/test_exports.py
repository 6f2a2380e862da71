"""Tests for reading very large exports. All file contents are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tablevet import profile_exports
from tablevet.functions.delimited import split_columns
from tests.helpers import SETTINGS, collect_by_key, write_files

# Case name -> (part file contents, expected header and rows or expected error message).
EXPORT_CASES = {
    "line_ends": ([b'a,b\r\n"p\r\nq",1\r\n'], [["a", "b"], ["p\r\nq", "1"]]),
    "after_quote": ([b'a,b\n"ab"cd,e"f\n'], [["a", "b"], ["abcd", 'e"f']]),
    "reordered": (
        [b"id,name\n1,ann\n", b"", b"name,id\nbob,2\n"],
        [["id", "name"], ["1", "ann"], ["2", "bob"]],
    ),
    "broken_header": (
        [b'\xef\xbb\xbf\n\n\n"a\nb",c\n1,2'],
        [["a\nb", "c"], ["1", "2"]],
    ),
    "blanks": ([b'a\n   \n""\nx\n'], [["a"], ["   "], [""], ["x"]]),
    "unclosed": ([b'a,b\n1,"x\n2,y\n3,z\n'], "ends inside a quoted field"),
    "other_columns": ([b"id,name\n1,ann\n", b"id,city\n2,Metz\n"], "different columns"),
    "short_record": ([b'a,b\n1,"two\nlines"\n1'], "0.csv does not fit"),
    "long_record": ([b'a,b\n1,"two\nlines"\n1,2,3'], "0.csv does not fit"),
    "no_header": ([b"", b"\n\r\n"], "no header"),
}


def test_unreadable_export_is_logged_and_skipped(spark, tmp_path):
    exports = {
        "good.csv": b"a_id\n1\n2\n",
        "ragged/1.csv": b"a,b\n1,2,3\n",
        "no.csv": b"",
    }
    write_files(tmp_path, exports)
    diagnosis = profile_exports(spark, str(tmp_path))
    assert collect_by_key(diagnosis.errors, "table_name").keys() == {"ragged", "no"}
    assert (
        collect_by_key(diagnosis.profile.keys, "table_name")["good"]["row_count"] == 2
    )


def test_split_columns_matches_csv_module_on_complete_blocks():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices('a"",\n\r \\é\ufeff\0', k=rng.randint(0, 14)))
        *records, last_record = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        if last_record == ["end"]:
            num_columns = len(records[0]) if records else 1
            table = split_columns(text.encode(), ",", num_columns)
            actual = (
                None
                if table is None
                else [list(row.values()) for row in table.to_pylist()]
            )
            assert actual == (
                records if all(len(row) == num_columns for row in records) else None
            )
