"""Tests for reading and diagnosing landed and on-disk CSV files. All file contents are synthetic."""

import json
import random
from dataclasses import replace

import pytest

from tablevet import (
    Options,
    Publication,
    catalog_files,
    profile_folder,
    profile_folders,
    profile_requests,
)
from tablevet.plans.requests import REQUEST_SCHEMA
from tablevet.sources.files import read_audited_blocks, get_file_audits, scan_cells
from tablevet.sources.listing import create_folders_df, list_files
from tablevet.support.frames import create_local_df
from tests.helpers import (
    SETTINGS,
    assert_rows_approx_equal,
    make_files,
    collect_by_key,
    collect_rows,
    write_files,
)
from tests.test_diagnosis import RELATIONSHIP_COLUMNS

OPTIONS = Options(settings=SETTINGS)

# File contents -> expected (encoding, delimiter, column names, read status).
FORMAT_DETECTION_CASES = {
    b"a,b\n1,2\n": ("ASCII", ",", ["a", "b"], "ok"),
    b"a;b,c\r\n1;2\r\n\r\n3;4": ("ASCII", ";", ["a", "b,c"], "ok"),
    b"1\t2\r3\t4\r": ("ASCII", "\t", ["col_0", "col_1"], "ok"),
    b'\xef\xbb\xbf"n\xc3\xa9|"|b\n1|2': ("UTF-8", "|", ["né|", "b"], "ok"),
    b"a,,a,a\n1,2,3,4\n5": ("ASCII", ",", ["a", "Unnamed: 1", "a.1", "a.2"], "ok"),
    b"only,header": ("ASCII", ",", ["only", "header"], "ok"),
    b"one\ncaf\xe9": ("ISO-8859-1", ",", ["one"], "warning"),
    b"\x80\xe9\nx": ("Windows-1252", ",", ["€é"], "warning"),
    b"\x80\n\x81": ("ISO-8859-1", ",", ["\x80"], "warning"),
    b"": ("ASCII", ",", None, "error"),
    b"\xef\xbb\xbf\r\n\n": ("UTF-8", ",", None, "error"),
    b"a,b\n1,2,3": ("ASCII", ",", ["a", "b"], "error"),
    b'a,b\n1,"2""': ("ASCII", ",", ["a", "b"], "error"),
}
AUDIT_COLUMNS = [
    "file_name",
    "encoding",
    "delimiter",
    "has_header",
    "read_status",
    "row_count",
]
CELL_COLUMNS = ["file_name", "record_no", "column_position", "column_name", "cell_text"]


def generate_file_contents(num_files, seed):
    rng = random.Random(seed)
    cells = [b"", b"1", b"2.5", b"ab", b" ", b'"', b'a"b']
    cells += [b'""', b'"x,;\n\r|y"', b'"a""\n"z', b"\\"]
    non_ascii_pools = [
        [],
        [b"\xc3\xa9"],
        [b"\xe9"],
        [b"\x80", b"\xe2\x82"],
        [b"\x81\x00"],
    ]
    contents = {}
    for i in range(num_files):
        value_pool, num_columns = cells + rng.choice(non_ascii_pools), rng.randint(1, 4)
        delimiter = rng.choice([b",", b";", b"\t", b"|"])
        records = (
            delimiter.join(
                rng.choices(value_pool, k=num_columns - (rng.random() < 0.1))
            )
            + rng.choice([b"\n", b"\n", b"\r\n", b"\r", b"\n\n"])
            for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 25]))
        )
        data = rng.choice([b"", b"", b"\n", b"\xef\xbb\xbf"]) + b"".join(records)
        contents[f"random/{i}.csv"] = data[: len(data) - rng.randint(0, 1)]
    return contents


def assert_matches_csv_module(files_df, files, settings):
    file_names_df = files_df.select("file_id", "file_name")
    audits_df = (
        read_audited_blocks(files_df, settings)
        .where("block_start = 0")
        .select(*AUDIT_COLUMNS)
    )
    expected_audits = [
        vars(file)
        | {
            "read_status": file.status,
            "row_count": len(file.table.rows) if file.readable else None,
        }
        for file in files
    ]
    assert_rows_approx_equal(collect_rows(audits_df), expected_audits, AUDIT_COLUMNS)
    expected_cells = [
        dict(
            zip(
                CELL_COLUMNS,
                (file.file_name, record_no, column.position, column.name, cell),
                strict=True,
            )
        )
        for file in files
        for column in (file.table.columns if file.readable else ())
        for record_no, cell in enumerate(column.cells, 1)
    ]
    cells_df = scan_cells(files_df, settings=settings).join(file_names_df, "file_id")
    assert_rows_approx_equal(collect_rows(cells_df), expected_cells, CELL_COLUMNS)


@pytest.mark.parametrize("block_bytes", [3, 17, SETTINGS.block_bytes])
def test_file_parsing_matches_csv_module_for_any_block_size(
    spark, tmp_path, block_bytes
):
    contents = generate_file_contents(300, seed=block_bytes)
    write_files(tmp_path, contents)
    files_df = list_files(create_folders_df(spark, [tmp_path / "random"]))
    settings = replace(SETTINGS, block_bytes=block_bytes)
    assert_matches_csv_module(files_df, make_files(contents), settings)


def test_catalog_includes_hidden_and_empty_files_but_not_subfolders(spark, tmp_path):
    file_names = ["a.v2.csv", "_b c.csv", ".d.csv", "e.CSV", "f.txt", "below/g.csv"]
    write_files(tmp_path, {f"in/{name}": b"x" * i for i, name in enumerate(file_names)})
    rows = collect_rows(catalog_files(spark, [tmp_path / "in"], str(tmp_path / "out")))
    assert {row["table_name"]: row["size_bytes"] for row in rows} == {
        "a.v2": 0,
        "_b c": 1,
        ".d": 2,
    }
    assert all(row["run_id"] and row["generated_at"] for row in rows)


def test_profile_folder_writes_report_without_modifying_source_files(spark, tmp_path):
    contents = {"in/_a.csv": b"a_id;city\n1;Orl\xe9ans\n2;Metz", "in/empty.csv": b""}
    write_files(tmp_path, contents)
    profile_folder(
        spark, tmp_path / "in", str(tmp_path / "out"), business_context="Depots"
    )
    [report] = collect_rows(Publication(spark, tmp_path / "out").read("report"))
    assert report["metadata"]["source_dir"] == str(tmp_path / "in")
    assert report["metadata"]["business_context"] == "Depots"
    assert [file["read_status"] for file in report["metadata"]["files"]] == [
        "warning",
        "error",
    ]
    assert report["tables"][0]["columns"][1]["sample_values"] == ["Orléans", "Metz"]
    assert [issue["severity"] for issue in report["issues"]] == ["critical", "medium"]
    assert {path: (tmp_path / path).read_bytes() for path in contents} == contents


def test_profile_folders_handles_paths_uris_and_missing_folders(spark, tmp_path):
    write_files(
        tmp_path, {"one/a b.csv": b"a_id\n1\n1\n", "two/c%20.csv": b"a_id\n1\n2\n"}
    )
    folders = [
        str(tmp_path / "one"),
        (tmp_path / "two").as_uri(),
        str(tmp_path / "absent"),
    ]
    diagnosis = profile_folders(spark, folders, options=OPTIONS)
    actual = {
        row.dataset: (row.table_name, row.row_count)
        for row in diagnosis.files.collect()
    }
    assert actual == {folders[0]: ("a b", 2), folders[1]: ("c%20", 2)}
    assert collect_by_key(diagnosis.errors, "dataset").keys() == {folders[2]}


@pytest.mark.parametrize("block_bytes", [2, SETTINGS.block_bytes])
def test_file_deleted_after_listing_is_marked_unreadable(spark, tmp_path, block_bytes):
    write_files(
        tmp_path, {"stays.csv": b"a,b\n1,2\n3,4\n", "goes.csv": b"a,b\n1,2\n3,4\n"}
    )
    files_df = list_files(create_folders_df(spark, [tmp_path]))
    (tmp_path / "goes.csv").unlink()
    audits_df = get_file_audits(
        read_audited_blocks(files_df, replace(SETTINGS, block_bytes=block_bytes))
    )
    statuses = {
        row["table_name"]: row["read_status"] for row in collect_rows(audits_df)
    }
    assert statuses == {"stays": "ok", "goes": "error"}


@pytest.mark.parametrize("by_request", [False, True])
def test_listing_failure_is_logged_without_affecting_other_folders(
    spark, tmp_path, by_request
):
    write_files(tmp_path, {"good/a.csv": b"a_id\n1\n1\n", "plain.csv": b"a\n1\n"})
    folders = [
        str(tmp_path / "good"),
        str(tmp_path / "plain.csv"),
        "nosuchstore://bucket/folder",
    ]
    if by_request:
        requests_df = create_local_df(
            spark, ({"folder": folder} for folder in folders), REQUEST_SCHEMA
        )
        diagnosis = profile_requests(
            requests_df.withColumn("request_id", requests_df.folder)
        )
    else:
        diagnosis = profile_folders(spark, folders)
    errors = collect_rows(diagnosis.errors)
    assert sorted(error["dataset"] for error in errors) == sorted(folders[1:])
    assert all("cannot be listed" in error["message"] for error in errors)
    summaries = collect_by_key(diagnosis.summary, "dataset")
    assert [summaries[folder]["issues_count"] for folder in folders] == [3, 0, 0]
