"""Tests for writing, reading and overwriting reports."""

import json
from pathlib import Path

import pytest

from tablevet import Options, Publication, cli, profile_tables, write_report
from tablevet.sinks.publication import TableOutput
from tablevet.sinks.readback import compare_reports, read_report_columns
from tablevet.sinks.views import VIEWS
from tablevet.sinks.writer import FULL_REPORT, MARKDOWN, REPORT
from tablevet.sources.tables import SPARK_ERRORS
from tests.helpers import (
    configured,
    diagnose,
    collect_by_key,
    collect_rows,
    make_table,
    write_files,
)
from tests.test_reviews import make_review, create_reviews_df, suspect

# Synthetic values that incorrect escaping or encoding would corrupt.
SPECIAL_CHAR_VALUES = [' "é" ', "two\r\nlines", "back\\slash | bar\t", "😀"]


@pytest.fixture(scope="module")
def diagnosis(spark):
    timestamps = ["0001-01-01", "2020-01-01 10:00:00.123456", "2020-01-01", None]
    return diagnose(
        spark,
        make_table(
            "notes", note_id=[1, 2, 3, 3], text=SPECIAL_CHAR_VALUES, seen_at=timestamps
        ),
        make_table("links", label=["a", "b", "c"], note_id=[1, 1, 9]),
    )


@pytest.fixture(scope="module")
def published(diagnosis, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report") / "new folder"
    return write_report(diagnosis, str(output_dir), (*FULL_REPORT, MARKDOWN))


def read_json_report(publication):
    [report_row] = collect_rows(publication.read("report"))
    return json.loads(Path(report_row["artifacts"]["json_report"]).read_bytes())


def test_report_includes_all_sections_and_preserves_null_fields(published):
    report = read_json_report(published)
    assert (
        list(report) == "metadata tables relationships issues summary artifacts".split()
    )
    assert report["metadata"]["spec_version"] == "0.1"
    assert report["metadata"]["run_id"] == published.manifest()["run_id"]
    assert [table["table_name"] for table in report["tables"]] == ["links", "notes"]
    assert report["tables"][1]["columns"][1]["mean_value"] is None
    assert report["tables"][1]["columns"][2]["max_date"] == "2020-01-01T10:00:00.123456"
    assert report["summary"]["issues_count"] == len(report["issues"])
    scores = {table["table_name"]: table["quality_score"] for table in report["tables"]}
    assert report["summary"]["quality_score_by_table"] == scores
    expected_model = {
        "enabled": False,
        "name": None,
        "status": "disabled",
        "tables_reviewed": 0,
    }
    assert report["metadata"]["model"] == expected_model
    assert all(Path(path).exists() for path in report["artifacts"].values())


def test_special_characters_round_trip(published):
    columns = collect_by_key(
        read_report_columns(published), "table_name", "column_name"
    )
    assert columns["notes", "text"]["sample_values"] == SPECIAL_CHAR_VALUES
    assert columns["links", "note_id"]["relationship_id"] == "REL-001"
    assert columns["links", "label"]["issue_ids"] == []


def test_writes_all_views(diagnosis, published):
    assert {name: published.read(name).count() for name in VIEWS} == {
        "files": 2,
        "data_dictionary": 5,
        "relationships": 1,
        "issues": diagnosis.issues.count(),
        "scores": 2,
    }


def test_large_report_is_written_as_single_document(spark, tmp_path):
    reviews_df = create_reviews_df(
        spark, [make_review(1, suspected_values=[suspect("Delft")] * 9000)]
    )
    staff = make_table("staff", city=["Delft", "Gouda"])
    diagnosis = diagnose(spark, staff, reviews=reviews_df, model_name="doubter")
    publication = write_report(diagnosis, str(tmp_path), (REPORT, MARKDOWN))
    report = read_json_report(publication)
    expected_ids = [f"ISS-{i:03d}" for i in range(1, 9001)]
    assert [issue["issue_id"] for issue in report["issues"]] == expected_ids
    expected_model = {
        "enabled": True,
        "name": "doubter",
        "status": "ok",
        "tables_reviewed": 1,
    }
    assert report["metadata"]["model"] == expected_model

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        issues_df = compare_reports(publication).where("report_part = 'issues'")
        actual = (
            issues_df.orderBy("item_no")
            .select("item_name", "json_figure", "page_figure")
            .collect()
        )
    assert actual == [(issue_id, 50, 50) for issue_id in expected_ids]


def test_markdown_report_renders_each_row_on_one_line(published):
    report = read_json_report(published)
    lines = Path(report["artifacts"]["markdown_report"]).read_text().split("\n")
    assert [line[3:].lower() for line in lines if line.startswith("## ")] == list(
        report
    )
    assert {
        f"- Run: {report['metadata']['run_id']}",
        f"- Time: {report['metadata']['generated_at']}",
        "- Spec version: 0.1",
        "- Model: none (disabled, 0 table(s) reviewed)",
        "### Columns of notes",
        "| info | 0 |",
    } <= set(lines)
    [row] = [line for line in lines if line.startswith("| text |")]
    assert row.endswith(' "é" , two lines, back\\\\slash \\| bar\t |')


def test_cli_publishes_markdown_and_reports_readiness_via_exit_code(
    spark, tmp_path, capsys
):
    write_files(
        tmp_path, {"in/a.csv": b"a_id,seen_at\n1,2021-01-01\n", "in/b.csv": b""}
    )
    argv = [str(tmp_path / "in"), str(tmp_path / "out"), "--as-of", "2020-06-01"]
    assert cli.main(argv) == 1
    assert "Skipped at load: b " in capsys.readouterr().out
    markdown_paths = Path(
        Publication(spark, tmp_path / "out").current_folder(), "markdown"
    ).glob("*.md")
    assert "seen_at lies in the future" in "".join(
        path.read_text() for path in markdown_paths
    )


@pytest.mark.parametrize("with_examples", [True, False])
def test_dataset_without_tables_produces_empty_sections(spark, tmp_path, with_examples):
    profile_tables(
        spark, {}, str(tmp_path), options=Options(with_examples=with_examples)
    )
    report = read_json_report(Publication(spark, tmp_path))
    assert report["tables"] == report["relationships"] == report["issues"] == []
    assert report["summary"]["global_quality_score"] == 0
    assert report["summary"]["ready_for_cleaning"] is False
    assert Publication(spark, tmp_path).read("errors").count() == 1


def test_rerun_overwrites_output_and_failed_run_preserves_it(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("kept")
    publication = Publication(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        publication.read("rows")
    publication.replace(
        {"rows": TableOutput(spark.range(5)), "extra": TableOutput(spark.range(1))}
    )

    failing_df = spark.range(3).selectExpr(
        "IF(id = 2, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(SPARK_ERRORS):
        publication.replace(
            {"rows": TableOutput(spark.range(9)), "extra": TableOutput(failing_df)}
        )
    assert publication.read("rows").count() == 5

    publication.replace({"rows": TableOutput(spark.range(2), "json")})
    assert Publication(spark, tmp_path).read("rows").count() == 2
    assert publication.manifest()["tables"].keys() == {"rows"}
    assert (tmp_path / "theirs.txt").read_text() == "kept"
