"""Jobs for landing zone files with unknown encodings, dialects and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablevet.functions import encodings
from tablevet.functions.names import with_name_hints
from tablevet.operators.drift import detect_schema_drift
from tablevet.operators.numbering import with_row_number
from tablevet.plans.diagnosis import Diagnosis, build_file_facts
from tablevet.plans.jobs import (
    Options,
    catalog_files,
    profile_folders,
    profile_requests,
)
from tablevet.plans.profile import Profile, one_pass_profile
from tablevet.queries import inputs
from tablevet.queries.inputs import SETTINGS
from tablevet.queries.issues import ISSUE_RESULT_COLUMNS
from tablevet.queries.reports import ISSUE_COLUMNS
from tablevet.rules.base import apply_rule
from tablevet.rules.structure import FILE_ENCODING, UNREADABLE_FILE
from tablevet.sinks.documents import FILE_STEM
from tablevet.sinks.publication import TableOutput, Publication
from tablevet.sinks.readback import compare_reports
from tablevet.sinks.writer import JSON_REPORT, MARKDOWN, REPORT, write_report
from tablevet.sources import audit
from tablevet.sources.files import (
    IS_CSV,
    CsvFiles,
    read_audited_blocks,
    get_file_audits,
    scan_cells,
)
from tablevet.sources.malformed import find_malformed_records
from tablevet.support.frames import with_columns, select_columns, spread, aggregate_by
from tablevet.support.scratch import materialize


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_table(spark, data_dir, "landed_files")


def _audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_file_audits(
        read_audited_blocks(_read_landed_files(spark, data_dir), SETTINGS)
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a catalog of each folder's CSV files, with their table names and sizes."""
    catalog = catalog_files(
        spark,
        _read_landed_files(spark, data_dir),
        inputs.output_dir(spark, "file_catalog"),
    )
    return catalog.drop("run_id", "generated_at")


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's character encoding, guessing the code page if no common encoding matches."""
    is_fallback = encodings.is_fallback(col("byte_traits"))
    files = with_columns(
        audit.with_encoding(_read_landed_files(spark, data_dir)),
        is_fallback=is_fallback,
        is_utf8_compatible=col("encoding").isin(*encodings.UTF8_COMPATIBLE),
        guessed_encoding=when(
            is_fallback, encodings.detect_code_page(col("raw_bytes"))
        ),
    )
    return select_columns(
        files, "file_id encoding is_fallback is_utf8_compatible guessed_encoding"
    )


def delimiter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's field delimiter."""
    files = audit.with_delimiter(
        audit.with_encoding(spread(_read_landed_files(spark, data_dir)))
    )
    return select_columns(files, "file_id delimiter is_default")


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each file has a header row."""
    files = audit.with_dialect(
        audit.with_encoding(spread(_read_landed_files(spark, data_dir)))
    )
    return select_columns(files, "file_id has_header")


def read_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's read status (ok, warning or error) and log unreadable files."""
    columns = "file_id read_status row_count column_count read_message"
    statuses = materialize(
        select_columns(_audits(spark, data_dir), f"{columns} path"), "read-status"
    )
    errors = select_columns(
        statuses.where(UNREADABLE_FILE.fires),
        "file_id path stage message",
        stage="'load'",
        message="read_message",
    )
    publication = Publication(spark, inputs.output_dir(spark, "read_status_audit"))
    publication.replace({"errors": TableOutput(errors, "json")})
    return select_columns(statuses, columns)


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data cell in the readable files as an untrimmed string."""
    return scan_cells(_read_landed_files(spark, data_dir), settings=SETTINGS)


def issue_unreadable_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a critical issue for each unreadable file."""
    issues = apply_rule(_audits(spark, data_dir), UNREADABLE_FILE)
    return issues.selectExpr(
        "file_id", "table_name", *ISSUE_RESULT_COLUMNS.split(), "issue.description"
    )


def issue_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readable non-UTF-8 files, with examples of values that UTF-8 decoding would corrupt."""
    profile = Profile(CsvFiles(_read_landed_files(spark, data_dir), SETTINGS), SETTINGS)
    issues = apply_rule(
        build_file_facts(profile, profile.tables.sources), FILE_ENCODING
    )
    columns = f"table_name {ISSUE_RESULT_COLUMNS} issue.examples"
    return issues.selectExpr("table_id AS file_id", *columns.split())


def column_name_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the column names in the readable files and flag those that suggest a key."""
    readable_files = _audits(spark, data_dir).where("read_status != 'error'")
    names = readable_files.selectExpr(
        "explode(array_distinct(column_names)) AS column_name"
    )
    return select_columns(
        with_name_hints(
            aggregate_by(names, ["column_name"], file_count="count(*)"), SETTINGS
        ),
        "column_name file_count name_words last_word is_id_like is_reference_like",
    )


def file_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, types and role of each column in the readable files."""
    return select_columns(
        one_pass_profile(
            CsvFiles(_read_landed_files(spark, data_dir), SETTINGS), SETTINGS
        ),
        """file_id column_position column_name row_count null_count distinct_count detected_type
        expected_type semantic_role""",
        file_id="table_id",
        semantic_role="profiled_role",
    )


def folder_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key relationships within each folder, with orphan counts."""
    diagnosis = profile_folders(
        spark, _read_landed_files(spark, data_dir), options=Options(settings=SETTINGS)
    )
    return select_columns(
        diagnosis.links,
        """folder from_table from_column to_table to_column cardinality match_pct orphan_count
        detection_method confidence""",
        folder="dataset",
    )


def profile_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each folder from its raw file bytes, write the reports and return the ranked issues."""
    diagnosis = profile_folders(
        spark,
        _read_landed_files(spark, data_dir),
        inputs.output_dir(spark, "profile_csv_folders"),
        options=Options(settings=SETTINGS),
    )
    return select_columns(diagnosis.issues, f"folder {ISSUE_COLUMNS}", folder="dataset")


def folder_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one data quality summary row per folder, for deciding whether to accept or reject it."""
    options = Options(settings=SETTINGS, with_examples=False)
    return select_columns(
        profile_folders(
            spark, _read_landed_files(spark, data_dir), options=options
        ).summary,
        """folder files_count unreadable_count tables_count total_rows relationships_count
        issues_count critical_count high_count global_quality_score ready_for_cleaning""",
        folder="dataset",
    )


def _publish_folders(
    spark: SparkSession, data_dir: str, job_name: str, *report_parts: str
) -> tuple[Diagnosis, Publication]:
    diagnosis = profile_folders(
        spark, _read_landed_files(spark, data_dir), options=Options(settings=SETTINGS)
    )
    return diagnosis, write_report(
        diagnosis, inputs.output_dir(spark, job_name), report_parts
    )


def report_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown report for each folder and return the report lines with line numbers."""
    diagnosis, publication = _publish_folders(
        spark, data_dir, "report_markdown", MARKDOWN
    )
    lines = materialize(publication.lines(MARKDOWN), "page-lines")
    numbered_lines = with_row_number(
        lines, "stem", ["place"], "line_no", SETTINGS.rows_per_task
    )
    folders = diagnosis.summary.selectExpr("dataset AS folder", f"{FILE_STEM} AS stem")
    return numbered_lines.join(folders, "stem").select("folder", "line_no", "line")


def publish_folder_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write JSON and Markdown reports per folder, then read both back and compare their metrics."""
    _, publication = _publish_folders(
        spark, data_dir, "publish_folder_reports", REPORT, MARKDOWN
    )
    return select_columns(
        compare_reports(publication),
        "folder report_part item_no item_name json_figure page_figure file_path",
        folder="source_dir",
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed records, with line numbers so they can be fixed upstream."""
    outputs = {
        "quarantine": TableOutput(
            find_malformed_records(_read_landed_files(spark, data_dir))
        )
    }
    publication = Publication(spark, inputs.output_dir(spark, "malformed_records"))
    return publication.replace(outputs).read("quarantine").drop("folder", "file_name")


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing columns, extra columns and type changes relative to most files of the same name."""
    tables = CsvFiles(_read_landed_files(spark, data_dir).where(IS_CSV), SETTINGS)
    files_with_header = tables.sources.where("has_header").select("table_id")
    return select_columns(
        detect_schema_drift(
            one_pass_profile(tables, SETTINGS).join(files_with_header, "table_id")
        ),
        """file_id folder table_name column_key deviation found_type usual_type key_files
        group_files""",
        file_id="table_id",
        folder="scope",
    )


def profile_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each profiling request, write its JSON report and return its summary."""
    diagnosis = profile_requests(
        inputs.read_table(spark, data_dir, "profile_requests"),
        _read_landed_files(spark, data_dir),
        inputs.output_dir(spark, "profile_requested_files"),
        options=Options(settings=SETTINGS, report_parts=JSON_REPORT),
    )
    return select_columns(
        diagnosis.summary,
        """request_id files_count unreadable_count tables_count total_rows relationships_count
        issues_count global_quality_score ready_for_cleaning""",
        request_id="dataset",
    )
