"""Build the nested JSON report consumed by the cleaning stage.

Each dataset's report is one JSON document. Every file, table, relationship, issue and score is on
its own line, so the document can be written and read back as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructType

from tablevet.functions.formats import quoted, format_sql_list, format_statistic
from tablevet.operators.scoring import DATASET_TABLE_KEYS
from tablevet.plans.diagnosis import Diagnosis
from tablevet.settings import KINDS, SPEC_VERSION
from tablevet.sinks.documents import build_document_lines
from tablevet.sinks.publication import JSON_OPTIONS, Run
from tablevet.support.frames import (
    with_columns,
    collect_sorted_sql,
    aggregate_by,
    union_all,
)

_FILES, _TABLES, _RELATIONSHIPS, _ISSUES, _SCORES, _ARTIFACTS = range(6)

_FILE_FIELDS = """file_name, table_name, path, size_bytes, encoding, delimiter, has_header, read_status,
    read_message"""
_TABLE_FIELDS = """table_name, file_name, row_count, column_count, primary_key_candidates,
    duplicate_row_count, issues_count, quality_score, skipped_checks, columns"""
_RELATIONSHIP_FIELDS = """relationship_id, from_table, from_column, to_table, to_column, cardinality,
    match_pct, orphan_count, orphan_samples, null_count, detection_method, confidence"""
_ISSUE_FIELDS = """issue_id, table_name, column_name, issue_type, severity, description, affected_rows,
    affected_pct, examples, rule, is_expected, suggested_action, suggested_action_details,
    related_issues, detected_by, confidence"""
_SUMMARY_FIELDS = """tables_count, total_rows, relationships_count, issues_count, issues_by_severity,
    issues_by_type, global_quality_score, quality_score_method, ready_for_cleaning, narrative"""

_KIND_COUNTS = ", ".join(f"'{kind}', {kind}_count" for kind in KINDS)
_COLUMN_FIELDS = f"""column_name, column_position, detected_type, expected_type,
    map_filter(map({_KIND_COUNTS}), (kind, cells) -> cells > 0) AS type_distribution,
    semantic_role, previous_role, role_source, role_reason,
    null_count, null_pct, distinct_count, unique_pct, is_unique, sample_values,
    zip_with(top_values, top_counts, (value, count) -> struct(value, count)) AS top_values,
    nonconforming_count, nonconforming_samples,
    min_value, max_value, mean_value, std_value, zero_count, negative_count,
    {format_statistic("q1")} AS q1, {format_statistic("median")} AS median, {format_statistic("q3")} AS q3,
    IF(is_numeric, array({format_statistic("low_fence")}, {format_statistic("high_fence")}), NULL) AS outlier_bounds,
    outlier_method, outlier_count, outlier_samples,
    min_date, max_date, detected_formats, invalid_date_count, invalid_date_samples,
    future_date_count, min_length, max_length, whitespace_count, whitespace_samples,
    case_variants_count, case_variants_samples, invalid_char_count, invalid_char_samples"""


def json_report(
    diagnosis: Diagnosis, run: Run, artifacts: Mapping[str, str]
) -> tuple[DataFrame, StructType]:
    """Return the lines of each dataset's JSON report and the schema of the full document.

    The sections are metadata, tables, relationships, issues, summary and artifacts. A section with
    no entries is an empty list. ``artifacts`` maps each name to a SQL expression for its path.
    """
    summary, *_ = diagnosis.compute(
        "summary", "listed_tables", "columns", "relationships", "issues"
    )
    distinct = diagnosis.distinct
    metadata_fields = f"""dataset, {quoted(run.run_id)} AS run_id,
        {quoted(run.generated_at)} AS generated_at, source_dir,
        {quoted(SPEC_VERSION)} AS spec_version, business_context,
        named_struct('enabled', model_enabled, 'name', model_name, 'status', model_status,
            'tables_reviewed', tables_reviewed) AS model"""
    artifact_fields = ", ".join(f"{path} AS {name}" for name, path in artifacts.items())
    array_sections = {
        _FILES: (distinct.files, _FILE_FIELDS),
        _TABLES: (_build_nested_tables(distinct), _TABLE_FIELDS),
        _RELATIONSHIPS: (distinct.relationships, _RELATIONSHIP_FIELDS),
        _ISSUES: (distinct.issues, _ISSUE_FIELDS),
    }
    entry_dfs = [
        build_document_lines(df, section, [_to_json_sql(f"struct({fields})")], sort_key)
        for (section, (df, fields)), sort_key in zip(
            array_sections.items(),
            ("file_no", "file_no", "link_no", "issue_no"),
            strict=True,
        )
    ]
    # Files whose names differ only by extension share a table name, so report their lowest score.
    scores = aggregate_by(
        distinct.listed_tables,
        ["dataset", "table_name"],
        file_no="min(file_no)",
        score=_to_json_sql("map(table_name, min(quality_score))"),
    )
    entry_dfs.append(
        build_document_lines(
            scores, _SCORES, ["substring(score, 2, length(score) - 2)"], "file_no"
        )
    )

    def to_unclosed_json(fields: str) -> str:
        return rf"regexp_replace({_to_json_sql(f'struct({fields})')}, r'\}}\z', ',')"

    section_headers = [
        f"""concat('{{"metadata":', {to_unclosed_json(metadata_fields)}, '"files":[')""",
        *map(quoted, (']},"tables":[', '],"relationships":[', '],"issues":[')),
        f"""concat('],"summary":', {to_unclosed_json(_SUMMARY_FIELDS)}, '"quality_score_by_table":{{')""",
        f"""concat('}}}},"artifacts":', {_to_json_sql(f"struct({artifact_fields})")}, '}}')""",
    ]
    headers_df = with_columns(
        build_document_lines(summary, 0, section_headers), section="at"
    )

    def get_struct_type(df: DataFrame, fields: str) -> StructType:
        return df.selectExpr(f"struct({fields})").schema[0].dataType

    array_types = {
        section: ArrayType(get_struct_type(*source))
        for section, source in array_sections.items()
    }
    scores_type = MapType(StringType(), DoubleType())
    schema = (
        StructType()
        .add(
            "metadata",
            get_struct_type(summary, metadata_fields).add("files", array_types[_FILES]),
        )
        .add("tables", array_types[_TABLES])
        .add("relationships", array_types[_RELATIONSHIPS])
        .add("issues", array_types[_ISSUES])
        .add(
            "summary",
            get_struct_type(summary, _SUMMARY_FIELDS).add(
                "quality_score_by_table", scores_type
            ),
        )
        .add("artifacts", get_struct_type(summary, artifact_fields))
    )
    return (
        union_all([headers_df, diagnosis.for_each_dataset(union_all(entry_dfs))]),
        schema,
    )


def _to_json_sql(expr: str) -> str:
    options = format_sql_list(
        text for option in JSON_OPTIONS.items() for text in option
    )
    return f"to_json({expr}, map({options}))"


def _build_nested_tables(diagnosis: Diagnosis) -> DataFrame:
    outlier_method = f"IF(is_numeric, 'IQR {diagnosis.settings.fence_factor}', NULL)"
    columns = aggregate_by(
        with_columns(diagnosis.columns, outlier_method=outlier_method),
        DATASET_TABLE_KEYS,
        columns=collect_sorted_sql(f"struct({_COLUMN_FIELDS})", "column_position"),
    )
    return diagnosis.listed_tables.join(columns, DATASET_TABLE_KEYS)
