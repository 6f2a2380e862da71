"""Render the report as one Markdown document per dataset.

Documents are never collected in one place: each line is a DataFrame row with its own sort keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablevet.functions.formats import quoted, format_message
from tablevet.operators.scoring import DATASET_TABLE_KEYS
from tablevet.plans.diagnosis import Diagnosis
from tablevet.settings import SEVERITIES, SPEC_VERSION
from tablevet.sinks.documents import build_document_lines
from tablevet.sinks.publication import Run
from tablevet.support.frames import union_all

_FILES, _TABLES, _COLUMNS, _RELATIONSHIPS, _ISSUES, _SCORES, _ARTIFACTS = range(7)

# For each Markdown table, map column headers to the SQL expressions that populate them.
_FILE_CELLS = {
    "File": "coalesce(file_name, table_name)",
    "Bytes": "size_bytes",
    "Encoding": "encoding",
    "Delimiter": "replace(delimiter, char(9), 'tab')",
    "Header": "has_header",
    "Status": "read_status",
}
_TABLE_CELLS = {
    "Table": "table_name",
    "Rows": "row_count",
    "Columns": "column_count",
    "Duplicate rows": "duplicate_row_count",
    "Key candidates": """array_join(
        transform(primary_key_candidates, key -> array_join(key, ' + ')), '; ')""",
    "Not searched for typos": "array_join(skipped_checks.typos, ', ')",
    "Not tried in key pairs": "array_join(skipped_checks.key_pairs, ', ')",
}
_COLUMN_CELLS = {
    "Column": "column_name",
    "Detected": "detected_type",
    "Expected": "expected_type",
    "Role": "semantic_role",
    "Missing %": "null_pct",
    "Distinct": "distinct_count",
    "Least": "coalesce(string(min_value), string(min_date))",
    "Greatest": "coalesce(string(max_value), string(max_date))",
    "Examples": "array_join(slice(sample_values, 1, 3), ', ')",
}
_RELATIONSHIP_CELLS = {
    "Id": "relationship_id",
    "From": "concat(from_table, '.', from_column)",
    "To": "concat(to_table, '.', to_column)",
    "Cardinality": "cardinality",
    "Match %": "match_pct",
    "Orphans": "orphan_count",
    "Found by": "detection_method",
    "Confidence": "confidence",
}
_ISSUE_CELLS = {
    "Id": "issue_id",
    "Severity": "severity",
    "Where": "concat_ws('.', table_name, column_name)",
    "Type": "issue_type",
    "Rows": "affected_rows",
    "Rows %": "affected_pct",
    "Description": "description",
    "Examples": "array_join(slice(examples, 1, 3), ', ')",
    "Action": "suggested_action",
    "Expected": "is_expected",
    "Found by": "detected_by",
}
_SCORE_CELLS = {"Table": "table_name", "Quality score": "quality_score"}
_BLANK_LINE = "''"


def render_markdown_lines(
    diagnosis: Diagnosis, run: Run, artifacts: Mapping[str, str]
) -> DataFrame:
    """Return the Markdown lines for each dataset, with the same sections as the JSON report."""
    summary, *_ = diagnosis.compute(
        "summary", "listed_tables", "dictionary", "relationships", "issues"
    )
    model_template = "{coalesce(model_name, 'none')} ({model_status}, {tables_reviewed} table(s) reviewed)"
    source_sql = "coalesce(source_dir, string(dataset))"
    metadata = {
        "Run": quoted(run.run_id),
        "Time": quoted(run.generated_at),
        "Source": source_sql,
        "Spec version": quoted(SPEC_VERSION),
        "Model": format_message(model_template),
    }
    summary_fields = {
        "In short": "narrative",
        "Global quality score": "global_quality_score",
        "Ready for cleaning": "IF(ready_for_cleaning, 'yes', 'no')",
    }
    severity_counts = {name: f"{name}_count" for name in SEVERITIES}
    section_headers = {
        _FILES: [
            f"concat('# Data quality of ', {_escape_markdown(source_sql)})",
            *_render_bullet_list("## Metadata", metadata),
            *_render_table_heading("### Files", _FILE_CELLS),
        ],
        _TABLES: _render_table_heading("## Tables", _TABLE_CELLS),
        _RELATIONSHIPS: _render_table_heading("## Relationships", _RELATIONSHIP_CELLS),
        _ISSUES: _render_table_heading("## Issues", _ISSUE_CELLS),
        _SCORES: [
            *_render_bullet_list("## Summary", summary_fields),
            *_render_listing("### Severities", ("Severity", "Issues"), severity_counts),
            *_render_table_heading("### Scores", _SCORE_CELLS),
        ],
        _ARTIFACTS: _render_listing("## Artifacts", ("Artifact", "Path"), artifacts),
    }
    map_args = ", ".join(
        f"{section}, array({', '.join(lines)})"
        for section, lines in section_headers.items()
    )
    headers_df = summary.selectExpr(
        "dataset", f"explode(map({map_args})) AS (section, texts)"
    )
    headers_df = headers_df.selectExpr(
        "dataset",
        "section",
        "0L AS item",
        "0 AS detail",
        "posexplode(texts) AS (at, line)",
    )

    distinct = diagnosis.distinct
    tables = distinct.listed_tables
    columns = distinct.dictionary.join(
        tables.select(*DATASET_TABLE_KEYS, "file_no"), DATASET_TABLE_KEYS
    )
    title = f"concat('### Columns of ', {_escape_markdown('table_name')})"
    entry_dfs = [
        build_document_lines(
            distinct.files, _FILES, [_render_table_row(_FILE_CELLS)], "file_no"
        ),
        build_document_lines(
            tables, _TABLES, [_render_table_row(_TABLE_CELLS)], "file_no"
        ),
        build_document_lines(
            tables,
            _COLUMNS,
            [_BLANK_LINE, title, *_render_table_header(_COLUMN_CELLS)],
            "file_no",
        ),
        build_document_lines(
            columns,
            _COLUMNS,
            [_render_table_row(_COLUMN_CELLS)],
            "file_no",
            "column_position + 1",
        ),
        build_document_lines(
            distinct.relationships,
            _RELATIONSHIPS,
            [_render_table_row(_RELATIONSHIP_CELLS)],
            "link_no",
        ),
        build_document_lines(
            distinct.issues, _ISSUES, [_render_table_row(_ISSUE_CELLS)], "issue_no"
        ),
        build_document_lines(
            tables, _SCORES, [_render_table_row(_SCORE_CELLS)], "file_no"
        ),
    ]
    return union_all([headers_df, diagnosis.for_each_dataset(union_all(entry_dfs))])


def _escape_markdown(value: str) -> str:
    """Build SQL that escapes a value so it cannot end a cell or start markup, a link or HTML."""
    single_line = f"regexp_replace(coalesce(string({value}), ''), '[\r\n]+', ' ')"
    return rf"regexp_replace({single_line}, r'[\\|*`<\[]', r'\\$0')"


def _render_table_heading(title: str, cells: Mapping[str, str]) -> list[str]:
    return [_BLANK_LINE, quoted(title), *_render_table_header(cells)]


def _render_bullet_list(title: str, values: Mapping[str, str]) -> list[str]:
    bullets = (
        f"concat('- {label}: ', {_escape_markdown(value)})"
        for label, value in values.items()
    )
    return [_BLANK_LINE, quoted(title), _BLANK_LINE, *bullets]


def _render_listing(
    title: str, labels: tuple[str, str], values: Mapping[str, str]
) -> list[str]:
    rows = [
        dict(zip(labels, (quoted(name), sql), strict=True))
        for name, sql in values.items()
    ]
    return [*_render_table_heading(title, rows[0]), *map(_render_table_row, rows)]


def _render_table_header(cells: Mapping[str, str]) -> list[str]:
    return [
        _BLANK_LINE,
        quoted(f"| {' | '.join(cells)} |"),
        quoted("|---" * len(cells) + "|"),
    ]


def _render_table_row(cells: Mapping[str, str]) -> str:
    return f"concat('| ', concat_ws(' | ', {', '.join(map(_escape_markdown, cells.values()))}), ' |')"
