"""Read and compare published reports line by line, so no report has to fit in a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline

from tablevet.sinks.publication import Publication
from tablevet.sinks.writer import MARKDOWN, REPORT
from tablevet.support.frames import with_columns, collect_sorted_sql, aggregate_by
from tablevet.support.scratch import materialize

_FILE_WINDOW = "PARTITION BY stem ORDER BY place"


def read_report_entries(publication: Publication, section: str) -> DataFrame:
    """Return one row per ``tables``, ``relationships`` or ``issues`` entry, with its file stem."""
    entry_schema = publication.schema(REPORT)[section].dataType.elementType
    lines = publication.lines(REPORT).where(
        col("line").startswith(f'{{"{entry_schema.names[0]}"')
    )
    return lines.select(
        "stem", inline(array(from_json(expr("rtrim(',', line)"), entry_schema)))
    )


def read_report_columns(publication: Publication) -> DataFrame:
    """Flatten the JSON reports to one row per column, with its relationship and issue IDs."""
    join_keys = ["stem", "table_name", "column_name"]
    columns = read_report_entries(publication, "tables").selectExpr(
        "stem", "table_name", "row_count", "quality_score", "inline(columns)"
    )
    relationships = read_report_entries(publication, "relationships").selectExpr(
        "stem",
        "from_table AS table_name",
        "from_column AS column_name",
        "relationship_id",
    )
    issues = aggregate_by(
        read_report_entries(publication, "issues"),
        join_keys,
        issue_ids=collect_sorted_sql("issue_id", "struct(length(issue_id), issue_id)"),
    )
    joined_df = columns.join(relationships, join_keys, "left").join(
        issues, join_keys, "left"
    )
    return with_columns(joined_df, issue_ids="coalesce(issue_ids, array())")


def compare_reports(publication: Publication) -> DataFrame:
    """Join the metrics from each dataset's JSON and Markdown reports for comparison.

    Returns one row per ``source_dir``, ``report_part`` and ``item_no``, covering file sizes, table
    row counts and scores, affected-row percentages, issue counts by severity, and artifact paths.
    """
    join_keys = ["stem", "report_part", "item_no"]
    json_items = materialize(_parse_json_items(publication.lines(REPORT)), "json-items")
    sources = json_items.where("report_part = 'source'")
    joined_df = json_items.where("report_part != 'source'").join(
        _parse_markdown_items(publication.lines(MARKDOWN)), join_keys, "full"
    )
    return joined_df.join(sources.selectExpr("stem", "item_name AS source_dir"), "stem")


def _parse_json_items(lines: DataFrame) -> DataFrame:
    def build_entry_rule(
        part: str, name_field: str, metric_field: str
    ) -> tuple[str, str, str]:
        fields_sql = (
            f"from_json(rtrim(',', line), '{name_field} string, {metric_field} string')"
        )
        return f'{{"{name_field}"', part, f"array({fields_sql})"

    def build_map_rule(prefix: str, part: str, json_sql: str) -> tuple[str, str, str]:
        return (
            prefix,
            part,
            f"map_entries(from_json({json_sql}, 'map<string, string>'))",
        )

    source_sql = "get_json_object(concat(line, ']}}'), '$.metadata.source_dir')"
    parse_rules = [
        ('{"metadata"', "source", f"array(struct({source_sql}, string(NULL)))"),
        build_entry_rule("files", "file_name", "size_bytes"),
        build_entry_rule("tables", "table_name", "row_count"),
        build_entry_rule("issues", "issue_id", "affected_pct"),
        build_map_rule(
            '],"summary"',
            "severities",
            """regexp_extract(line, '_severity":([^}]*.)')""",
        ),
        build_map_rule('"', "scores", "concat('{', rtrim(',', line), '}')"),
        build_map_rule(
            '}},"artifacts"', "artifacts", "regexp_extract(line, '(?s):(.*).')"
        ),
    ]
    when_clauses = " ".join(
        f"""WHEN startswith(line, '{prefix}') THEN struct('{part}' AS report_part,
            CAST({items_sql} AS array<struct<name: string, value: string>>) AS items)"""
        for prefix, part, items_sql in parse_rules
    )
    parsed_df = lines.selectExpr(
        "stem", "place", f"inline(array(CASE {when_clauses} END))"
    )
    return parsed_df.selectExpr("*", "posexplode(items) AS (at, item)").selectExpr(
        "stem",
        "report_part",
        "row_number() OVER (PARTITION BY stem, report_part ORDER BY place, at) AS item_no",
        "item.name AS item_name",
        "try_cast(item.value AS double) AS json_figure",
        "IF(report_part = 'artifacts', item.value, NULL) AS file_path",
    )


def _parse_markdown_items(lines: DataFrame) -> DataFrame:
    # Map each heading to its report part and the index of the cell that holds the metric.
    heading_map = """map(
        '### Files', struct('files', 1), '## Tables', struct('tables', 1),
        '## Issues', struct('issues', 5), '### Severities', struct('severities', 1),
        '### Scores', struct('scores', 1), '## Artifacts', struct('artifacts', 1))"""
    is_separator = "startswith({}, '|---')"
    annotated_df = with_columns(
        lines,
        heading=f"last(IF(startswith(line, '#'), line, NULL), true) OVER ({_FILE_WINDOW})",
        is_head=is_separator.format(f"lead(line, 1, '') OVER ({_FILE_WINDOW})"),
    )
    data_rows = annotated_df.where("startswith(line, '| ') AND NOT is_head").selectExpr(
        "*", f"inline(array({heading_map}[heading])) AS (report_part, cell)"
    )
    cells_sql = r"split(substring(line, 3, length(line) - 4), r' \| ')"
    return data_rows.where("report_part IS NOT NULL").selectExpr(
        "stem",
        "report_part",
        "row_number() OVER (PARTITION BY stem, report_part ORDER BY place) AS item_no",
        f"try_cast(get({cells_sql}, cell) AS double) AS page_figure",
    )
