"""Publish a diagnosis to an output directory."""

from __future__ import annotations

from tablevet.functions.formats import quoted
from tablevet.plans.diagnosis import Diagnosis
from tablevet.sinks.documents import document_path_sql
from tablevet.sinks.markdown import render_markdown_lines
from tablevet.sinks.publication import DocumentOutput, TableOutput, Publication, Run
from tablevet.sinks.report import json_report
from tablevet.sinks.views import VIEWS
from tablevet.support.threads import map_concurrently

REPORT, MARKDOWN = "report", "markdown"
JSON_REPORT = (REPORT, "errors")
READABLE_REPORT = (*VIEWS, "errors")
FULL_REPORT = (REPORT, *READABLE_REPORT)

# Artifact label and file extension for each part that is written as one file per dataset.
_FILES = {REPORT: ("json_report", ".json"), MARKDOWN: ("markdown_report", ".md")}


def write_report(
    diagnosis: Diagnosis, output_dir: str, parts: tuple[str, ...] = FULL_REPORT
) -> Publication:
    """Write the requested parts, replacing any output previously published in ``output_dir``.

    ``report`` is one JSON document per dataset and ``markdown`` is one Markdown document per
    dataset. ``errors`` logs what was skipped, and the remaining parts are the flat views.
    """
    run = Run()
    publication = Publication(diagnosis.spark, output_dir)
    artifacts = {
        label: document_path_sql(
            diagnosis.spark, publication.location(run, part), suffix
        )
        for part, (label, suffix) in _FILES.items()
        if part in parts
    } | {
        part: quoted(publication.location(run, part))
        for part in parts
        if part not in _FILES
    }

    def build_output(part: str) -> TableOutput | DocumentOutput:
        if part == REPORT:
            lines, schema = json_report(diagnosis, run, artifacts)
            return DocumentOutput(lines, _FILES[part][1], ",", schema)
        if part == MARKDOWN:
            return DocumentOutput(
                render_markdown_lines(diagnosis, run, artifacts), _FILES[part][1]
            )
        if part == "errors":
            return TableOutput(diagnosis.errors, "json")
        return TableOutput(VIEWS[part](diagnosis))

    outputs = map_concurrently(diagnosis.spark, build_output, parts)
    return publication.replace(dict(zip(parts, outputs, strict=True)), run)
