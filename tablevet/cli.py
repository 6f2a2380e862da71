"""Diagnoses a folder of CSV files from the command line or under ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tablevet.chat import get_configured_model
from tablevet.plans.jobs import Options, profile_folder
from tablevet.session import build_session
from tablevet.settings import Settings
from tablevet.sinks.publication import Publication
from tablevet.sinks.writer import FULL_REPORT, MARKDOWN

_MAX_DISPLAYED_ERRORS = 20


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablevet", description=__doc__)
    parser.add_argument("folder", help="the folder that holds the CSV files")
    parser.add_argument("output", help="where to publish the report")
    parser.add_argument(
        "--files", nargs="+", default=(), help="diagnose only these files"
    )
    parser.add_argument(
        "--context", help="what the data is about, for a model's review"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=Settings().as_of,
        help="later dates lie in the future (default: today)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Profile the folder and print a summary. Return 0 if it is ready for cleaning, else 1."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    diagnosis = profile_folder(
        spark,
        args.folder,
        args.output,
        files=args.files,
        business_context=args.context,
        options=Options(
            settings=Settings(as_of=args.as_of),
            model=get_configured_model(spark),
            report_parts=(*FULL_REPORT, MARKDOWN),
        ),
    )
    summary = diagnosis.summary.first()
    print(summary["narrative"])
    for error in diagnosis.errors.take(_MAX_DISPLAYED_ERRORS):
        print(
            f"Skipped at {error['stage']}: {error['table_name'] or ''} {error['message']}"
        )
    publication = Publication(spark, args.output)
    print(f"The report and the full error log are in {publication.current_folder()}.")
    return 0 if summary["ready_for_cleaning"] else 1
