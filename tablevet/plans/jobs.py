"""Entry points for diagnosing tables or files and writing the report.

Each profiling function returns a ``Diagnosis`` and writes the report if ``output_dir`` is set.
Sources are never modified. An unreadable source does not fail the run: it is logged in the
diagnosis's ``errors`` and reported as a critical issue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.formats import quoted
from tablevet.operators.assistant import LanguageModel
from tablevet.plans import requests as request_plans
from tablevet.plans.diagnosis import Diagnosis, create_single_dataset
from tablevet.plans.profile import Profile
from tablevet.plans.reviewed import ReviewedDiagnosis
from tablevet.settings import Settings
from tablevet.sinks.publication import TableOutput, Publication, Run
from tablevet.sinks.writer import FULL_REPORT, write_report
from tablevet.sources.exports import EXPORT_ORDER, export_loaders
from tablevet.sources.files import IS_CSV, CsvFiles, describe_files
from tablevet.sources.listing import (
    filter_file_entries,
    create_folders_df,
    list_entries,
)
from tablevet.sources.tables import SPARK_ERRORS, DataFrameSource, TableInput
from tablevet.support.frames import with_columns, create_local_df
from tablevet.support.locations import folder_name
from tablevet.support.scratch import materialize

# Either a landing table with binary file contents or a sequence of filesystem folder paths.
Deliveries = DataFrame | Sequence[str | PathLike]


@dataclass(frozen=True, kw_only=True)
class Options:
    """Options shared by the entry points, excluding their input and output."""

    settings: Settings = field(default_factory=Settings)
    # Optional review proposals to validate and merge, and an optional model to generate them and the narrative.
    reviews: DataFrame | None = None
    model: LanguageModel | None = None
    # The model or reviewer name shown in reports. An endpoint provides its own name.
    model_name: str | None = None
    # Whether to include examples in issues and links. Disable to compute counts and scores faster.
    with_examples: bool = True
    # The parts of the report to write.
    report_parts: tuple[str, ...] = FULL_REPORT


def profile_tables(
    spark: SparkSession,
    tables: Mapping[str, TableInput],
    output_dir: str | None = None,
    *,
    as_of: date | datetime | None = None,
    order_by: str | None = "row_seq",
    source_dir: str | None = None,
    business_context: str | None = None,
    options: Options | None = None,
) -> Diagnosis:
    """Diagnose named tables, raw or typed, as one dataset.

    Each table is a DataFrame or a function that loads one. Dates after ``as_of`` are treated as
    future dates. ``order_by`` names the column that defines row order, which determines the samples.
    """
    options = options or Options()
    if as_of is not None:
        as_of_ts = (
            as_of if isinstance(as_of, datetime) else datetime.combine(as_of, time())
        )
        options = replace(options, settings=replace(options.settings, as_of=as_of_ts))
    source = DataFrameSource.of(spark, tables, order_by, skip_failing=True)
    dataset = create_single_dataset(spark, source.scope, source_dir, business_context)
    profile = _profile_readable_tables(source, options.settings)
    return _publish_diagnosis(
        _diagnose(profile, dataset, None, options), output_dir, options
    )


def profile_exports(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    delimiter: str = ",",
    business_context: str | None = None,
    options: Options | None = None,
) -> Diagnosis:
    """Diagnose one folder of very large UTF-8 CSV exports with headers and a known delimiter.

    Each table is a ``<table>.csv`` file or a subfolder of part files.
    """
    options = options or Options()
    return profile_tables(
        spark,
        export_loaders(spark, folder, delimiter, options.settings.block_bytes),
        output_dir,
        order_by=EXPORT_ORDER,
        source_dir=str(folder),
        business_context=business_context,
        options=options,
    )


def profile_folders(
    spark: SparkSession,
    deliveries: Deliveries,
    output_dir: str | None = None,
    *,
    options: Options | None = None,
) -> Diagnosis:
    """Diagnose CSV files of unknown format as one dataset per folder, in shared Spark jobs."""
    options = options or Options()
    folders, files = _resolve_folders_and_files(spark, deliveries)
    datasets = with_columns(folders, dataset="folder", business_context="string(NULL)")
    datasets = datasets.withColumnRenamed("folder", "source_dir")
    profile = Profile(CsvFiles(files.where(IS_CSV), options.settings), options.settings)
    return _publish_diagnosis(
        _diagnose(profile, datasets, None, options), output_dir, options
    )


def profile_requests(
    requests: DataFrame,
    landing_df: DataFrame | None = None,
    output_dir: str | None = None,
    *,
    options: Options | None = None,
) -> Diagnosis:
    """Diagnose each run request as a separate dataset, identified by its ``request_id``.

    Requests reference folders in ``landing_df``, or on the filesystem if it is omitted. Each
    requested file is read and profiled only once, and unrequested files are not parsed. Requests
    for the same files are deduplicated, unless a review could produce different results for them.
    """
    options = options or Options()
    if options.reviews is not None and "dataset" in options.reviews.columns:
        grouped_requests = request_plans.group_requests(requests, apart_by="request_id")
    elif options.model is not None:
        grouped_requests = request_plans.group_requests(
            requests, apart_by="business_context"
        )
    else:
        grouped_requests = request_plans.group_requests(requests)
    distinct_requests = grouped_requests.where("request_id = dataset")
    datasets = request_plans.requests_to_datasets(distinct_requests)
    files = landing_df
    if landing_df is None:
        folders, files = _list_folders_and_files(
            distinct_requests.select("folder").distinct()
        )
        datasets = datasets.join(
            folders.withColumnRenamed("folder", "source_dir"), "source_dir"
        )
    requested_files = materialize(
        request_plans.resolve_requested_files(distinct_requests, files),
        "requested-files",
    )
    files_to_read = files.join(
        requested_files.select("file_id").distinct(), "file_id", "left_semi"
    )
    tables = CsvFiles(files_to_read, options.settings)
    sources = materialize(
        request_plans.build_request_sources(requested_files, tables.sources), "sources"
    )
    diagnosis = _diagnose(Profile(tables, options.settings), datasets, sources, options)
    return _publish_diagnosis(
        request_plans.RequestDiagnosis(diagnosis, grouped_requests), output_dir, options
    )


def profile_folder(
    spark: SparkSession,
    folder: str | PathLike,
    output_dir: str | None = None,
    *,
    files: Sequence[str] = (),
    business_context: str | None = None,
    options: Options | None = None,
) -> Diagnosis:
    """Diagnose the given ``files`` in a filesystem folder, or all of its CSV files by default."""
    request = {
        "folder": folder_name(folder),
        "file_names": list(files),
        "business_context": business_context,
    }
    requests = create_local_df(spark, [request], request_plans.REQUEST_SCHEMA)
    requests_with_id = with_columns(requests, request_id="folder")
    return profile_requests(requests_with_id, None, output_dir, options=options)


def catalog_files(
    spark: SparkSession, deliveries: Deliveries, output_dir: str
) -> DataFrame:
    """Write and return a non-recursive listing of CSV files, with the run ID and timestamp."""
    run = Run()
    _, files = _resolve_folders_and_files(spark, deliveries)
    csv_files = describe_files(files.where(IS_CSV)).selectExpr(
        "folder", "file_name", "table_name", "path AS relative_path", "size_bytes"
    )
    catalog = with_columns(
        csv_files, run_id=quoted(run.run_id), generated_at=quoted(run.generated_at)
    )
    return (
        Publication(spark, output_dir)
        .replace({"catalog": TableOutput(catalog)}, run)
        .read("catalog")
    )


def _resolve_folders_and_files(
    spark: SparkSession, deliveries: Deliveries
) -> tuple[DataFrame, DataFrame]:
    if isinstance(deliveries, DataFrame):
        return deliveries.select("folder").distinct(), deliveries
    return _list_folders_and_files(create_folders_df(spark, deliveries))


def _list_folders_and_files(folders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List filesystem folders, returning the folders (with any ``list_failure``) and their files."""
    entries = list_entries(folders)
    failures = entries.where("list_failure IS NOT NULL").select(
        "folder", "list_failure"
    )
    return folders.join(failures, "folder", "left"), filter_file_entries(entries)


def _profile_readable_tables(tables: DataFrameSource, settings: Settings) -> Profile:
    """Scan all tables in one job. On failure, identify the failing tables and retry without them."""
    profile = Profile(tables, settings)
    try:
        profile.scan()
    except SPARK_ERRORS:
        profile = Profile(tables.without_failing(), settings)
        profile.scan()
    return profile


def _diagnose(
    profile: Profile, datasets: DataFrame, sources: DataFrame | None, options: Options
) -> Diagnosis:
    args = (profile, datasets, sources, options.with_examples)
    if options.reviews is None and options.model is None:
        return Diagnosis(*args)
    return ReviewedDiagnosis(
        *args,
        reviews=options.reviews,
        model=options.model,
        model_name=options.model_name,
    )


def _publish_diagnosis(
    diagnosis: Diagnosis, output_dir: str | None, options: Options
) -> Diagnosis:
    if output_dir is not None:
        write_report(diagnosis, output_dir, options.report_parts)
    return diagnosis
