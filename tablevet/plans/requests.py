"""Convert run requests to datasets, deduplicating equivalent requests before diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablevet.functions.names import file_stem
from tablevet.plans.diagnosis import Diagnosis
from tablevet.sources.files import IS_CSV
from tablevet.support.frames import (
    with_columns,
    aggregate_by,
    estimate_num_partitions,
    union_all,
)
from tablevet.support.scratch import materialize
from tablevet.support.threads import locked_cached_property

REQUEST_SCHEMA = "request_id bigint, folder string, file_names array<string>, business_context string"

_REQUESTS_PER_SLICE = 64


def group_requests(requests: DataFrame, apart_by: str = "0") -> DataFrame:
    """Group requests for the same files and set ``dataset`` to each group's minimum request ID.

    ``apart_by`` is a SQL expression used as an additional grouping key. ``slices`` is the group's
    number of salt buckets, which prevent skew when replicating results across a large group.
    """
    normalized = with_columns(
        requests.select("request_id", "folder", "file_names", "business_context"),
        names="sort_array(array_distinct(array_compact(coalesce(file_names, array()))))",
        business_context="nullif(business_context, '')",
    )
    normalized = with_columns(
        normalized.drop("file_names"), wish=f"struct(folder, names, {apart_by})"
    )
    groups = aggregate_by(
        normalized,
        ["wish"],
        dataset="min(request_id)",
        slices=f"ceil(count(*) / {_REQUESTS_PER_SLICE})",
    )
    return materialize(
        normalized.join(materialize(groups, "wishes"), "wish").drop("wish"), "requests"
    )


def requests_to_datasets(requests: DataFrame) -> DataFrame:
    """Convert each request to a dataset identified by its request ID."""
    return requests.selectExpr(
        "request_id AS dataset", "folder AS source_dir", "business_context"
    )


def resolve_requested_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per grouped request and requested file. Missing files have a null ``file_id``.

    A request with no file names resolves to all CSV files in its folder.
    """
    available_files = files.select("folder", "file_name", "file_id")
    file_requests = requests.select("dataset", "folder", "names")
    named_files = with_columns(file_requests, file_name="explode(names)").join(
        available_files, ["folder", "file_name"], "left"
    )
    folder_files = file_requests.where("size(names) = 0").join(
        available_files.where(IS_CSV), "folder"
    )
    return union_all([named_files, folder_files]).drop("names")


def build_request_sources(
    requested_files: DataFrame, file_audits: DataFrame
) -> DataFrame:
    """Join each requested file to its audit record, marking missing files as read errors."""
    audits = file_audits.drop("scope", "table_name", "file_name", "path")
    joined = requested_files.withColumnRenamed("file_id", "table_id").join(
        audits, "table_id", "left"
    )
    return with_columns(
        joined,
        table_name=file_stem(col("file_name")),
        path="concat(folder, '/', file_name)",
        read_status="coalesce(read_status, 'error')",
        read_message="nvl2(table_id, read_message, 'The folder has no such file.')",
    ).drop("folder")


def _shared_step(name: str) -> locked_cached_property:
    return locked_cached_property(
        lambda self: self.for_each_dataset(getattr(self.distinct, name))
    )


class RequestDiagnosis(Diagnosis):
    """A diagnosis computed once per request group, with results replicated to every request."""

    def __init__(
        self, distinct_diagnosis: Diagnosis, grouped_requests: DataFrame
    ) -> None:
        self._grouped = grouped_requests
        sources = self.for_each_dataset(distinct_diagnosis.sources)
        datasets = requests_to_datasets(grouped_requests)
        super().__init__(
            distinct_diagnosis.profile,
            datasets,
            sources,
            distinct_diagnosis.with_examples,
        )
        self.distinct = distinct_diagnosis

    files = _shared_step("files")
    links = _shared_step("links")
    relationships = _shared_step("relationships")
    roles = _shared_step("roles")
    reported_roles = _shared_step("reported_roles")
    columns = _shared_step("columns")
    dictionary = _shared_step("dictionary")
    rule_findings = _shared_step("rule_findings")
    findings = _shared_step("findings")
    issues = _shared_step("issues")
    tables = _shared_step("tables")
    listed_tables = _shared_step("listed_tables")
    skipped_checks = _shared_step("skipped_checks")
    review_status = _shared_step("review_status")

    @locked_cached_property
    def summary(self) -> DataFrame:
        summaries = self.for_each_dataset(
            self.distinct.summary.drop("source_dir", "business_context")
        )
        return self.datasets.join(summaries, "dataset")

    @locked_cached_property
    def errors(self) -> DataFrame:
        errors = self.distinct.errors
        return union_all(
            [self.for_each_dataset(errors), errors.where("dataset IS NULL")]
        )

    def for_each_dataset(self, df: DataFrame) -> DataFrame:
        groups = self._grouped.where("request_id = dataset").select("dataset", "slices")
        salted_df = with_columns(
            df.join(groups, "dataset"), slices="explode(sequence(0L, slices - 1))"
        )
        salted_requests = self._grouped.selectExpr(
            "dataset", "request_id", "pmod(xxhash64(request_id), slices) AS slices"
        )
        join_keys = ["dataset", "slices"]
        joined = salted_df.repartition(estimate_num_partitions(df), *join_keys).join(
            salted_requests, join_keys
        )
        return with_columns(joined, dataset="request_id").select(*df.columns)
