"""Publish tables to an output directory atomically.

Each run writes its tables to its own subdirectory, then commits a numbered manifest under
``_published``. The latest manifest defines the current output. A failed run leaves the previous
output current, a rerun supersedes it entirely, and nothing in the caller's directory is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablevet.sinks.documents import read_documents, write_documents
from tablevet.support.storage import Folder, OwnedPath
from tablevet.support.threads import map_concurrently

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {"parquet": {}, "text": {}, "json": JSON_OPTIONS}


@dataclass(frozen=True)
class Run:
    """The start time and random token that identify a run."""

    started: datetime = field(default_factory=lambda: datetime.now(UTC))
    token: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    @property
    def run_id(self) -> str:
        """A unique run ID that sorts chronologically."""
        return f"run-{self.started:%Y%m%dT%H%M%S}-{self.token}"

    @property
    def generated_at(self) -> str:
        """The run's start time in ISO 8601 format."""
        return self.started.isoformat(timespec="seconds")


@dataclass(frozen=True)
class TableOutput:
    """A table to publish, as ``parquet`` or as ``json`` lines."""

    frame: DataFrame
    format: str = "parquet"

    def write(self, path: str) -> dict[str, Any]:
        """Write the table and return its manifest entry."""
        self.frame.write.save(path, self.format, **_FORMAT_OPTIONS[self.format])
        return {"format": self.format, "schema": self.frame.schema.jsonValue()}


@dataclass(frozen=True)
class DocumentOutput:
    """Lines to publish as one file per dataset. With a ``schema``, each file is a JSON document."""

    lines: DataFrame
    suffix: str
    separator: str = ""
    schema: StructType | None = None

    def write(self, path: str) -> dict[str, Any]:
        """Write the files and return their manifest entry."""
        write_documents(self.lines, path, self.suffix, self.separator)
        schema = self.schema or StructType().add("value", "string")
        file_format, read_option = (
            ("json", "multiLine") if self.schema else ("text", "wholetext")
        )
        return {
            "format": file_format,
            "schema": schema.jsonValue(),
            "options": {read_option: "true"},
        }


class Publication:
    """An output directory whose current contents are tracked by versioned manifests."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.path = str(output_dir).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_published")

    def location(self, run: Run, name: str) -> str:
        """Return the output path of table ``name`` for ``run``."""
        return f"{self.path}/{run.run_id}/{name}"

    def replace(
        self,
        outputs: Mapping[str, TableOutput | DocumentOutput],
        run: Run | None = None,
    ) -> Publication:
        """Write the outputs and commit a new manifest once all writes succeed."""
        run = run or Run()

        def write_output(name: str) -> dict[str, Any]:
            return outputs[name].write(self.location(run, name))

        tables = dict(
            zip(
                outputs,
                map_concurrently(self.spark, write_output, outputs),
                strict=True,
            )
        )
        self.commit(
            {"run_id": run.run_id, "generated_at": run.generated_at, "tables": tables}
        )
        return self

    def read(self, name: str) -> DataFrame:
        """Read a published table with its saved schema. Document outputs yield one row per file."""
        path, entry = self._current(name)
        options = _FORMAT_OPTIONS[entry["format"]] | entry.get("options", {})
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.load(path, entry["format"], schema, **options)

    def lines(self, name: str) -> DataFrame:
        """Read a document output as one row per line, which scales to files of any size."""
        return read_documents(self.spark, self._current(name)[0])

    def schema(self, name: str) -> StructType:
        """Return the schema that a published table was written with."""
        return StructType.fromJson(self._current(name)[1]["schema"])

    def _current(self, name: str) -> tuple[str, dict[str, Any]]:
        manifest = self.manifest()
        if manifest is None or name not in manifest["tables"]:
            raise FileNotFoundError(f"No table {name} is published in {self.path}.")
        return f"{self.path}/{manifest['run_id']}/{name}", manifest["tables"][name]

    def current_folder(self) -> str | None:
        """Return the directory of the latest published run, or None if there is none."""
        manifest = self.manifest()
        return manifest and f"{self.path}/{manifest['run_id']}"

    def manifest(self) -> dict[str, Any] | None:
        """Return the latest manifest, or None if nothing has been published."""
        file_names = self._manifests.names()
        return (
            json.loads(self._manifests.read_text(file_names[-1]))
            if file_names
            else None
        )

    def commit(self, manifest: Mapping[str, Any]) -> OwnedPath:
        """Write a new manifest version that supersedes all earlier ones."""
        file_names = self._manifests.names()
        version = int(file_names[-1].removesuffix(".json")) + 1 if file_names else 1
        return self._manifests.create_text(f"{version:012d}.json", json.dumps(manifest))
