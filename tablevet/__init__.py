"""Data profiling and data quality diagnostics for tables and CSV files on Spark."""

from tablevet.chat import ChatEndpoint
from tablevet.plans.diagnosis import Diagnosis
from tablevet.plans.jobs import (
    Options,
    catalog_files,
    profile_exports,
    profile_folder,
    profile_folders,
    profile_requests,
    profile_tables,
)
from tablevet.session import build_session
from tablevet.settings import Settings
from tablevet.sinks.publication import Publication
from tablevet.sinks.writer import write_report
from tablevet.support.scratch import temporary_scratch

__all__ = [
    "ChatEndpoint",
    "Diagnosis",
    "Options",
    "Publication",
    "Settings",
    "build_session",
    "catalog_files",
    "profile_exports",
    "profile_folder",
    "profile_folders",
    "profile_requests",
    "profile_tables",
    "temporary_scratch",
    "write_report",
]
