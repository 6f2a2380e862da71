"""Resolves folders inside executor tasks, where Spark's own file systems are unavailable.

A folder is a path accessible to every executor, or a URI of a file system that Arrow supports
(S3, GCS, Azure, HDFS).
"""

import re
import sys
from os import PathLike, fspath
from os.path import abspath
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URI_PATTERN = re.compile(r"[a-z][a-z0-9+.-]+:/")


def is_uri(folder: str | PathLike) -> bool:
    """Return whether the folder starts with a URI scheme."""
    return bool(_URI_PATTERN.match(fspath(folder)))


def folder_name(folder: str | PathLike) -> str:
    """Return an absolute path or URI that does not depend on an executor's working directory."""
    path = fspath(folder)
    return path.rstrip("/") if is_uri(path) else abspath(path)


def join_path(folder: str, name: str) -> str:
    """Join a folder and an entry name, percent-encoding the name if the folder is a URI."""
    return f"{folder}/{quote(name) if is_uri(folder) else name}"


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the folder's Arrow file system and its path within that file system."""
    if is_uri(folder):
        return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", folder))
    return fs.LocalFileSystem(), folder
