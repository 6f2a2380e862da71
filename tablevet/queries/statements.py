"""DuckDB SQL equivalents of the built-in jobs, run against views named after the tables.

Each file in ``sql`` is one SELECT. A ``-- uses: a, b`` directive lists the files it depends on,
which become CTEs. ``a AS b`` substitutes ``a`` for ``b`` in all of those dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def build_job_sql(name: str) -> str:
    """Build a self-contained query that returns the same rows as the job ``name``."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for dependency in ", ".join(_USES_DIRECTIVE_PATTERN.findall(sql)).split(", "):
            file_name, _, alias = dependency.partition(" AS ")
            if dependency and (alias or file_name) not in ctes:
                resolve_dependencies(_read_sql_file(file_name))
                ctes[alias or file_name] = _read_sql_file(file_name)

    resolve_dependencies(f"-- uses: {name}")
    definitions = (f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items())
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM {name}"
