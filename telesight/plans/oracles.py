"""Reference SQL for the reports, kept beside them as ``sql/<name>.sql``.

Each file states in DuckDB SQL what one job returns over the stored tables
(registered as views under their table names), with the default parameters.
Tests compare every job that has such a file with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("telesight.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
