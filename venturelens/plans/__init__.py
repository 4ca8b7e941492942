"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Several jobs have a reference formulation in standard SQL, kept as
``plans/sql/<name>.sql``; the test suite runs it with DuckDB over the same tables
and compares results.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL formulation."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Reference SQL of one job, over views named like the tables."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
