"""Incremental versions of the intake, area statistics, grid, flags and checks.

Extract rows are read as a file stream and processed in micro-batches.
Every query keeps its progress in a checkpoint under the output root, so a
stopped job resumes where it left off: sinks are either Spark's file sink
(exactly-once through its commit log) or per-batch folders rewritten
whole when a batch is replayed, so no row is lost or written twice.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement of streaming job ``name``'s final result."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    """Names of the streaming jobs that have a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
