"""The jobs: each reads the four raw extracts from a folder and returns a DataFrame.

Several jobs ship with a DuckDB statement of their result over the raw
extracts (``<job>.sql`` beside the modules), used by the test suite as an
independent check of the Spark plan.  ``duckdb_sql(name)`` returns it.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement of job ``name``'s result over the raw extract views."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


# Modules holding the jobs, each a function (spark, folder) -> DataFrame.
_JOB_MODULES = (
    "blotter.plans.addresses",
    "blotter.plans.scorecard",
    "blotter.plans.grid",
    "blotter.plans.checks",
    "blotter.plans.staging",
    "blotter.plans.publish",
    "blotter.plans.refresh",
    "blotter.plans.links",
    "blotter.plans.methods",
    "blotter.plans.hotspots",
    "blotter.plans.breaks",
    "blotter.plans.forecast",
    "blotter.plans.summaries",
    "blotter.plans.tiles",
    "blotter.plans.uncertainty",
    "blotter.plans.downloads",
    "blotter.plans.approx",
    "blotter.streaming.jobs",
)


def job_names() -> list[str]:
    """Names of every job, as listed in the modules' ``JOBS`` tuples."""
    from importlib import import_module

    return sorted(n for m in _JOB_MODULES for n in import_module(m).JOBS)


def find_job(name: str):
    """The job function called ``name``."""
    from importlib import import_module

    for module_name in _JOB_MODULES:
        module = import_module(module_name)
        if name in module.JOBS:
            return getattr(module, name)
    raise LookupError(f"no job named {name!r}")
