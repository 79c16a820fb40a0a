"""Reference SQL of the jobs, one DuckDB file per job beside its plan, used to test the Spark plans.

Each file is written against views named after the source tables and states the job's result independently
of the Spark code.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
