"""Reference SQL for the jobs whose result is fully determined by the tables.

Each ``<name>.sql`` file states, in plain SQL over the input tables registered
under their own names, what the job of the same name returns.  The tests run
them in an embedded engine and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
