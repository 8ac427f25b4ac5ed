"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file, beside the job's module (``cadence/plans/sql``
for batch jobs, ``cadence/streaming/sql`` for streaming jobs), is a DuckDB
query over the raw sources registered as views under their own names. The
test suite runs it beside the Spark job and compares the rows; it is a
specification, never an execution path.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("cadence.plans", "cadence.streaming")


def _sql_files() -> dict[str, object]:
    found = {}
    for package in _PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for p in folder.iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return _sql_files()[name].read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(_sql_files())


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
