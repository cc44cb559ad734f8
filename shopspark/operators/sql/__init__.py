"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file holds one SELECT over the store tables, registered as
views under their own names, written for DuckDB. The test suite runs it next to
the Spark job and compares the two results row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
