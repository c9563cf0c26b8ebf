"""Independent SQL statements of what some jobs return.

Each ``plans/sql/<job>.sql`` file states a job's result in plain SQL over
the landing tables (``fund_data``, ``company_data``, ``extract_manifest``),
written separately from the DataFrame code.  The test suite runs them on an
embedded SQL engine and compares the outputs with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("lookthrough.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("lookthrough.plans").joinpath("sql", f"{name}.sql").read_text()
