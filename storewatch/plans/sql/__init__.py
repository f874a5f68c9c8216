"""Reference SQL (DuckDB dialect) stating what some jobs return.

One file per job, named after it, over views named like the input tables.
Tests run each file in DuckDB over the same Parquet tables and compare the
result with the Spark job, as a bag of rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
