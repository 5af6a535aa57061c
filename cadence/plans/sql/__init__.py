"""DuckDB SQL that states, independently of Spark, what some jobs return.

Each ``<job>.sql`` file reads the input tables as views named after them
(``plays``, ``artist_hits``, ``track_features``, ``track_analysis``,
``catalog_items``) and returns the job's rows.  The test suite runs them in
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The DuckDB SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
