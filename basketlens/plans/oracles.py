"""Reference SQL (DuckDB dialect) stating what the jobs of the same name return.

Each ``sql/<job>.sql`` file reads the tables as views named after them and
computes the job's result by a different route: plain SQL over the raw
lines. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every ``sql/*.sql`` file beside this module."""
    folder = resources.files("basketlens.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
