"""Reference SQL for the jobs, in DuckDB's dialect, over views named like the tables.

Each file in ``sql/`` states what one job returns, written independently of
the Spark plan; the tests run both and compare.  Jobs whose result is open
(generated ids, write times, approximate counts) or that are sequential state
machines have no file and are checked against brute-force Python instead.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
