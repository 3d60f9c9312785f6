"""Reference SQL (DuckDB dialect) stating what some jobs return, written in
the plain per-attribute UNION ALL shape so it checks the Spark plans
independently.  Each file is named for the job whose result it states; the
tables are referenced as views named like the tables, and parameters take
the jobs' defaults."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
