"""Reference SQL for the jobs, in the DuckDB dialect.

``star_views.sql`` derives the whole warehouse from the landed tables in
plain SQL; each ``<job>.sql`` continues its WITH list with the job's own
select. Tests run these over the same tables and compare them with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "star_views"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != PREFIX)


def reference_sql(name: str) -> str:
    """The complete reference statement for job ``name``."""
    return with_star_views(_read(name))


def with_star_views(body: str) -> str:
    """A statement continuing the warehouse views' WITH list with ``body``."""
    return _read(PREFIX).rstrip() + "\n" + body
