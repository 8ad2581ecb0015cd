"""Ready-made jobs: each reads the stored tables under ``base_dir`` and
returns its result as a DataFrame.  Jobs that land data (clean tables,
quarantines, text files, stream sinks) write under the session's shared
checkpoint folder and return what they wrote.

Reference SQL for a job, where its result can be stated in SQL, lives beside
the module that defines the job as ``<job>.sql`` (DuckDB dialect, tables as
views of their names): batch jobs here, stream jobs in
:mod:`clickwork.streaming`.  :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("clickwork.jobs", "clickwork.streaming")


def _sql_files():
    for package in _SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[:-4], entry


def reference_sql(name: str) -> str:
    for job, entry in _sql_files():
        if job == name:
            return entry.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(job for job, _ in _sql_files())
