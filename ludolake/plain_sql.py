"""Reference DuckDB queries used to validate the results of the Spark jobs.

Each job's query is `<job>.sql` in its package's `sql` directory. It reads the stored tables by name
and may use the shared views (CTEs) in `sql/views.sql`, which are prepended to it.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_ROOT.glob("*/sql/*.sql"))}


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference SQL query."""
    return list(_find_sql_files())


def prepend_shared_views(query: str) -> str:
    """Make `query` self-contained by inserting the shared CTEs before any of its own."""
    shared_ctes = (
        (_PACKAGE_ROOT / "sql" / "views.sql").read_text(encoding="utf-8").rstrip()
    )
    with_match = re.match(r"\s*WITH\b", query)
    return (
        f"{shared_ctes},{query[with_match.end():]}"
        if with_match
        else f"{shared_ctes}\n{query}"
    )


def load_job_sql(job: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return prepend_shared_views(_find_sql_files()[job].read_text(encoding="utf-8"))
