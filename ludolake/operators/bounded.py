"""The single entry point for collecting rows to the driver, guarded by a row limit."""

from datetime import date

from pyspark.sql import DataFrame, Row

MAX_LOOKUP_ROWS = 10_000

# Enough for more than two centuries of daily runs.
MAX_RUN_ROWS = 100_000


class TooManyRowsError(ValueError):
    """Raised when a DataFrame that must be small exceeds its row limit."""


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect a lookup table or summary, raising instead of truncating if it exceeds `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"expected at most {limit} {description}")
    return rows


def collect_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    runs = collect_bounded(df.select("run_date").distinct(), "runs", MAX_RUN_ROWS)
    return sorted(row.run_date for row in runs)
