"""Helpers for building small test datasets and comparing tables."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake import presets
from ludolake.schemas import TABLE_SCHEMAS

FIRST_DAY = date(2025, 3, 3)

LOOKUPS = {
    "language_codes": [
        {"language_name": name, "code": code}
        for name, code in presets.LANGUAGE_CODES.items()
    ],
    "owner_buckets": [
        {"label": label, "bucket_rank": rank}
        for rank, label in enumerate(presets.OWNER_LABELS)
    ],
}


def day(number: int) -> date:
    return FIRST_DAY + timedelta(number)


def at(day_number: int, hours: float = 1) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time(), UTC) + timedelta(
        hours=hours
    )


def record(
    record_id: int, day_number: int, appid: int | None, hours: float = 1, **fields
) -> dict:
    """Build a game_records row whose arrival time equals its fetch time."""
    fetched_at = at(day_number, hours)
    time_fields = {
        "run_date": day(day_number),
        "fetched_at": fetched_at,
        "arrived_at": fetched_at,
    }
    return {"record_id": record_id, "appid": appid, **time_fields, **fields}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted lookups use defaults; other omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, LOOKUPS.get(name, []))
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps normalized to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            micros = table[index].cast(pa.int64()).to_pylist()
            epoch = datetime(1970, 1, 1, tzinfo=UTC)
            timestamps = [
                None if us is None else epoch + timedelta(microseconds=us)
                for us in micros
            ]
            table = table.set_column(
                index, field.name, pa.array(timestamps, pa.timestamp("us", "UTC"))
            )
    return table.to_pylist()


def _row_sort_key(row: dict) -> str:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(
        (
            non_floats,
            [round(value, 6) for value in row.values() if isinstance(value, float)],
        )
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that columns match in order and rows match in any order, including duplicates."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {format_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
