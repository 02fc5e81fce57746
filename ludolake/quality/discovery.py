"""Discover the tables in a schema and validate each against the rules that apply to its columns."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from posixpath import join

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.bounded import collect_bounded
from ludolake.operators.columns import quote_identifier, create_local_df
from ludolake.quality.results import RUN_NAME_TIME_FORMAT, ValidationFailedError
from ludolake.quality.rules import OUTCOME_FIELDS, Rule, run_suite
from ludolake.schemas import TEXT, TIMESTAMP, struct
from ludolake.sources.storage import (
    contains_path,
    make_dir,
    make_unique_name,
    write_parquet,
)

log = logging.getLogger(__name__)

_MAX_TABLES = 100_000
_TABLE_FIELDS = {
    "schema_name": TEXT,
    "table_name": TEXT,
    **OUTCOME_FIELDS,
    "error": TEXT,
}
_STORED_SCHEMA = struct({"checked_at": TIMESTAMP, **_TABLE_FIELDS})


@dataclass(frozen=True)
class SchemaValidationResult:
    """The persisted results of one schema validation run and the names of the failed tables."""

    run_name: str
    outcomes: DataFrame
    failed_tables: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed_tables

    def raise_if_failed(self) -> None:
        """Raise `ValidationFailedError` if any table failed, e.g. to fail a scheduler task."""
        if self.failed_tables:
            raise ValidationFailedError(
                f"tables that failed: {', '.join(self.failed_tables)}"
            )


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the names of the tables and permanent views in `schema`, given as a SQL identifier."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(?)", [schema]).filter(
        ~F.col("isTemporary")
    )
    return sorted(
        row.tableName for row in collect_bounded(tables, "tables", _MAX_TABLES)
    )


def _check_table(
    spark: SparkSession, table_name: str, rules: Sequence[Rule]
) -> list[dict]:
    try:
        df = spark.table(table_name)
        applicable_rules = [rule for rule in rules if rule.column in df.columns]
        if not applicable_rules:
            return [{"row_count": df.count()}]
        return [result.asDict() for result in run_suite(df, applicable_rules).collect()]
    except (PySparkException, Py4JJavaError) as exc:
        error_message = str(getattr(exc, "java_exception", exc)).strip().splitlines()[0]
        log.warning("Table %s could not be read: %s", table_name, error_message)
        return [{"success": False, "error": error_message}]


@dataclass(frozen=True)
class SchemaValidator:
    """Validates a schema's tables and appends the results to `results_path`.

    Up to `tables_at_once` tables are validated concurrently.
    """

    spark: SparkSession
    results_path: str
    tables_at_once: int = 4

    def validate(self, schema: str, rules: Sequence[Rule]) -> SchemaValidationResult:
        """Validate each table, producing one result per rule whose column name matches exactly.

        Each table is scanned once, reading only those columns. A table with no applicable rules
        gets a row with only its `row_count`. An unreadable table fails with a row containing the
        `error` and does not block validation of the others.
        """
        location = self.spark.catalog.getDatabase(schema).locationUri
        if location and contains_path(self.spark, location, self.results_path):
            raise ValueError(f"the outcomes must be stored outside of {schema}")
        checked_at = datetime.now(UTC)

        @inheritable_thread_target(self.spark)
        def validate_table(table_name: str) -> list[dict]:
            metadata = {
                "checked_at": checked_at,
                "schema_name": schema,
                "table_name": table_name,
            }
            results = _check_table(
                self.spark, f"{schema}.{quote_identifier(table_name)}", rules
            )
            return [metadata | result for result in results]

        with ThreadPoolExecutor(self.tables_at_once) as pool:
            rows = [
                row
                for table_rows in pool.map(
                    validate_table, list_tables(self.spark, schema)
                )
                for row in table_rows
            ]

        run_name = make_unique_name(checked_at.strftime(RUN_NAME_TIME_FORMAT))
        results_df = create_local_df(self.spark, rows, _STORED_SCHEMA.toDDL())
        output_df = write_parquet(
            results_df, join(self.results_path, f"run_name={run_name}"), "error"
        )
        failed_tables = sorted(
            {row["table_name"] for row in rows if row.get("success") is False}
        )
        if failed_tables:
            log.warning(
                "Tables of %s that failed validation: %s",
                schema,
                ", ".join(failed_tables),
            )
        return SchemaValidationResult(run_name, output_df, tuple(failed_tables))

    def history(self) -> DataFrame:
        """Return all stored results, each with the `run_name` of its validation run."""
        make_dir(self.spark, self.results_path)
        schema_ddl = f"{_STORED_SCHEMA.toDDL()}, run_name string"
        return self.spark.read.schema(schema_ddl).parquet(self.results_path)
