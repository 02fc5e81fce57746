"""Warehouse tables, backed by the Spark catalog or a JDBC database."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from posixpath import join
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludolake.operators.columns import conform_to_schema
from ludolake.sources.storage import make_dir, make_unique_name

log = logging.getLogger(__name__)

_NAME_PART = r"(?:\w+|`[^`]+`)"
_TABLE_NAME = re.compile(rf"{_NAME_PART}(?:\.{_NAME_PART})*")


class WarehouseTable(Protocol):
    """An existing table with a fixed schema."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, matching columns by name."""


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to a table's schema, logging any extra columns that are dropped."""
    target_columns = {name.lower() for name in schema.names}
    extra_columns = [name for name in df.columns if name.lower() not in target_columns]
    if extra_columns:
        log.info("The table has no column for %s", ", ".join(extra_columns))
    return conform_to_schema(df, schema)


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session catalog, written in place.

    Write atomicity depends on the table format. For plain Parquet, see `VersionedTable`.
    """

    spark: SparkSession
    name: str

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        location: str,
        by_run: bool = False,
    ) -> "CatalogTable":
        """Return the named table, creating it as Parquet at `location` if it does not exist."""
        if not spark.catalog.tableExists(name):
            make_dir(spark, location)
            partition_clause = "PARTITIONED BY (run_date)" if by_run else ""
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
                f"LOCATION {to_sql_literal(location)}"
            )
            if by_run:
                spark.catalog.recoverPartitions(name)
        return cls(spark, name)

    @classmethod
    def new(
        cls,
        spark: SparkSession,
        base_name: str,
        schema: StructType,
        base_dir: str,
        by_run: bool = False,
    ) -> "CatalogTable":
        """Create a uniquely named table with its files in `<base_dir>/<base_name>`."""
        return cls.ensure(
            spark,
            make_unique_name(base_name),
            schema,
            join(base_dir, base_name),
            by_run,
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace_rows(self, df: DataFrame) -> None:
        align_to_schema(df, self.read().schema).write.insertInto(
            self.name, overwrite=True
        )

    def replace_run(self, df: DataFrame, run_date: date) -> None:
        """Overwrite a single partition of a table partitioned by `run_date`."""
        schema = StructType(
            [column for column in self.read().schema if column.name != "run_date"]
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (run_date = '{run_date.isoformat()}') "
            "SELECT * FROM {rows}",
            rows=align_to_schema(df, schema),
        )


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table. Overwrites truncate rather than drop it, preserving its definition.

    Overwrites are not atomic: readers see partial data during a load, and a failed load leaves the
    table incomplete until it is retried. If that matters, load a staging table and swap it in the
    database.

    `options` are Spark JDBC data source options, such as credentials or read partitioning.
    """

    spark: SparkSession
    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_rows: int = 10_000

    def read(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(fetchsize=self.batch_rows)
        return reader.options(url=self.url, dbtable=self.name, **self.options).load()

    def replace_rows(self, df: DataFrame) -> None:
        (
            align_to_schema(df, self.read().schema)
            .write.format("jdbc")
            .options(
                truncate=True, numPartitions=self.connections, batchsize=self.batch_rows
            )
            .options(url=self.url, dbtable=self.name, **self.options)
            .save(mode="overwrite")
        )


def refresh_table(
    spark: SparkSession, parquet_path: str, table: WarehouseTable
) -> None:
    """Overwrite the table by bulk-loading a Parquet snapshot."""
    table.replace_rows(spark.read.parquet(parquet_path))


def read_batch(spark: SparkSession, table_or_query: str) -> DataFrame:
    """Read a table or view by name, or run a SQL query."""
    source = table_or_query.strip()
    return spark.table(source) if _TABLE_NAME.fullmatch(source) else spark.sql(source)
