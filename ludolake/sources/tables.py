"""Readers for the tables in a data directory, each stored as `<name>.parquet`."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.bounded import collect_bounded
from ludolake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from a single file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join(data_dir, f"{name}.parquet")
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched detail records, including duplicates and invalid values."""
    return read_table(spark, data_dir, "game_records")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded API responses, including failed attempts."""
    return read_table(spark, data_dir, "api_responses")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of every player review."""
    return read_table(spark, data_dir, "game_reviews")


def read_language_codes(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return a mapping from language name to language code."""
    return dict(
        collect_bounded(read_table(spark, data_dir, "language_codes"), "language names")
    )


def read_owner_ranks(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Return a mapping from owner bucket label to rank."""
    return dict(
        collect_bounded(
            read_table(spark, data_dir, "owner_buckets"), "ranges of owners"
        )
    )
