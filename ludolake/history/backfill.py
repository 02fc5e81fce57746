"""Backfill of curated records for all runs, partitioned by run date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.snapshots import distinct_records
from ludolake.plans.curate import curate
from ludolake.sources.runs import overwrite_run_partitions
from ludolake.sources.storage import resolve_output_path
from ludolake.sources.tables import read_language_codes, read_records


def write_curated_runs(
    records: DataFrame, path: str, codes: Mapping[str, str] = presets.LANGUAGE_CODES
) -> DataFrame:
    """Curate and deduplicate records, overwrite their run partitions, and return all history."""
    curated = distinct_records(curate(records, codes))
    # Rebalance by run date to avoid small files and to split runs too large for one task.
    overwrite_run_partitions(curated.hint("rebalance", "run_date"), path)
    return records.sparkSession.read.schema(curated.schema).parquet(path)


def backfill_curated_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all stored runs, rerun the latest as a daily job would, and return the history."""
    path = resolve_output_path(spark, output_dir, "curated_history")
    records = read_records(spark, data_dir)
    codes = read_language_codes(spark, data_dir)
    history = write_curated_runs(records, path, codes)
    for latest_date in collect_run_dates(records)[-1:]:
        history = write_curated_runs(
            records.filter(F.col("run_date") == latest_date), path, codes
        )
    output_columns = [
        "appid",
        "title",
        "owners",
        "ccu",
        "price",
        "discount",
        "languagesAbbs",
    ]
    return history.select("record_id", "run_date", *output_columns)
