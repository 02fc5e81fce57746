"""Full refresh of the warehouse table from the latest curated snapshot."""

from collections.abc import Mapping
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.operators.bounded import collect_run_dates
from ludolake.plans.curate import curate
from ludolake.schemas import CURATED_FIELDS, DATE, LONG, struct
from ludolake.sources.storage import resolve_output_path, write_parquet
from ludolake.sources.tables import read_language_codes, read_records
from ludolake.sources.versions import VersionedTable
from ludolake.sources.warehouse import WarehouseTable, refresh_table

SNAPSHOT_SCHEMA = struct({"record_id": LONG, "run_date": DATE, **CURATED_FIELDS})


def load_snapshot(
    snapshot: DataFrame,
    parquet_path: str,
    table: WarehouseTable,
    codes: Mapping[str, str] = presets.LANGUAGE_CODES,
) -> None:
    """Curate one run's records to Parquet, then overwrite the table with the result."""
    write_parquet(curate(snapshot, codes), parquet_path)
    refresh_table(snapshot.sparkSession, parquet_path, table)


def reload_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the last two runs in order without validation and return the table (latest run only)."""
    root = resolve_output_path(spark, output_dir, "warehouse")
    records = read_records(spark, data_dir)
    codes = read_language_codes(spark, data_dir)
    table = VersionedTable.new(spark, "games", SNAPSHOT_SCHEMA, root)
    for run_date in collect_run_dates(records)[-2:]:
        snapshot = records.filter(F.col("run_date") == run_date)
        load_snapshot(snapshot, join(root, "curated"), table, codes)
    return table.read()
