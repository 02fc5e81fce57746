"""Table of the latest record per game, maintained by incremental upserts instead of reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.keys import drop_null_keys
from ludolake.schemas import DATE, LONG, TIMESTAMP, get_api_field_types, struct
from ludolake.sources.arrivals import split_into_batches
from ludolake.sources.batches import MergeTable
from ludolake.sources.storage import make_scratch_path
from ludolake.sources.tables import read_records

# Field order matters: structs compare field by field, so the greater record is the later fetch.
_LATEST_RECORD_FIELDS = {
    "fetched_at": TIMESTAMP,
    "record_id": LONG,
    "run_date": DATE,
    **get_api_field_types("title", "owners", "ccu", "price", "discount"),
}


class CurrentGames:
    """Current-state table with one row per game.

    Late-arriving and duplicate records never overwrite newer ones, and rows are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(
            {"appid": LONG, **_LATEST_RECORD_FIELDS, "first_run_date": DATE}
        )
        self._table = MergeTable(spark, path, schema, keys=["appid"], sort_by="appid")

    def merge(self, batch_id: int, records: DataFrame) -> None:
        """Upsert a batch, inserting new games and updating existing games that changed."""
        record = F.struct(*_LATEST_RECORD_FIELDS)
        incoming = (
            drop_null_keys(records, "appid")
            .groupBy("appid")
            .agg(F.max(record).alias("new"), F.min("run_date").alias("new_first"))
        )
        existing = self._table.read(
            before=batch_id, only=records.select("appid")
        ).select(
            "appid", record.alias("old"), F.col("first_run_date").alias("old_first")
        )
        old = F.col("old")
        is_changed = (
            old.isNull()
            | (F.col("new") > old)
            | (F.col("new_first") < F.col("old_first"))
        )
        merged = (
            incoming.join(existing, "appid", "left")
            .filter(is_changed)
            .select(
                "appid",
                F.greatest("new", "old").alias("latest"),
                F.least("new_first", "old_first").alias("first_run_date"),
            )
        )
        self._table.merge(
            batch_id, merged.select("appid", "latest.*", "first_run_date")
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read().drop("fetched_at")


def upsert_current_games(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the stored records into a new table in arrival order, and return its contents."""
    table = CurrentGames(spark, make_scratch_path(spark, "current_games"))
    records = read_records(spark, data_dir)
    for batch_id, batch in enumerate(
        split_into_batches(records, F.col("arrived_at"), batches)
    ):
        table.merge(batch_id, batch)
    return table.read()
