"""Streaming jobs over game records, which may arrive out of order."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.numbers import plain_decimal
from ludolake.operators.balance import deduplicate_stream
from ludolake.operators.joins import lookup_join
from ludolake.operators.keys import drop_null_keys
from ludolake.operators.sequences import with_previous_value
from ludolake.schemas import BOOLEAN, DOUBLE, LONG, TIMESTAMP, struct
from ludolake.sources.batches import BatchLog, MergeTable
from ludolake.sources.storage import make_scratch_path
from ludolake.streaming.base import AggregateJob, StreamJob

_FETCH_FIELDS = {"record_id": LONG, "appid": LONG, "fetched_at": TIMESTAMP}


class GameState(AggregateJob):
    """Tracks each game's latest values, fetch count and peak concurrent users."""

    source = "game_records"
    columns = (*_FETCH_FIELDS, "owners", "price", "discount", "ccu")
    keys = ("appid",)

    def prepare(self, df: DataFrame) -> DataFrame:
        value_columns = ["record_id", "owners", "price", "discount", "ccu"]
        ccu = F.col("ccu")
        latest = F.max(F.struct("fetched_at", *value_columns))
        tiebreaker = (-F.unix_micros("fetched_at")).alias("earliness")
        peak = F.max(F.when(ccu.isNotNull(), F.struct(ccu, tiebreaker)))
        return (
            deduplicate_stream(drop_null_keys(df, "appid"), "record_id")
            .groupBy("appid")
            .agg(
                *[latest[name].alias(name) for name in value_columns],
                F.count("*").alias("fetches"),
                peak["ccu"].alias("peak_ccu"),
                F.timestamp_micros(-peak["earliness"]).alias("peak_at"),
            )
        )


def detect_price_drops(prices_df: DataFrame) -> DataFrame:
    """Return fetches priced below the game's previous fetch. Expects deduplicated input."""
    lagged_df = with_previous_value(
        prices_df, "appid", ["fetched_at", "record_id"], "price", "old_price"
    )
    price = F.col("price")
    return lagged_df.filter(price < F.col("old_price")).select(
        *_FETCH_FIELDS,
        "old_price",
        price.alias("new_price"),
        (price == 0).alias("giveaway"),
    )


class PriceAlerts(StreamJob):
    """Emits an alert for each price drop, and updates or retracts it when late records arrive.

    The full price history is retained. Each batch recomputes alerts for the games it contains,
    starting at each game's earliest fetch in the batch, and writes only the alerts that changed.
    """

    source = "game_records"
    columns = (*_FETCH_FIELDS, "price")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        alert_fields = {"old_price": DOUBLE, "new_price": DOUBLE, "giveaway": BOOLEAN}
        price_schema = struct(_FETCH_FIELDS | {"price": DOUBLE})
        alert_schema = struct(_FETCH_FIELDS | alert_fields)
        self._prices = BatchLog(
            spark, join(path, "prices"), price_schema, sort_by="appid"
        )
        self._alerts = MergeTable(
            spark, join(path, "alerts"), alert_schema, ["record_id"], sort_by="appid"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("price", plain_decimal(F.col("price"))).dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._prices.append(batch_id, batch_df)
        incoming_df = self._prices.read_batch(batch_id)
        game_keys_df = incoming_df.select("appid")
        earliest_fetch_df = incoming_df.groupBy("appid").agg(
            F.min("fetched_at").alias("since")
        )
        needs_recompute = F.col("fetched_at") >= F.col("since")

        # Deduplicate by record_id, and keep only each game's latest price from before `since`.
        prices_df = (
            lookup_join(
                self._prices.read(before=batch_id + 1, only=game_keys_df),
                earliest_fetch_df,
                ["appid"],
            )
            .groupBy(
                "appid", F.when(needs_recompute, F.col("record_id")).alias("fetch")
            )
            .agg(F.max(F.struct("fetched_at", "record_id", "price")).alias("last"))
            .select("appid", "last.*")
        )
        existing_df = self._alerts.read(before=batch_id, only=game_keys_df)
        existing_df = lookup_join(existing_df, earliest_fetch_df, ["appid"]).filter(
            needs_recompute
        )
        self._alerts.replace(batch_id, existing_df, detect_price_drops(prices_df))

    def read(self) -> DataFrame:
        return self._alerts.read()


def stream_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored records through `GameState` and return one row per game."""
    return GameState(spark, make_scratch_path(spark, "game_state")).replay(data_dir)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored records through `PriceAlerts` and return one row per unretracted alert."""
    return PriceAlerts(spark, make_scratch_path(spark, "price_alerts")).replay(data_dir)
