"""Match listed games to their detail responses, regardless of arrival order."""

from collections.abc import Collection
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.functions.json_text import object_values, parse_record
from ludolake.functions.times import hours_between
from ludolake.functions.urls import is_detail_url, requested_appid
from ludolake.operators.joins import lookup_join
from ludolake.operators.keys import drop_null_keys, exclude_keys
from ludolake.schemas import BOOLEAN, DATE, LONG, TIMESTAMP, build_record_schema, struct
from ludolake.sources.http import is_usable
from ludolake.sources.batches import BatchLog, MergeTable
from ludolake.sources.storage import make_scratch_path
from ludolake.streaming.base import StreamJob

_GAME_KEY_FIELDS = {"run_date": DATE, "appid": LONG}


class DetailMatcher(StreamJob):
    """Matches listed games to detail responses, flagging those with none in `deadline_hours`.

    A stream-stream join could only emit unmatched games by using a watermark, which drops late
    rows. Instead, this job retains all listing and detail events and rematches each batch's games.
    """

    source = "api_responses"
    columns = ("run_date", "url", "fetched_at", "status", "body")
    arrival = "fetched_at"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline_hours: float = 6,
        prefix: str = presets.DETAIL_PREFIX,
        excluded: Collection[int] = presets.EXCLUDED_APPIDS,
    ):
        super().__init__(spark, path)
        self.deadline_hours = deadline_hours
        self.prefix = prefix
        self.excluded = excluded
        event_fields = {"fetched_at": TIMESTAMP, "is_detail": BOOLEAN}
        match_fields = {
            "listed_at": TIMESTAMP,
            "detailed_at": TIMESTAMP,
            "overdue": BOOLEAN,
        }
        event_schema = struct(_GAME_KEY_FIELDS | event_fields)
        self._sightings = BatchLog(
            spark, join(path, "sightings"), event_schema, sort_by="appid"
        )
        self._matches = MergeTable(
            spark,
            join(path, "matches"),
            struct(_GAME_KEY_FIELDS | match_fields),
            list(_GAME_KEY_FIELDS),
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        url, is_detail = F.col("url"), F.col("is_detail")
        detail_appids = F.array(requested_appid(url, self.prefix))
        listed_appids = F.transform(
            object_values(F.col("body")),
            lambda record: parse_record(record, build_record_schema("appid"))["appid"],
        )
        events_df = (
            df.filter(is_usable())
            .withColumn("is_detail", is_detail_url(url))
            .withColumn(
                "appid",
                F.explode(F.when(is_detail, detail_appids).otherwise(listed_appids)),
            )
            .select(*_GAME_KEY_FIELDS, "fetched_at", is_detail)
        )
        return exclude_keys(drop_null_keys(events_df, "appid"), "appid", self.excluded)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sightings.append(batch_id, batch_df)
        game_keys_df = self._sightings.read_batch(batch_id).select(*_GAME_KEY_FIELDS)
        min_run_date = game_keys_df.agg(F.min("run_date")).first()[0]
        events_df = self._sightings.read(before=batch_id + 1, only=game_keys_df)
        recent_df = events_df.filter(F.col("run_date") >= F.lit(min_run_date))

        is_detail = F.col("is_detail")
        fetched_at = F.col("fetched_at")
        listings_df = (
            recent_df.filter(~is_detail)
            .groupBy(*_GAME_KEY_FIELDS)
            .agg(F.min(fetched_at).alias("listed_at"))
        )
        within_deadline = hours_between(F.col("listed_at"), fetched_at).between(
            0, self.deadline_hours
        )
        detailed_at = F.min(F.when(is_detail & within_deadline, fetched_at))
        matches_df = (
            lookup_join(recent_df, listings_df, list(_GAME_KEY_FIELDS))
            .groupBy(*_GAME_KEY_FIELDS, "listed_at")
            .agg(
                detailed_at.alias("detailed_at"), detailed_at.isNull().alias("overdue")
            )
        )
        self._matches.merge(batch_id, matches_df)

    def read(self) -> DataFrame:
        return self._matches.read()


def stream_listing_detail_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay API responses through `DetailMatcher` and return one row per run and listed game."""
    return DetailMatcher(spark, make_scratch_path(spark, "detail_match")).replay(
        data_dir
    )
