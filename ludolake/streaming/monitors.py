"""Streaming monitors for API health and data quality."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.functions.times import hours_between, utc_hour
from ludolake.operators.balance import deduplicate_stream
from ludolake.quality.fetches import THROTTLED
from ludolake.quality.rules import standard_rules
from ludolake.sources.http import is_usable
from ludolake.sources.storage import make_scratch_path
from ludolake.sources.tables import read_owner_ranks
from ludolake.streaming.base import AggregateJob

# Maps the column checked by each standard rule to its violation count column.
_VIOLATIONS = {
    "appid": "null_appids",
    "discount": "bad_discounts",
    "owners": "bad_owners",
}

_LATE_HOURS = 1


class FetchHealth(AggregateJob):
    """Tracks failures, throttling and latency over 15-minute windows sliding every 5 minutes."""

    source = "api_responses"
    columns = ("response_id", "fetched_at", "elapsed_ms", "status", "body")
    arrival = "fetched_at"
    keys = ("period_start",)

    def prepare(self, df: DataFrame) -> DataFrame:
        # Validate and drop the response body first to avoid shuffling it.
        flagged_df = df.select(
            "response_id",
            "fetched_at",
            "elapsed_ms",
            "status",
            is_usable().alias("usable"),
        )
        responses_df = deduplicate_stream(flagged_df, "response_id")
        failure_count = F.count_if(~F.col("usable"))
        metrics_df = responses_df.groupBy(
            F.window("fetched_at", "15 minutes", "5 minutes")
        ).agg(
            F.count("*").alias("responses"),
            failure_count.alias("failures"),
            F.count_if(F.col("status") == THROTTLED).alias("throttled"),
            (failure_count / F.count("*")).alias("failure_share"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        return metrics_df.select(
            F.col("window.start").alias("period_start"), *metrics_df.columns[1:]
        )


class QualityMonitor(AggregateJob):
    """Counts violations of the standard rules per fetch hour, including late-arriving records."""

    source = "game_records"
    columns = ("record_id", "fetched_at", "arrived_at", "appid", "discount", "owners")
    keys = ("hour_start",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        owner_labels: Iterable[str] = presets.OWNER_LABELS,
    ):
        self.rules = standard_rules(owner_labels)
        super().__init__(spark, path)

    def prepare(self, df: DataFrame) -> DataFrame:
        fetched_at = F.col("fetched_at")
        flagged_df = df.select(
            "record_id",
            utc_hour(fetched_at).alias("hour_start"),
            (hours_between(fetched_at, F.col("arrived_at")) > _LATE_HOURS).alias(
                "is_late"
            ),
            *[rule.is_broken(df).alias(rule.column) for rule in self.rules],
        )
        return (
            deduplicate_stream(flagged_df, "record_id")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("records"),
                *[
                    F.count_if(flag).alias(metric)
                    for flag, metric in _VIOLATIONS.items()
                ],
                (~F.bool_or(F.greatest(*_VIOLATIONS))).alias("success"),
                F.count_if("is_late").alias("late_records"),
            )
        )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay API responses through `FetchHealth` and return one row per sliding window."""
    return FetchHealth(spark, make_scratch_path(spark, "fetch_health")).replay(data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored records through `QualityMonitor` and return one row per hour."""
    owner_labels = read_owner_ranks(spark, data_dir)
    return QualityMonitor(
        spark, make_scratch_path(spark, "quality_monitor"), owner_labels
    ).replay(data_dir)
