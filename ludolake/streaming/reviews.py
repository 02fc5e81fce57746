"""Incremental daily review counts that account for edited reviews."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import safe_divide, total
from ludolake.functions.times import utc_date
from ludolake.operators.columns import union_batches
from ludolake.schemas import BOOLEAN, DATE, LONG, TIMESTAMP, struct
from ludolake.sources.batches import BatchLog, MergeTable
from ludolake.sources.storage import make_scratch_path
from ludolake.streaming.base import StreamJob

_DAILY_KEY_FIELDS = {"appid": LONG, "review_date": DATE}

# Field order matters: versions are compared as structs, so the maximum is the latest version.
_VERSION_FIELDS = {
    "updated_at": TIMESTAMP,
    **_DAILY_KEY_FIELDS,
    "voted_up": BOOLEAN,
    "is_edited": BOOLEAN,
}

_COUNT_FIELDS = {"reviews": LONG, "positive": LONG, "negative": LONG, "edited": LONG}


def _with_sign(version_col: str, sign: int) -> Column:
    return F.when(
        F.col(version_col).isNotNull(),
        F.col(version_col).withField("sign", F.lit(sign)),
    )


def compute_count_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute daily count deltas from incoming and existing versions of the same reviews."""
    version = F.struct(*_VERSION_FIELDS)
    sign = F.col("sign")
    voted_up = F.col("voted_up")
    existing_version = F.when(F.col("is_known"), version)
    signed_versions = F.array_compact(
        F.array(_with_sign("new", 1), _with_sign("old", -1))
    )
    return (
        union_batches(incoming_df, existing_df.withColumn("is_known", F.lit(True)))
        .groupBy("review_id")
        .agg(F.max(version).alias("new"), F.max(existing_version).alias("old"))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(F.inline(signed_versions))
        .groupBy(*_DAILY_KEY_FIELDS)
        .agg(
            F.sum(sign).alias("reviews"),
            total(F.when(voted_up, sign)).alias("positive"),
            total(F.when(~voted_up, sign)).alias("negative"),
            total(F.when(F.col("is_edited"), sign)).alias("edited"),
        )
    )


class ReviewScores(StreamJob):
    """Counts reviews and votes per game and creation date, using each review's latest version.

    When a newer version of a review arrives, the previous version is retracted and the new one
    added, so daily counts are updated incrementally rather than recomputed.
    """

    source = "game_reviews"
    columns = ("review_id", "appid", "created_at", "updated_at", "voted_up")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        version_schema = struct({"review_id": LONG} | _VERSION_FIELDS)
        self._versions = BatchLog(
            spark, join(path, "versions"), version_schema, sort_by="review_id"
        )
        daily_schema = struct(_DAILY_KEY_FIELDS | _COUNT_FIELDS)
        self._changes = BatchLog(
            spark, join(path, "changes"), daily_schema, compact_after=None
        )
        self._counts = MergeTable(
            spark,
            join(path, "counts"),
            daily_schema,
            list(_DAILY_KEY_FIELDS),
            sort_by="appid",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        created_at = F.col("created_at")
        return df.withColumns(
            {
                "review_date": utc_date(created_at),
                "is_edited": F.col("updated_at") > created_at,
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._versions.append(batch_id, batch_df)
        incoming_df = self._versions.read_batch(batch_id)
        existing_df = self._versions.read(
            before=batch_id, only=incoming_df.select("review_id")
        )

        self._changes.append(batch_id, compute_count_deltas(incoming_df, existing_df))
        deltas_df = self._changes.read_batch(batch_id)
        old_counts_df = self._counts.read(
            before=batch_id, only=deltas_df.select(*_DAILY_KEY_FIELDS)
        )
        count_exprs = [
            (deltas_df[name] + F.coalesce(old_counts_df[name], F.lit(0))).alias(name)
            for name in _COUNT_FIELDS
        ]
        new_counts_df = deltas_df.join(
            old_counts_df, list(_DAILY_KEY_FIELDS), "left"
        ).select(*_DAILY_KEY_FIELDS, *count_exprs)
        self._counts.merge(batch_id, new_counts_df, removed=F.col("reviews") == 0)

    def read(self) -> DataFrame:
        total_votes = F.col("positive") + F.col("negative")
        return self._counts.read().withColumn(
            "approval", safe_divide("positive", total_votes)
        )


def stream_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored review versions through `ReviewScores` and return one row per game and day."""
    return ReviewScores(spark, make_scratch_path(spark, "review_scores")).replay(
        data_dir
    )
