"""Review approval by price state, and detection of spikes in negative reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.numbers import price_state
from ludolake.functions.times import utc_date, utc_hour
from ludolake.operators.columns import union_batches
from ludolake.operators.keys import drop_null_keys
from ludolake.operators.snapshots import get_latest_reviews
from ludolake.sources.tables import read_records, read_reviews


def votes_by_price_state(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Count votes per game and price state, as of the game's last fetch at or before each review.

    Fetches and reviews are unioned into one timeline. The state is forward-filled within one-second
    and then one-hour buckets to avoid skew, so even a burst on one game is spread over many tasks.
    Reviews that precede a bucket's first fetch are aggregated and inherit the last state from
    earlier buckets.
    """
    fetch = F.struct("record_id", price_state(F.col("discount")).alias("state"))
    fetches = drop_null_keys(records, "appid").select(
        "appid", F.col("fetched_at").alias("at"), fetch.alias("fetch")
    )
    votes = reviews.filter(F.col("voted_up").isNotNull()).select(
        "appid", F.col("created_at").alias("at"), "voted_up"
    )
    events_by_timestamp = (
        union_batches(fetches, votes)
        .groupBy("appid", "at")
        .agg(
            F.max("fetch")["state"].alias("state"),
            F.count("voted_up").alias("reviews"),
            F.count_if("voted_up").alias("positive"),
        )
    )

    vote_sums = [F.sum(name).alias(name) for name in ("reviews", "positive")]
    last_state = F.last("state", ignorenulls=True)
    timeline = events_by_timestamp
    for time_bucket in (F.unix_seconds("at"), utc_hour(F.col("at"))):
        bucket_window = Window.partitionBy("appid", "stretch").orderBy("at")
        timeline = (
            timeline.withColumn("stretch", time_bucket)
            .withColumn("state", last_state.over(bucket_window))
            .groupBy("appid", "stretch", "state")
            .agg(F.max("at").alias("at"), *vote_sums)
        )
    filled_state = last_state.over(Window.partitionBy("appid").orderBy("at"))
    return (
        timeline.withColumn("price_state", F.coalesce(filled_state, F.lit("unknown")))
        .groupBy("appid", "price_state")
        .agg(*vote_sums)
        .filter(F.col("reviews") > 0)
    )


def review_approval_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's approval rate by price state: on sale, full price or unknown."""
    reviews = get_latest_reviews(read_reviews(spark, data_dir))
    votes = votes_by_price_state(reviews, read_records(spark, data_dir))
    return votes.withColumn("approval", F.col("positive") / F.col("reviews"))


def review_waves(
    spark: SparkSession, data_dir: str, min_negative: int = 3, min_score: float = 3.0
) -> DataFrame:
    """Return the days on which a game's share of negative reviews spikes above its baseline.

    `usual_share` is the negative share on the game's other days, smoothed towards 0.5 when those
    have few votes. `score` is the z-score of the day's negative count against that baseline.
    """
    voted_up = F.col("voted_up")
    game_window = Window.partitionBy("appid")
    daily_votes = (
        get_latest_reviews(read_reviews(spark, data_dir))
        .filter(voted_up.isNotNull())
        .groupBy("appid", utc_date(F.col("created_at")).alias("review_date"))
        .agg(F.count("*").alias("votes"), F.count_if(~voted_up).alias("negative"))
    )
    votes = F.col("votes")
    negative = F.col("negative")
    baseline = F.col("usual_share")
    other_votes, other_negative = (
        F.sum(count).over(game_window) - count for count in (votes, negative)
    )
    return (
        daily_votes.withColumn("usual_share", (other_negative + 1) / (other_votes + 2))
        .withColumn(
            "score",
            (negative - votes * baseline) / F.sqrt(votes * baseline * (1 - baseline)),
        )
        .filter((negative >= min_negative) & (F.col("score") >= min_score))
    )
