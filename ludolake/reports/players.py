"""Concurrent player (CCU) reports: trends, anomalies and the most-played games."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.tokens import genre_set
from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import top_n_per_group
from ludolake.operators.snapshots import (
    daily_snapshots,
    build_run_calendar,
    with_calendar,
)
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records


def get_snapshots_with_ccu(records: DataFrame) -> DataFrame:
    """Return the daily snapshots with a non-null CCU."""
    return daily_snapshots(records).filter(F.col("ccu").isNotNull())


def online_player_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's daily CCU with its change, 7-day mean, week-ago value and running peak."""
    game_window = Window.partitionBy("appid").orderBy("day")
    week_window = game_window.rangeBetween(-6, 0)
    return (
        get_snapshots_with_ccu(read_records(spark, data_dir))
        .withColumn("day", F.unix_date("run_date"))
        .select(
            "appid",
            "run_date",
            "ccu",
            (F.col("ccu") - F.lag("ccu").over(game_window)).alias("ccu_change"),
            F.avg("ccu").over(week_window).alias("mean_7d"),
            F.count("*").over(week_window).cast("int").alias("days_7d"),
            F.max("ccu").over(game_window.rangeBetween(-7, -7)).alias("week_ago_ccu"),
            F.max("ccu").over(game_window).alias("peak_so_far"),
        )
    )


def online_player_anomalies(
    spark: SparkSession, data_dir: str, min_days: int = 7, threshold: float = 6.0
) -> DataFrame:
    """Return the days on which a game's CCU is at least `threshold` MADs from its median.

    `spread` is the median absolute deviation (MAD), which is robust to the outliers being detected.
    """
    game_window = Window.partitionBy("appid")
    deviation = F.col("ccu") - F.col("median_ccu")
    scored = (
        get_snapshots_with_ccu(read_records(spark, data_dir))
        .withColumns(
            {
                "days": F.count("*").over(game_window),
                "median_ccu": F.median("ccu").over(game_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(game_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
    )
    return scored.filter(
        (F.col("days") >= min_days) & (F.abs("score") >= threshold)
    ).select("appid", "run_date", "ccu", "median_ccu", "spread", "score")


def top_games_by_genre(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top games by CCU per genre and run, with their rank in the previous run.

    The previous rank may be far outside the top N. It is computed by counting the higher-ranked
    games, which avoids ranking a whole genre.
    """
    records = read_records(spark, data_dir)
    group_keys = ["run_date", "genre"]
    snapshots = materialize(
        get_snapshots_with_ccu(records).select(
            "run_date", "appid", "title", "genre", "ccu"
        ),
        "player_days",
    )
    genre_games = snapshots.withColumn("genre", F.explode(genre_set(F.col("genre"))))
    top_games = materialize(
        top_n_per_group(genre_games, group_keys, [F.desc("ccu"), "appid"], places),
        "chart",
    )

    # Re-key each run's rows by the next run date so they join to that run's top games.
    previous_run = with_calendar(genre_games, build_run_calendar(records)).select(
        F.col("next_run_date").alias("run_date"), "genre", "appid", "ccu"
    )
    top_games_previous_ccu = previous_run.join(
        top_games, [*group_keys, "appid"], "left_semi"
    ).withColumnsRenamed({"appid": "charted_appid", "ccu": "charted_ccu"})
    ccu = F.col("ccu")
    charted_ccu = F.col("charted_ccu")
    wins_tie = (ccu == charted_ccu) & (F.col("appid") <= F.col("charted_appid"))
    previous_ranks = (
        lookup_join(previous_run, top_games_previous_ccu, group_keys)
        .filter((ccu > charted_ccu) | wins_tie)
        .groupBy(*group_keys, F.col("charted_appid").alias("appid"))
        .agg(F.count("*").alias("previous_position"))
    )
    return top_games.join(previous_ranks, [*group_keys, "appid"], "left").select(
        *group_keys,
        F.col("position").cast("long").alias("position"),
        "appid",
        "title",
        "ccu",
        "previous_position",
    )
