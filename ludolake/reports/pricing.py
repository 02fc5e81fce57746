"""Price and discount reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import safe_divide
from ludolake.functions.numbers import parse_percentage, plain_decimal
from ludolake.functions.tokens import genre_set
from ludolake.operators.ranking import with_cumulative_weight
from ludolake.operators.snapshots import (
    daily_snapshots,
    game_history_window,
    latest_games,
)
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def discount_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each game's consecutive on-sale snapshots into campaigns, whatever the discount."""
    history_window = game_history_window()
    on_sale = F.coalesce(F.col("percent") > 0, F.lit(False))
    snapshots = (
        daily_snapshots(read_records(spark, data_dir))
        .withColumn("percent", parse_percentage(F.col("discount")))
        .withColumns(
            {
                "campaign": F.count_if(~on_sale).over(history_window),
                "is_newest": F.lead("run_date").over(history_window).isNull(),
            }
        )
    )
    return (
        snapshots.filter(on_sale)
        .groupBy("appid", "campaign")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            F.count("*").alias("records"),
            F.max("percent").alias("max_discount"),
            F.min(plain_decimal(F.col("price"))).alias("min_price"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .drop("campaign")
    )


def discount_player_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean CCU on sale days and full-price days for each game that has both."""
    percent, ccu = F.col("percent"), F.col("ccu")
    on_sale, at_full_price = percent > 0, percent == 0
    return (
        daily_snapshots(read_records(spark, data_dir))
        .filter(ccu.isNotNull())
        .withColumn("percent", parse_percentage(F.col("discount")))
        .groupBy("appid")
        .agg(
            F.count_if(on_sale).alias("sale_days"),
            F.count_if(at_full_price).alias("regular_days"),
            F.avg(F.when(on_sale, percent)).alias("mean_discount"),
            F.avg(F.when(on_sale, ccu)).alias("sale_ccu"),
            F.avg(F.when(at_full_price, ccu)).alias("regular_ccu"),
        )
        .filter((F.col("sale_days") > 0) & (F.col("regular_days") > 0))
        .withColumn("uplift", safe_divide("sale_ccu", "regular_ccu"))
    )


def _weighted_quantile(quantile: float) -> Column:
    """Return the interpolated price quantile, weighting each row by its `paid` game count."""
    target_index = (F.col("weight_total") - 1) * quantile
    weight_below = F.col("weight_below")
    paid = F.col("paid")

    def price_at(index: Column) -> Column:
        return F.max(
            F.when(
                (weight_below <= index) & (index < weight_below + paid), F.col("price")
            )
        )

    lower = price_at(F.floor(target_index))
    upper = price_at(F.ceil(target_index))
    return lower + (upper - lower) * F.max(target_index - F.floor(target_index))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of free games and the exact list price quartiles of its paid games.

    Games are pre-aggregated by price, so no single task holds all of a genre's games.
    """
    price, games = F.col("price"), F.col("games")
    price_counts = (
        latest_games(read_records(spark, data_dir))
        .select(
            plain_decimal(F.col("list_price")).alias("price"),
            F.explode(genre_set(F.col("genre"))).alias("genre"),
        )
        .filter(price >= 0)
        .groupBy("genre", "price")
        .agg(F.count("*").alias("games"))
        .withColumn("paid", F.when(price > 0, games).otherwise(0))
    )
    return (
        with_cumulative_weight(
            materialize(price_counts, "prices"), ["genre"], "price", "paid"
        )
        .groupBy("genre")
        .agg(
            F.sum(games).alias("games"),
            (F.sum(games - F.col("paid")) / F.sum(games)).alias("free_share"),
            *[
                _weighted_quantile(quantile).alias(name)
                for name, quantile in _QUARTILES.items()
            ],
        )
    )
