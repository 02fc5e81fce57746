"""Forecast each game's concurrent players one week ahead."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.expressions import collection_literal
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.snapshots import daily_snapshots
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records

HORIZON_DAYS = 7

_MIN_RECORDS = 7

# Half-life of the exponentially decaying weights, measured in records.
_HALF_LIFE_RECORDS = 14


def forecast_players(daily_ccu: DataFrame, cutoff: date) -> DataFrame:
    """Return (appid, forecast_date, forecast_ccu) for the week after `cutoff`, using data up to it.

    On a log scale, the forecast is the game's level plus a weekday effect. The level is a
    recency-weighted median of the history, which is robust to outliers such as sales or outages.
    Weekday effects are pooled across games, since a few weeks is too little data to estimate them
    per game. Games with fewer than `_MIN_RECORDS` records get no forecast.
    """
    game_window = Window.partitionBy("appid")
    log_ccu = F.col("size")
    weight = F.col("weight")
    recency_rank = F.row_number().over(game_window.orderBy(F.desc("run_date")))
    history = (
        daily_ccu.filter(F.col("run_date") <= cutoff)
        .withColumns({"size": F.log1p("ccu"), "weekday": F.weekday("run_date")})
        .withColumn("weight", F.pow(0.5, recency_rank / _HALF_LIFE_RECORDS))
        .withColumn("all_weight", F.sum(weight).over(game_window))
    )
    mean = F.sum(weight * log_ccu).over(game_window) / F.col("all_weight")
    effect = F.round(F.try_divide(F.sum(weight * F.col("deviation")), F.sum(weight)), 6)
    by_weekday = (
        history.withColumn("deviation", log_ccu - mean).groupBy("weekday").agg(effect)
    )
    effects = dict(collect_bounded(by_weekday, "weekdays"))
    effect_array = collection_literal(
        [effects.get(weekday) or 0.0 for weekday in range(7)], "array<double>"
    )

    deseasonalized = log_ccu - F.get(effect_array, "weekday")
    cumulative_weight = F.sum(weight).over(
        game_window.orderBy(deseasonalized, "run_date")
    )
    weighted_median = F.min(F.when(F.col("past_half"), deseasonalized))
    levels = (
        history.withColumn("past_half", 2 * cumulative_weight >= F.col("all_weight"))
        .groupBy("appid")
        .agg(weighted_median.alias("level"), F.count("*").alias("records"))
        .filter(F.col("records") >= _MIN_RECORDS)
    )
    forecast_dates = [
        cutoff + timedelta(offset) for offset in range(1, HORIZON_DAYS + 1)
    ]
    forecast = F.expm1(F.col("level") + F.get(effect_array, F.weekday("forecast_date")))
    return levels.withColumn(
        "forecast_date", F.explode(collection_literal(forecast_dates, "array<date>"))
    ).select(
        "appid", "forecast_date", F.greatest(forecast, F.lit(0.0)).alias("forecast_ccu")
    )


def online_player_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the latest week, returning actual and forecast player counts."""
    records = read_records(spark, data_dir)
    latest_run_date = records.agg(F.max("run_date")).first()[0] or date.today()
    daily_ccu = (
        daily_snapshots(records)
        .filter(F.col("ccu") >= 0)
        .select("appid", "run_date", "ccu")
    )
    daily_ccu = materialize(daily_ccu, "player_days")
    cutoff = latest_run_date - timedelta(HORIZON_DAYS)
    actuals = daily_ccu.filter(F.col("run_date") > cutoff).toDF(
        "appid", "forecast_date", "actual_ccu"
    )
    return (
        forecast_players(daily_ccu, cutoff)
        .join(actuals, ["appid", "forecast_date"], "left")
        .select("appid", "forecast_date", "actual_ccu", "forecast_ccu")
    )
