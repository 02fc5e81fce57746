"""Estimate a game's owner-count bucket from its votes, players, playtime and price."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import map_lookup
from ludolake.functions.numbers import log_size, plain_decimal
from ludolake.models.evaluation import is_held_out
from ludolake.operators.snapshots import latest_games
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_owner_ranks, read_records


def _build_features() -> Column:
    """Build a feature vector of each input's log, squared log and missing-value indicator."""
    positive = F.col("positive").cast("double")
    negative = F.col("negative").cast("double")
    inputs = [
        positive,
        negative,
        positive + negative,
        *map(F.col, ("ccu", "playtime", "price")),
    ]
    features = []
    for log_value in map(log_size, inputs):
        imputed = F.coalesce(log_value, F.lit(0.0))
        features += [imputed, imputed * imputed, log_value.isNull().cast("double")]
    return array_to_vector(F.array(*features))


def estimate_ranks(games: DataFrame, max_rank: int) -> DataFrame:
    """Add `predicted_rank`, training on games that have a `bucket_rank` and are not `held_out`.

    Owner buckets grow roughly geometrically, so the rank is nearly linear in the log features and
    least squares can fit it in one pass. Predicts 0 if there is no training data.
    """
    features_df = games.withColumn("features", _build_features())
    train_df = features_df.filter(~F.col("held_out") & F.col("bucket_rank").isNotNull())
    if train_df.isEmpty():
        return games.withColumn("predicted_rank", F.lit(0.0))
    model = LinearRegression(
        labelCol="bucket_rank", solver="normal", regParam=1e-3
    ).fit(train_df)
    clipped_rank = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(float(max_rank)))
    return model.transform(features_df).select(
        *games.columns, clipped_rank.alias("predicted_rank")
    )


def owners_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's reported and predicted owner rank, for imputation or validation."""
    ranks = read_owner_ranks(spark, data_dir)
    games = latest_games(read_records(spark, data_dir)).select(
        "appid",
        is_held_out("appid").alias("held_out"),
        map_lookup(F.col("owners"), ranks, "int").alias("bucket_rank"),
        "positive",
        "negative",
        "ccu",
        "playtime",
        plain_decimal(F.col("price")).alias("price"),
    )
    predictions = estimate_ranks(
        materialize(games, "games"), max(ranks.values(), default=0)
    )
    return predictions.select("appid", "held_out", "bucket_rank", "predicted_rank")
