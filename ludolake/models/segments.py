"""Cluster games into market segments by players, votes, playtime and price."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.numbers import log_size, plain_decimal
from ludolake.operators.snapshots import latest_games
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def segment_rows(
    df: DataFrame, feature_cols: Sequence[str], segments: int, seed: int = 0
) -> DataFrame:
    """Run k-means on standardized features, adding `segment` and the `distance` to its centroid.

    Features must be non-null. If all features are constant, every row gets the same segment. `df`
    is scanned several times, so it should be materialized.
    """
    stats = df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols]
    ).first()
    standardized = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_cols, stats, strict=True)
        if stddev is not None and stddev > _MIN_STDDEV
    }
    if not standardized:
        return df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    scaled_df = df.withColumns(dict.fromkeys(feature_cols, F.lit(0.0)) | standardized)
    scaled_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=40, tol=5e-3, predictionCol="segment"
    )
    clustered_df = kmeans.fit(scaled_df).transform(scaled_df).drop("features")

    # The model's centroids lag one iteration behind the assignments, so recompute them.
    centroids = clustered_df.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in feature_cols]
    )
    squared_diffs = [
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in feature_cols
    ]
    return clustered_df.join(F.broadcast(centroids), "segment").select(
        *df.columns, "segment", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def game_segments(spark: SparkSession, data_dir: str, segments: int = 8) -> DataFrame:
    """Return each game's segment by players, votes, playtime and price, with centroid distance."""
    metrics = {
        "players": F.col("ccu"),
        "votes": F.col("positive").cast("double") + F.col("negative"),
        "playtime": F.col("playtime"),
        "price": plain_decimal(F.col("price")),
    }
    games = latest_games(read_records(spark, data_dir)).select(
        "appid", *[log_size(metric).alias(name) for name, metric in metrics.items()]
    )
    segmented = segment_rows(
        materialize(games.dropna(), "game_figures"), list(metrics), segments
    )
    return segmented.select("appid", "segment", "distance")
