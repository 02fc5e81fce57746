"""Pre-aggregated metrics that dashboards can query without scanning the raw records."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import safe_divide, total
from ludolake.functions.numbers import is_on_sale, validate_owner_range, plain_decimal
from ludolake.functions.tokens import genre_set, main_genre
from ludolake.operators.keys import drop_null_keys
from ludolake.operators.snapshots import daily_snapshots
from ludolake.sources.storage import resolve_output_path, write_parquet
from ludolake.sources.tables import read_owner_ranks, read_records

_DIMENSIONS = ["main_genre", "owners", "on_sale"]

# 2**14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a per-run cube over genre, owner range and sale status.

    Rolled-up dimensions are null. Records are pre-aggregated at the finest grain, so only those
    aggregates are expanded into the eight grouping sets.
    """
    unknown = F.lit("unknown")
    owners = validate_owner_range(F.col("owners"), read_owner_ranks(spark, data_dir))
    games = daily_snapshots(read_records(spark, data_dir)).select(
        "run_date",
        F.coalesce(main_genre(F.col("genre")), unknown).alias("main_genre"),
        F.coalesce(owners, unknown).alias("owners"),
        is_on_sale(F.col("discount")).alias("on_sale"),
        "ccu",
        plain_decimal(F.col("price")).alias("price"),
    )
    base_aggregates = games.groupBy("run_date", *_DIMENSIONS).agg(
        F.count("*").alias("games"),
        total("ccu").alias("players"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("prices"),
    )
    grouping_sets = [
        ["run_date", *dimensions]
        for size in range(len(_DIMENSIONS) + 1)
        for dimensions in itertools.combinations(_DIMENSIONS, size)
    ]
    cube = base_aggregates.groupingSets(grouping_sets, "run_date", *_DIMENSIONS).agg(
        F.sum("games").alias("games"),
        F.sum("players").alias("players"),
        safe_divide(F.sum("price_sum"), F.sum("prices")).alias("mean_price"),
    )
    return write_parquet(cube, resolve_output_path(spark, output_dir, "dashboard_cube"))


def build_activity_sketches(records: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of distinct games and developers per genre and run."""
    developer = F.nullif(F.col("developer"), F.lit(""))
    return (
        drop_null_keys(records, "appid")
        .withColumn("genre", F.explode(genre_set(F.col("genre"))))
        .groupBy("genre", "run_date")
        .agg(
            F.hll_sketch_agg("appid", _SKETCH_BITS).alias("games"),
            F.hll_sketch_agg(developer, _SKETCH_BITS).alias("developers"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per genre by week (starting Monday) and all-time (null `week_start`)."""
    sketches_with_week = sketches.withColumn("week_start", F.trunc("run_date", "week"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("games", "developers")
    ]
    grouped = sketches_with_week.groupingSets(
        [["genre", "week_start"], ["genre"]], "genre", "week_start"
    )
    return grouped.agg(*estimates)


def approx_active_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist daily sketches and estimate distinct games and developers from the sketches alone."""
    sketches = build_activity_sketches(read_records(spark, data_dir))
    return estimate_active_counts(
        write_parquet(sketches, resolve_output_path(spark, output_dir, "sketches"))
    )


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 of concurrent players per run and owner range."""
    is_known_range = F.col("owners").isin(list(read_owner_ranks(spark, data_dir)))
    quantiles = F.percentile_approx(
        "ccu", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        daily_snapshots(read_records(spark, data_dir))
        .filter(F.col("ccu").isNotNull() & is_known_range)
        .groupBy("run_date", "owners")
        .agg(
            F.count("*").alias("games"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
