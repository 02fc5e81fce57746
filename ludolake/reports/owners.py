"""Reports on the distribution of games across owner ranges and transitions between ranges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.expressions import map_lookup, safe_divide, total
from ludolake.functions.numbers import (
    validate_owner_range,
    parse_owner_bounds,
    parse_percentage,
)
from ludolake.functions.tokens import normalize_studio_name
from ludolake.operators.columns import create_local_df, union_batches
from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import with_cumulative_weight
from ludolake.operators.snapshots import (
    daily_snapshots,
    game_history_window,
    latest_games,
)
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_owner_ranks, read_records


def owners_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game counts and discounts for every owner range, grouping unknown ranges under null."""
    owner_ranks = read_owner_ranks(spark, data_dir)
    games = latest_games(read_records(spark, data_dir)).select(
        "appid",
        validate_owner_range(F.col("owners"), owner_ranks).alias("owners"),
        parse_percentage(F.col("discount")).alias("discount"),
    )
    all_ranges = create_local_df(
        spark, [{"owners": label} for label in owner_ranks], "owners string"
    )
    lower_bound, upper_bound = parse_owner_bounds(F.col("owners"))
    return (
        union_batches(games, all_ranges)
        .groupBy("owners")
        .agg(
            lower_bound.alias("owners_low"),
            upper_bound.alias("owners_high"),
            F.count("appid").alias("games"),
            F.avg("discount").alias("mean_discount"),
            F.count_if(F.col("discount") > 0).alias("discounted_games"),
        )
    )


def owner_spikes(spark: SparkSession, data_dir: str, min_gain: int = 2) -> DataFrame:
    """Find jumps of at least `min_gain` owner ranges, flagging those that coincide with a giveaway."""
    history_window = game_history_window()
    rank = F.col("rank")
    giveaway_date = F.when(
        parse_percentage(F.col("discount")) == 100, F.col("run_date")
    )
    ranked_df = (
        daily_snapshots(read_records(spark, data_dir))
        .withColumn("last_giveaway", F.max(giveaway_date).over(history_window))
        .withColumn(
            "rank",
            map_lookup(F.col("owners"), read_owner_ranks(spark, data_dir), "int"),
        )
        .filter(rank.isNotNull())
    )
    previous_run_date = F.lag("run_date").over(history_window)
    transitions = ranked_df.select(
        "appid",
        "run_date",
        previous_run_date.alias("previous_run_date"),
        F.lag("owners").over(history_window).alias("owners_before"),
        F.col("owners").alias("owners_after"),
        (rank - F.lag(rank).over(history_window)).alias("buckets_gained"),
        F.coalesce(F.col("last_giveaway") >= previous_run_date, F.lit(False)).alias(
            "giveaway"
        ),
    )
    return transitions.filter(F.col("buckets_gained") >= min_gain)


def owner_bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies between owner ranges, including self-transitions."""
    transition_keys = ["from_owners", "to_owners"]
    transitions = (
        daily_snapshots(read_records(spark, data_dir))
        .filter(F.col("owners").isin(list(read_owner_ranks(spark, data_dir))))
        .withColumnRenamed("owners", "to_owners")
        .withColumn("from_owners", F.lag("to_owners").over(game_history_window()))
        .filter(F.col("from_owners").isNotNull())
    )
    total_outgoing = F.sum("steps").over(Window.partitionBy("from_owners"))
    return (
        transitions.groupBy("appid", *transition_keys)
        .count()
        .groupBy(*transition_keys)
        .agg(F.sum("count").alias("steps"), F.count("*").alias("games"))
        .withColumn("share", F.col("steps") / total_outgoing)
    )


def publisher_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all publishers by the sum of their games' owner range lower bounds.

    Ranks use cumulative counts over distinct totals to avoid sorting all publishers in one task.
    """
    owner_ranks = read_owner_ranks(spark, data_dir)
    owners_low, _ = parse_owner_bounds(
        validate_owner_range(F.col("owners"), owner_ranks)
    )
    votes = F.col("positive") + F.col("negative")
    approval_rate = safe_divide(
        F.sum(F.when(votes.isNotNull(), F.col("positive"))), F.sum(votes)
    )
    publishers = (
        latest_games(read_records(spark, data_dir))
        .groupBy(normalize_studio_name(F.col("publisher")).alias("publisher_key"))
        .agg(
            F.count("*").alias("games"),
            total(owners_low).alias("owners_low"),
            total("ccu").alias("players"),
            approval_rate.alias("approval"),
        )
        .filter(F.col("publisher_key").isNotNull())
    )
    publishers = materialize(publishers, "publishers")
    tie_counts = publishers.groupBy("owners_low").count()
    higher_ranked_count = F.col("weight_total") - F.col("weight_below") - F.col("count")
    ranks = with_cumulative_weight(tie_counts, [], "owners_low", "count").select(
        "owners_low", (higher_ranked_count + 1).alias("league_rank")
    )
    return lookup_join(publishers, ranks, ["owners_low"]).select(
        *publishers.columns, "league_rank"
    )
