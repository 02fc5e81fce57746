"""Daily vote deltas per game, derived from cumulative totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.snapshots import daily_snapshots, game_history_window
from ludolake.sources.tables import read_records

_VOTE_COLUMNS = "positive", "negative"


def daily_vote_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's new votes per calendar day, distributed evenly across gaps in the feed.

    Snapshots with a null or negative total are skipped. A decreasing total yields negative deltas,
    so a game's deltas always sum to its last total minus its first.
    """
    has_valid_totals = (F.col("positive") >= 0) & (F.col("negative") >= 0)
    previous_snapshot = F.lag(F.struct("run_date", *_VOTE_COLUMNS)).over(
        game_history_window()
    )
    snapshots = daily_snapshots(read_records(spark, data_dir))
    snapshot_pairs = snapshots.filter(has_valid_totals).withColumn(
        "earlier", previous_snapshot
    )
    span_days = F.datediff("run_date", "earlier.run_date")
    return snapshot_pairs.filter(F.col("earlier").isNotNull()).select(
        "appid",
        F.explode(F.sequence(F.date_add("earlier.run_date", 1), "run_date")).alias(
            "vote_date"
        ),
        span_days.alias("span_days"),
        *(
            ((F.col(name) - F.col("earlier")[name]) / span_days).alias(f"new_{name}")
            for name in _VOTE_COLUMNS
        ),
    )
