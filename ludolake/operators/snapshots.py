"""Deduplicated, per-run and latest-state views of the log of fetched records.

Every reduction here is partially applied before its shuffle. After `daily_snapshots`, a game has at
most one row per run, so per-game windows are bounded by the number of run dates, not by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ludolake.operators.keys import drop_null_keys
from ludolake.operators.ranking import first_row_per_group


def get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched record for each group."""
    return first_row_per_group(
        records, keys, [F.desc("fetched_at"), F.desc("record_id")]
    )


def latest_games(records: DataFrame) -> DataFrame:
    """Return the latest record for each game, dropping records with a null `appid`."""
    return get_latest_records(drop_null_keys(records, "appid"), ["appid"])


def daily_snapshots(records: DataFrame) -> DataFrame:
    """Return the latest record for each game and run, dropping records with a null `appid`."""
    return get_latest_records(drop_null_keys(records, "appid"), ["appid", "run_date"])


def distinct_records(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by `record_id`."""
    return first_row_per_group(records, ["record_id"], ["record_id"])


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review."""
    return first_row_per_group(reviews, ["review_id"], [F.desc("updated_at")])


def game_history_window() -> WindowSpec:
    """Return a window over each game's daily snapshots, oldest first."""
    return Window.partitionBy("appid").orderBy("run_date")


def with_run_sequence(runs_df: DataFrame) -> DataFrame:
    """Add zero-based `run_no`, total `runs`, and the `previous`, `next` and `newest` row structs.

    `runs_df` must have one row per `run_date`, so its size is bounded by the number of days.
    """
    value_cols = [name for name in runs_df.columns if name != "run_date"]
    sorted_runs = F.sort_array(F.collect_list(F.struct("run_date", *value_cols)))
    run_index = F.col("pos")
    run_count = F.size("ordered")
    return (
        runs_df.agg(sorted_runs.alias("ordered"))
        .select("ordered", F.posexplode("ordered"))
        .select(
            "col.*",
            run_index.alias("run_no"),
            run_count.alias("runs"),
            F.get("ordered", run_index - 1).alias("previous"),
            F.get("ordered", run_index + 1).alias("next"),
            F.get("ordered", run_count - 1).alias("newest"),
        )
    )


def build_run_calendar(records: DataFrame) -> DataFrame:
    """Return each run's number and adjacent run dates. Days without a run do not count as gaps."""
    return with_run_sequence(records.select("run_date").distinct()).select(
        "run_date",
        "run_no",
        "runs",
        F.col("previous.run_date").alias("previous_run_date"),
        F.col("next.run_date").alias("next_run_date"),
        F.col("newest.run_date").alias("newest_run_date"),
    )


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join `calendar` on `run_date`, broadcasting it since it has at most one row per day."""
    return df.join(F.broadcast(calendar), "run_date")
