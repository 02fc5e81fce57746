"""Snapshot-level audits for issues that row-level rules cannot detect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.times import utc_date
from ludolake.operators.columns import matching_condition_names
from ludolake.operators.keys import drop_null_keys
from ludolake.operators.snapshots import (
    daily_snapshots,
    game_history_window,
    with_run_sequence,
    build_run_calendar,
    with_calendar,
)
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records

_CONFLICT_COLUMNS = ["ccu", "discount", "languages", "owners", "price", "title"]


def _has_conflicting_values(column_name: str) -> Column:
    is_partially_null = F.count(column_name).between(1, F.count("*") - 1)
    return is_partially_null | (F.min(column_name) != F.max(column_name))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (`run_date`, `appid`) keys and the columns with conflicting values.

    Multiple rows from one fetch indicate duplicate delivery; separate fetches may conflict.
    """
    key_columns = ["run_date", "appid"]
    records = drop_null_keys(read_records(spark, data_dir), "appid")
    fetches = records.groupBy(
        *key_columns, "fetched_at", "record_id", *_CONFLICT_COLUMNS
    ).count()
    conflicts = matching_condition_names(
        {name: _has_conflicting_values(name) for name in _CONFLICT_COLUMNS}
    )
    return (
        fetches.groupBy(*key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("fetches"),
            conflicts.alias("conflicting_columns"),
            F.max(F.struct("fetched_at", "record_id"))["record_id"].alias(
                "latest_record_id"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def run_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and owner distribution of consecutive runs to detect incomplete runs.

    `owners_shift` is the total variation distance between the two distributions, from 0 to 1.
    """
    snapshots = daily_snapshots(read_records(spark, data_dir))
    owner_distribution = materialize(
        snapshots.groupBy("run_date", "owners").count(), "owners_mix"
    )
    runs = with_run_sequence(
        owner_distribution.groupBy("run_date").agg(F.sum("count").alias("games"))
    )

    # Emit each share for its own run and its negation for the next, so summing gives the delta.
    share = F.col("count") / F.col("games")
    signed_shares = F.array(
        F.struct(F.col("run_date").alias("run"), share.alias("share")),
        F.struct(F.col("next.run_date").alias("run"), (-share).alias("share")),
    )
    drift_df = (
        with_calendar(owner_distribution, runs)
        .select("owners", F.inline(signed_shares))
        .groupBy(F.col("run").alias("run_date"), "owners")
        .agg(F.abs(F.sum("share")).alias("difference"))
        .groupBy("run_date")
        .agg(F.least(F.sum("difference") / 2, F.lit(1.0)).alias("shift"))
    )
    return with_calendar(drift_df, runs).select(
        "run_date",
        "games",
        F.col("previous.run_date").alias("previous_run_date"),
        (F.col("games") / F.col("previous.games")).alias("size_ratio"),
        F.when(F.col("run_no") > 0, F.col("shift")).alias("owners_shift"),
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs missing a previously seen game, and the run where it reappears, if any."""
    records = read_records(spark, data_dir)
    game_runs = drop_null_keys(records, "appid").select("appid", "run_date").distinct()

    def get_next_value(column_name: str) -> Column:
        return F.lead(column_name).over(game_history_window())

    missed_runs = (
        F.coalesce(get_next_value("run_no"), F.col("runs")) - F.col("run_no") - 1
    )
    gaps = with_calendar(game_runs, build_run_calendar(records)).select(
        "appid",
        F.col("next_run_date").alias("first_missing"),
        F.coalesce(get_next_value("previous_run_date"), F.col("newest_run_date")).alias(
            "last_missing"
        ),
        missed_runs.cast("long").alias("missed_runs"),
        get_next_value("run_date").alias("returned_on"),
    )
    return gaps.filter(F.col("missed_runs") > 0)


def run_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative share of records by days late, to show when a run is complete."""
    days_late = F.datediff(utc_date(F.col("arrived_at")), "run_date")
    arrivals = (
        read_records(spark, data_dir)
        .select(
            "record_id", "run_date", F.greatest(days_late, F.lit(0)).alias("days_late")
        )
        .distinct()
        .groupBy("run_date", "days_late")
        .agg(F.count("*").alias("records"))
    )
    run_window = Window.partitionBy("run_date")
    cumulative_count = F.sum("records").over(run_window.orderBy("days_late"))
    return arrivals.withColumn(
        "share_arrived", cumulative_count / F.sum("records").over(run_window)
    )
