"""Change data capture between consecutive runs, and point-in-time views of the catalogue."""

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.expressions import collection_literal
from ludolake.functions.times import utc_date
from ludolake.functions.tokens import normalize_languages
from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.columns import matching_condition_names
from ludolake.operators.keys import drop_null_keys
from ludolake.operators.snapshots import (
    daily_snapshots,
    game_history_window,
    get_latest_records,
    build_run_calendar,
    with_calendar,
)
from ludolake.sources.tables import read_language_codes, read_records

_FEED_COLUMNS = [
    "discount",
    "genre",
    "languages",
    "owners",
    "price",
    "publisher",
    "title",
]


def _change_event(
    date_column: str,
    change_type: str,
    columns: Column,
    record_id: Column,
    previous_id: Column,
) -> Column:
    return F.struct(
        F.col(date_column).alias("run_date"),
        F.lit(change_type).alias("change"),
        columns.cast("array<string>").alias("changed_columns"),
        record_id.cast("long").alias("record_id"),
        previous_id.cast("long").alias("previous_record_id"),
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games added, removed or changed in each run relative to the previous run.

    Records are compared using lag and lead over each game's history, which avoids a self-join
    between snapshots.
    """
    records = read_records(spark, data_dir)
    window = game_history_window()
    run_no = F.col("run_no")

    def has_changed(name: str) -> Column:
        return ~F.lag(name).over(window).eqNullSafe(F.col(name))

    compared = with_calendar(
        daily_snapshots(records), build_run_calendar(records)
    ).select(
        "appid",
        "run_date",
        "next_run_date",
        "record_id",
        F.lag("record_id").over(window).alias("previous_id"),
        (F.lag(run_no, default=-1).over(window) != run_no - 1).alias("is_added"),
        (F.coalesce(F.lead(run_no).over(window), "runs") != run_no + 1).alias(
            "is_removed"
        ),
        *[has_changed(name).alias(name) for name in _FEED_COLUMNS],
    )
    record_id = F.col("record_id")
    previous_id = F.col("previous_id")
    null_id = F.lit(None)
    is_changed = previous_id.isNotNull() & F.greatest(*_FEED_COLUMNS)
    changed_columns = matching_condition_names(
        {name: F.col(name) for name in _FEED_COLUMNS}
    )
    added = _change_event("run_date", "added", F.array(), record_id, null_id)
    changed = _change_event(
        "run_date", "changed", changed_columns, record_id, previous_id
    )
    removed = _change_event("next_run_date", "removed", F.array(), null_id, record_id)
    events = F.array(
        F.when(F.col("is_added"), added).when(is_changed, changed),
        F.when(F.col("is_removed"), removed),
    )
    return (
        compared.filter(F.col("is_added") | F.col("is_removed") | is_changed)
        .select("appid", F.inline(F.array_compact(events)))
        .select(
            "run_date",
            "appid",
            "change",
            "changed_columns",
            "record_id",
            "previous_record_id",
        )
    )


def language_support_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language a game gained or lost since its last record with non-null languages."""
    codes = read_language_codes(spark, data_dir)
    window = game_history_window()
    languages = F.col("languages")
    changed = (
        daily_snapshots(read_records(spark, data_dir))
        .filter(languages.isNotNull())
        .select(
            "appid",
            "run_date",
            languages,
            F.lag(languages).over(window).alias("before"),
            F.lag("run_date").over(window).alias("previous_run_date"),
        )
        .filter(languages != F.col("before"))
        .withColumns(
            {
                name: normalize_languages(F.col(name), codes)
                for name in ("languages", "before")
            }
        )
    )
    differences = F.create_map(
        F.lit("gained"),
        F.array_except("languages", "before"),
        F.lit("lost"),
        F.array_except("before", "languages"),
    )
    return changed.select("*", F.explode(differences).alias("change", "names")).select(
        "appid",
        "run_date",
        F.explode("names").alias("language"),
        "change",
        "previous_run_date",
    )


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue as of the end of each run date, using only records received by then.

    A game's state is computed only for run dates with new arrivals for that game, then
    forward-filled until the next such date.
    """
    records = read_records(spark, data_dir)
    run_dates = collect_run_dates(records)
    first_day = min(run_dates, default=date.today())
    last_day = max(run_dates, default=first_day)
    days = (
        first_day + timedelta(days) for days in range((last_day - first_day).days + 1)
    )
    run_no_by_day = collection_literal(
        [bisect_left(run_dates, day) for day in days], "array<int>"
    )

    day_offset = F.greatest(
        F.datediff(utc_date(F.col("arrived_at")), F.lit(first_day)), F.lit(0)
    )
    known_from = F.get(run_no_by_day, day_offset)
    arrivals = drop_null_keys(records, "appid").withColumn("known_from", known_from)
    updates = get_latest_records(
        arrivals.filter(F.col("known_from").isNotNull()), ["appid", "known_from"]
    )

    window = Window.partitionBy("appid").orderBy("known_from")
    record = F.struct("fetched_at", "record_id", "run_date", "owners", "ccu", "price")
    states = updates.select(
        "appid",
        F.max(record).over(window).alias("state"),
        "known_from",
        F.lead("known_from", default=len(run_dates)).over(window).alias("known_until"),
    )
    run_numbers = F.sequence("known_from", F.col("known_until") - 1)
    as_of = F.get(collection_literal(run_dates, "array<date>"), F.col("run_no"))
    return states.withColumn("run_no", F.explode(run_numbers)).select(
        as_of.alias("as_of"),
        "appid",
        *[f"state.{name}" for name in ("record_id", "owners", "ccu", "price")],
        F.datediff(as_of, "state.run_date").alias("age_days"),
    )
