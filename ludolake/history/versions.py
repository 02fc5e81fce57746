"""SCD Type 2 game history: one row per version, with a validity interval bounded by run dates."""

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.columns import create_local_df, union_batches
from ludolake.operators.snapshots import (
    daily_snapshots,
    game_history_window,
    with_calendar,
)
from ludolake.schemas import DATE, LONG, TEXT, TIMESTAMP, get_api_field_types, struct
from ludolake.sources.arrivals import split_into_batches
from ludolake.sources.batches import BatchLog, MergeTable
from ludolake.sources.storage import (
    materialize,
    resolve_output_path,
    make_scratch_path,
    working_tables,
    write_parquet,
)
from ludolake.sources.tables import read_records

MARKET_COLUMNS = ("owners", "ccu", "discount")
DIMENSION_COLUMNS = ("title", "publisher", "owners", "list_price")


def build_value_versions(snapshots: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Build a version for each change in the tracked columns, ignoring gaps in a game's runs."""
    window = game_history_window()
    state = F.struct(*tracked)
    flagged = snapshots.withColumn("_same", F.lag(state).over(window).eqNullSafe(state))
    valid_to = F.lead("run_date").over(window)
    return flagged.filter(~F.col("_same")).select(
        "appid",
        F.row_number().over(window).alias("version"),
        F.col("run_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *tracked,
    )


def build_presence_versions(
    snapshots: DataFrame, runs: Sequence[date], tracked: Sequence[str]
) -> DataFrame:
    """Build a version for each span of consecutive runs in which a game is present and unchanged.

    A snapshot's `since` column is the run date from which its values are known to be valid.
    """
    rows = [
        {"run_date": start, "next_run": end}
        for start, end in zip_longest(runs, runs[1:])
    ]
    calendar = create_local_df(
        snapshots.sparkSession, rows, "run_date date, next_run date"
    )
    window = game_history_window()
    state = F.struct(*tracked)
    next_run = F.col("next_run")

    is_consecutive = F.lag(next_run).over(window).eqNullSafe(F.col("run_date"))
    flagged = with_calendar(snapshots, calendar).withColumns(
        {
            "_opens": ~(is_consecutive & F.lag(state).over(window).eqNullSafe(state)),
            "_stays": F.coalesce(
                F.lead("run_date").over(window) == next_run, F.lit(False)
            ),
            "_same": F.lead(state).over(window).eqNullSafe(state),
        }
    )
    valid_from = F.max(F.when(F.col("_opens"), F.col("since"))).over(window)
    end_reason = F.when(F.col("_stays"), "changed").when(next_run.isNotNull(), "absent")
    return (
        flagged.withColumn("valid_from", valid_from)
        .filter(~(F.col("_stays") & F.col("_same")))
        .select(
            "appid",
            "valid_from",
            next_run.alias("valid_to"),
            end_reason.alias("end_reason"),
            *tracked,
        )
    )


class GameDimension:
    """Persisted SCD Type 2 dimension that incrementally merges records arriving in any order.

    Alongside the versions, it stores the run calendar and the tracked values of every record.
    Late-arriving records trigger a recompute of only the affected games, from the earliest affected
    run. A new run closes the versions of games missing from it, so all games are recomputed from
    that run onward. Only changed versions are written.
    """

    def __init__(
        self, spark: SparkSession, path: str, tracked: Sequence[str] = DIMENSION_COLUMNS
    ):
        self._tracked = list(tracked)
        value_fields = {"appid": LONG, **get_api_field_types(*tracked)}
        fetch_fields = {"run_date": DATE, "fetched_at": TIMESTAMP, "record_id": LONG}
        version_fields = {
            "appid": LONG,
            "valid_from": DATE,
            "valid_to": DATE,
            "end_reason": TEXT,
        }
        self._runs = BatchLog(spark, join(path, "runs"), struct({"run_date": DATE}))
        self._fetches = BatchLog(
            spark,
            join(path, "fetches"),
            struct(fetch_fields | value_fields),
            sort_by="appid",
        )
        self._versions = MergeTable(
            spark,
            join(path, "versions"),
            struct(version_fields | value_fields),
            keys=["appid", "valid_from"],
            sort_by="appid",
        )

    def merge(self, batch_id: int, records: DataFrame) -> None:
        """Merge a batch of records into the dimension."""
        if self._versions.has_batch(batch_id):
            return
        # Keep records without an id too, since they show that their run took place.
        self._fetches.append(batch_id, records)
        batch = self._fetches.read_batch(batch_id)
        known_runs = collect_run_dates(self._runs.read(before=batch_id))
        batch_runs = collect_run_dates(batch)
        if not batch_runs:
            return
        new_runs = sorted(set(batch_runs) - set(known_runs))
        run_rows = [{"run_date": run} for run in new_runs]
        self._runs.append(
            batch_id, create_local_df(records.sparkSession, run_rows, "run_date date")
        )

        runs = sorted(known_runs + new_runs)
        first_new_run = min(new_runs, default=date.max)
        updates, late_games = [], None
        with working_tables():
            if batch_runs[0] < first_new_run:
                late_ids = (
                    batch.filter(F.col("run_date") < first_new_run)
                    .select("appid")
                    .distinct()
                )
                late_games = materialize(late_ids, "late_games")
                updates.append(
                    self._rework(
                        *self._stored(batch_id, late_games), runs, batch_runs[0]
                    )
                )
            if new_runs:
                remaining_dfs = self._stored(batch_id)
                if late_games is not None:
                    remaining_dfs = (
                        df.join(late_games, "appid", "anti") for df in remaining_dfs
                    )
                updates.append(self._rework(*remaining_dfs, runs, first_new_run))
            self._versions.replace(
                batch_id, *(union_batches(*dfs) for dfs in zip(*updates))
            )

    def _stored(
        self, batch_id: int, games: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read fetches through this batch and versions before it, optionally only for `games`."""
        return self._fetches.read(batch_id + 1, games), self._versions.read(
            batch_id, games
        )

    def _rework(
        self, fetches: DataFrame, existing: DataFrame, runs: list[date], start_run: date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing versions affected from `start_run` onward, and their replacements."""
        snapshots = daily_snapshots(
            fetches.filter(F.col("run_date") >= start_run)
        ).select("appid", "run_date", F.col("run_date").alias("since"), *self._tracked)
        if start_run != runs[0]:
            # Seed with the versions active at the last unaffected run to skip earlier history.
            prev_run = runs[runs.index(start_run) - 1]
            existing = existing.filter(
                F.col("valid_to").isNull() | (F.col("valid_to") > prev_run)
            )
            active = existing.filter(F.col("valid_from") <= prev_run)
            seed_snapshots = active.select(
                "appid", F.lit(prev_run), "valid_from", *self._tracked
            )
            snapshots = snapshots.union(seed_snapshots)
        return existing, build_presence_versions(snapshots, runs, self._tracked)

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is exclusive, and null for current versions."""
        return self._versions.read()


def scd2_game_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history of each game's owners, online players and discount."""
    versions = build_value_versions(
        daily_snapshots(read_records(spark, data_dir)), MARKET_COLUMNS
    )
    return write_parquet(
        versions, resolve_output_path(spark, output_dir, "game_history")
    )


def scd2_incremental_merge(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge the stored records into a new dimension in arrival order, and return its versions."""
    dimension = GameDimension(spark, make_scratch_path(spark, "game_dimension"))
    records = read_records(spark, data_dir)
    for batch_id, batch in enumerate(
        split_into_batches(records, F.col("arrived_at"), batches)
    ):
        dimension.merge(batch_id, batch)
    return dimension.read()
