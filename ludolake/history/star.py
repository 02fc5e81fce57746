"""Star schema for the dashboard: a daily fact table with game and publisher dimensions."""

from collections.abc import Mapping
from datetime import date
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import map_lookup
from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import first_row_per_group
from ludolake.operators.snapshots import daily_snapshots, game_history_window
from ludolake.schemas import DATE, INT, LONG, TEXT, get_api_field_types, struct
from ludolake.sources.batches import BatchLog
from ludolake.sources.storage import (
    materialize,
    resolve_output_path,
    release_materialized,
)
from ludolake.sources.tables import read_owner_ranks, read_records

_DIMENSION_ATTRIBUTES = get_api_field_types("title", "developer", "genre")
_MEASURES = {"bucket_rank": INT, **get_api_field_types("ccu", "positive", "negative")}
_MEMBER_KEY = ["appid", "valid_from"]


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension."""


class StarSchema:
    """Three append-only tables under `path`, so surrogate keys remain stable.

    Games are a type 2 slowly changing dimension (SCD2): a version stays valid until the title,
    developer or genre changes, even across runs where the game is missing. Publishers are keyed by
    trimmed, lowercased name, and missing names share one dimension row. Facts are written last, so
    an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, path: str, owner_ranks: Mapping[str, int]):
        game_fields = {
            "game_key": LONG,
            "appid": LONG,
            "valid_from": DATE,
            **_DIMENSION_ATTRIBUTES,
        }
        fact_keys = {
            "run_date": DATE,
            "appid": LONG,
            "game_key": LONG,
            "publisher_key": LONG,
        }
        publisher_fields = {"publisher_key": LONG, "publisher": TEXT}
        self.games = BatchLog(
            spark, join(path, "games"), struct(game_fields), sort_by="appid"
        )
        self.publishers = BatchLog(
            spark, join(path, "publishers"), struct(publisher_fields)
        )
        self.facts = BatchLog(
            spark, join(path, "facts"), struct(fact_keys | _MEASURES), None
        )
        self._owner_ranks = owner_ranks

    def load(self, records: DataFrame) -> None:
        """Incrementally load the runs in `records`, skipping those already loaded.

        Raises ValueError if a run predates the last load but was never loaded.
        """
        last_date = date.fromordinal(self.facts.last_batch() or 1)
        run_dates = collect_run_dates(records)
        watermark = F.lit(last_date.isoformat()).cast("date")
        if past_dates := [run_date for run_date in run_dates if run_date <= last_date]:
            self._require_loaded(records.filter(F.col("run_date").isin(past_dates)))
        if len(past_dates) == len(run_dates):
            return
        snapshots = daily_snapshots(
            records.filter(F.col("run_date") > watermark)
        ).select(
            "run_date",
            "appid",
            *_DIMENSION_ATTRIBUTES,
            F.lower(F.trim(F.coalesce("publisher", F.lit("")))).alias("name"),
            map_lookup(F.col("owners"), self._owner_ranks, "int").alias("bucket_rank"),
            *list(_MEASURES)[1:],
        )
        snapshots = materialize(
            self._with_valid_from(snapshots, watermark), "snapshots"
        )

        new_versions = snapshots.filter(F.col("run_date") == F.col("valid_from"))
        _insert_dimension_members(
            self.games,
            "game_key",
            new_versions.join(self.games.read(), _MEMBER_KEY, "anti"),
        )
        new_publishers = (
            snapshots.select("name")
            .distinct()
            .join(self._named_publishers(), "name", "anti")
        )
        new_publishers = new_publishers.withColumn(
            "publisher", F.nullif("name", F.lit(""))
        )
        _insert_dimension_members(self.publishers, "publisher_key", new_publishers)

        facts = snapshots.join(
            self.games.read().select("game_key", *_MEMBER_KEY), _MEMBER_KEY, "left"
        )
        facts = lookup_join(facts, self._named_publishers(), ["name"], "left")
        facts = materialize(facts.select(*self.facts.schema.names), "facts")
        counts = facts.agg(
            F.count("*"), F.count("game_key"), F.count("publisher_key")
        ).first()
        if set(counts) != {snapshots.count()}:
            raise ReferentialIntegrityError(
                f"the facts up to {run_dates[-1]} do not match their dimensions"
            )
        self.facts.append(run_dates[-1].toordinal(), facts)
        release_materialized(snapshots, facts)

    def _require_loaded(self, records: DataFrame) -> None:
        expected = collect_run_dates(records.filter(F.col("appid").isNotNull()))
        loaded = collect_run_dates(
            self.facts.read().filter(F.col("run_date").isin(expected))
        )
        if expected != loaded:
            raise ValueError(
                f"run {min({*expected} - {*loaded})} is older than the last load"
            )

    def _with_valid_from(self, snapshots: DataFrame, watermark: Column) -> DataFrame:
        """Add the SCD2 `valid_from` date to each snapshot.

        Change detection is seeded with each game's current dimension row, so earlier facts do not
        need to be read.
        """
        loaded_versions = self.games.read().filter(F.col("valid_from") <= watermark)
        current = first_row_per_group(
            loaded_versions, ["appid"], [F.desc("valid_from")]
        )
        seed_rows = current.select(
            F.col("valid_from").alias("run_date"), "appid", *_DIMENSION_ATTRIBUTES
        )
        window = game_history_window()
        attributes = F.struct(*_DIMENSION_ATTRIBUTES)
        is_new_version = ~F.lag(attributes).over(window).eqNullSafe(attributes)
        return (
            snapshots.unionByName(seed_rows, allowMissingColumns=True)
            .withColumn("valid_from", F.when(is_new_version, F.col("run_date")))
            .withColumn("valid_from", F.max("valid_from").over(window))
            .filter(F.col("run_date") > watermark)
        )

    def _named_publishers(self) -> DataFrame:
        name = F.coalesce("publisher", F.lit("")).alias("name")
        return self.publishers.read().select(name, "publisher_key")

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        joined = self.facts.read().join(self.games.read().drop("appid"), "game_key")
        return joined.join(self.publishers.read(), "publisher_key").select(
            "run_date",
            "appid",
            "game_key",
            "valid_from",
            *_DIMENSION_ATTRIBUTES,
            "publisher_key",
            "publisher",
            *_MEASURES,
        )


def _insert_dimension_members(
    dimension: BatchLog, key_column: str, members: DataFrame
) -> None:
    """Append dimension members with surrogate keys above the current maximum.

    Keys are generated per partition, so they are unique but not consecutive.
    """
    max_key = dimension.read().agg(F.max(key_column)).first()[0] or 0
    keyed = members.withColumn(
        key_column, F.monotonically_increasing_id() + max_key + 1
    )
    dimension.append((dimension.last_batch() or 0) + 1, keyed)


def load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Load the stored runs, oldest first, and return the facts joined to their dimensions."""
    path = resolve_output_path(spark, output_dir, "star_schema")
    star = StarSchema(spark, path, read_owner_ranks(spark, data_dir))
    records = read_records(spark, data_dir)
    run_dates = collect_run_dates(records)
    for i in range(loads):
        batch_dates = run_dates[
            i * len(run_dates) // loads : (i + 1) * len(run_dates) // loads
        ]
        star.load(records.filter(F.col("run_date").isin(batch_dates)))
    return star.read()
