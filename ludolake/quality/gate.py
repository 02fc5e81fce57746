"""Quality gates that block failing runs from publication or quarantine invalid records."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from posixpath import join

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.bounded import MAX_RUN_ROWS, collect_bounded
from ludolake.operators.columns import create_local_df, union_batches
from ludolake.operators.snapshots import distinct_records
from ludolake.quality.results import ValidationResult
from ludolake.quality.rules import (
    Rule,
    violates_any_rule,
    get_invalid_columns,
    standard_rules,
)
from ludolake.sources.storage import (
    materialize,
    resolve_output_path,
    release_materialized,
    make_unique_name,
    write_parquet,
)
from ludolake.sources.tables import read_owner_ranks, read_records
from ludolake.sources.versions import VersionedTable
from ludolake.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

_DECISION_COLUMNS = (
    "run_date date, row_count bigint, bad_rows bigint, passed boolean, "
    "published_run_date date, published_rows bigint"
)


def publish_passing_runs(
    records: DataFrame,
    rules: Sequence[Rule],
    table: WarehouseTable,
    outcomes_path: str,
    allow_older: bool = False,
) -> ValidationResult:
    """Overwrite the table with each run whose rows all pass every rule.

    `records` may contain one run or a backlog. All runs are validated in one pass and the outcomes
    persisted before anything is published. Passing runs are then published oldest first, and the
    returned outcomes include the table's state after each run. Runs older than the currently
    published run are skipped unless `allow_older` is set.
    """
    invalid_count = F.count_if(violates_any_rule(records, rules))
    outcomes = records.groupBy("run_date").agg(
        F.count("*").alias("row_count"),
        invalid_count.alias("bad_rows"),
        (invalid_count == 0).alias("passed"),
    )
    partition_path = join(outcomes_path, f"check_id={make_unique_name('gate')}")
    timestamped_df = outcomes.withColumn("checked_at", F.lit(datetime.now(UTC)))
    stored_outcomes = write_parquet(
        timestamped_df, partition_path, mode="errorifexists"
    ).drop("checked_at")
    runs = sorted(collect_bounded(stored_outcomes, "runs", MAX_RUN_ROWS))

    def get_published_state() -> Row:
        stats_df = table.read().agg(F.max("run_date"), F.count("*"))
        return stats_df.toDF("published_run_date", "published_rows").first()

    published_state = get_published_state()
    decisions = []
    min_run_date = (
        date.min if allow_older else published_state.published_run_date or date.min
    )
    dates_to_publish = [
        run.run_date for run in runs if run.passed and run.run_date >= min_run_date
    ]
    if len(dates_to_publish) > 1:
        # Partition the backlog by run date so it costs one extra scan instead of one per run.
        backlog = records.filter(F.col("run_date").isin(dates_to_publish))
        records = materialize(backlog, "backlog", partition_by=["run_date"])
    for run in runs:
        if run.run_date in dates_to_publish:
            table.replace_rows(records.filter(F.col("run_date") == run.run_date))
            published_state = get_published_state()
        elif run.passed:
            log.warning(
                "Run %s is older than the published one and was left out", run.run_date
            )
        decisions.append(run.asDict() | published_state.asDict())
    if len(dates_to_publish) > 1:
        release_materialized(records)

    failed_runs = tuple(run.run_date for run in runs if not run.passed)
    if failed_runs:
        log.warning("Runs that were held back: %s", ", ".join(map(str, failed_runs)))
    return ValidationResult(
        create_local_df(records.sparkSession, decisions, _DECISION_COLUMNS), failed_runs
    )


def quarantine_invalid_records(
    records: DataFrame, rules: Sequence[Rule], clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate records and split them into a clean table and a quarantine table.

    Quarantined records get a `broken_rules` column. Both tables are overwritten, so reruns are
    idempotent. Returns the persisted clean and quarantine tables.
    """
    is_invalid = violates_any_rule(records, rules)
    valid_df = distinct_records(records.filter(~is_invalid))
    invalid_df = distinct_records(records.filter(is_invalid))
    quarantine_df = invalid_df.withColumn(
        "broken_rules", get_invalid_columns(invalid_df, rules)
    )
    return write_parquet(valid_df, clean_path), write_parquet(
        quarantine_df, quarantine_path
    )


def gated_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish runs that pass the quality gate; return each run's outcome and resulting table state."""
    root = resolve_output_path(spark, output_dir, "gate")
    records = read_records(spark, data_dir)
    rules = standard_rules(read_owner_ranks(spark, data_dir))
    table = VersionedTable.new(spark, "published_games", records.schema, root)
    return publish_passing_runs(records, rules, table, join(root, "outcomes")).outcomes


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load records that pass the standard rules and quarantine the rest; return one row per record."""
    root = resolve_output_path(spark, output_dir, "quarantine")
    valid_df, quarantine_df = quarantine_invalid_records(
        read_records(spark, data_dir),
        standard_rules(read_owner_ranks(spark, data_dir)),
        join(root, "clean"),
        join(root, "quarantine"),
    )
    empty_array = F.array().cast("array<string>")
    return union_batches(
        valid_df.withColumns(
            {"quarantined": F.lit(False), "broken_rules": empty_array}
        ),
        quarantine_df.withColumn("quarantined", F.lit(True)),
    ).select(
        "record_id",
        "run_date",
        "appid",
        "discount",
        "owners",
        "quarantined",
        "broken_rules",
    )
