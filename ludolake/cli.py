"""Command-line interface. Exits with status 1 on validation failure so schedulers can detect it."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from posixpath import join

from pyspark.sql import SparkSession

from ludolake import presets
from ludolake.jobs import JOBS
from ludolake.operators.columns import describe_schema
from ludolake.plans.curate import curate_files
from ludolake.plans.daily import WAREHOUSE_SCHEMA, DailyJob
from ludolake.quality.discovery import SchemaValidator
from ludolake.quality.results import ResultStore
from ludolake.quality.rules import Rule, rules_from_table, standard_rules
from ludolake.session import build_session
from ludolake.sources.api import LiveApi, RecordedApi
from ludolake.sources.http import FetchPolicy
from ludolake.sources.ledger import WAVE_REQUESTS
from ludolake.sources.listing import read_listing
from ludolake.sources.storage import write_parquet
from ludolake.sources.versions import TableLocationMismatchError, VersionedTable
from ludolake.sources.warehouse import (
    CatalogTable,
    JdbcTable,
    WarehouseTable,
    read_batch,
)
from ludolake.streaming.games import GameState, PriceAlerts
from ludolake.streaming.landing import LandingCurator
from ludolake.streaming.matching import DetailMatcher
from ludolake.streaming.monitors import FetchHealth, QualityMonitor
from ludolake.streaming.reviews import ReviewScores

STREAMS = {
    "curate-landing": LandingCurator,
    "game-state": GameState,
    "price-alerts": PriceAlerts,
    "quality-monitor": QualityMonitor,
    "fetch-health": FetchHealth,
    "detail-match": DetailMatcher,
    "review-scores": ReviewScores,
}


def _utc_today() -> date:
    return datetime.now(UTC).date()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> bool:
    job = JOBS[args.job]
    if args.keep and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} writes nothing but its result; use --save")
    result = job(spark, args.data, **({"output_dir": args.keep} if args.keep else {}))
    if args.save:
        write_parquet(result, args.save, mode="errorifexists")
    else:
        result.show(truncate=60)
    return True


def _open_versioned_table(
    spark: SparkSession, args: argparse.Namespace
) -> VersionedTable:
    return VersionedTable(
        spark, args.table, WAREHOUSE_SCHEMA, join(args.root, "versions")
    )


def _open_warehouse_table(
    spark: SparkSession, args: argparse.Namespace
) -> WarehouseTable:
    if args.jdbc_url:
        return JdbcTable(spark, args.jdbc_url, args.table)
    try:
        return _open_versioned_table(spark, args)
    except TableLocationMismatchError:
        return CatalogTable(spark, args.table)


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> list[Rule]:
    return (
        rules_from_table(spark.read.parquet(args.rules))
        if args.rules
        else standard_rules()
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.recorded:
        api = RecordedApi(
            spark.read.parquet(args.recorded), args.api_url + presets.DETAIL_QUERY
        )
    else:
        policy = FetchPolicy(args.parallelism, args.requests_per_second)
        log_path = join(args.root, "responses")
        pages = range(args.pages)
        api = LiveApi(
            spark,
            log_path,
            args.api_url,
            pages,
            policy,
            wave_requests=args.wave_requests,
        )
    job = DailyJob(
        spark,
        api,
        args.root,
        _open_warehouse_table(spark, args),
        excluded=args.exclude,
        gated=args.gated,
        max_unanswered=args.max_unanswered,
    )
    report = job.run(args.run_date)
    report.validation.outcomes.show(truncate=False)
    return report.passed


def _run_waves(spark: SparkSession, args: argparse.Namespace) -> bool:
    ledger = LiveApi(spark, join(args.root, "responses")).ledger(
        args.kind, [args.run_date]
    )
    ledger.waves().orderBy("wave", ascending=False).show()
    return True


def _run_listing(spark: SparkSession, args: argparse.Namespace) -> bool:
    read_listing(spark, args.api_url, range(args.pages)).filter(args.where).show(
        truncate=100
    )
    return True


def _versions(spark: SparkSession, args: argparse.Namespace) -> bool:
    table = _open_versioned_table(spark, args)
    if args.roll_back:
        table.roll_back()
    elif args.restore is not None:
        table.restore(args.restore)
    table.history().orderBy("step", ascending=False).show(truncate=False)
    return True


def _curate(spark: SparkSession, args: argparse.Namespace) -> bool:
    curate_files(spark, args.input, args.output)
    return True


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    rules = _load_rules(spark, args)
    store = ResultStore(spark, args.results)
    validation = store.validate_run(read_batch(spark, args.table), rules, args.run_date)
    validation.outcomes.show(len(rules), truncate=False)
    return validation.passed


def _run_validate_schema(spark: SparkSession, args: argparse.Namespace) -> bool:
    validation = SchemaValidator(spark, args.results).validate(
        args.schema, _load_rules(spark, args)
    )
    validation.outcomes.show(validation.outcomes.count(), truncate=False)
    return validation.passed


def _run_describe(spark: SparkSession, args: argparse.Namespace) -> bool:
    df = read_batch(spark, args.table)
    describe_schema(df).show(len(df.columns), truncate=False)
    return True


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    STREAMS[args.stream](spark, args.root).follow(
        args.inbox, args.every
    ).awaitTermination()
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ludolake", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("jobs", None, "List the jobs that run on a data folder.")

    run = add_command("run", _run_job, "Run one of those jobs.")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="the folder of stored tables")
    run.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run.add_argument(
        "--keep", help="where the job keeps its own files, tables or model"
    )

    daily = add_command(
        "daily", _run_daily, "List, fetch, land, curate, load and validate one run."
    )
    daily.add_argument(
        "--root", required=True, help="the folder for everything the job keeps"
    )
    daily.add_argument("--table", default="games", help="the warehouse table")
    daily.add_argument(
        "--jdbc-url", help="the table's database, if it is not in Spark's catalog"
    )
    daily.add_argument("--run-date", type=date.fromisoformat, default=_utc_today())
    daily.add_argument("--api-url", default=presets.API_URL)
    daily.add_argument(
        "--recorded", help="answer from this response log instead of the API"
    )
    daily.add_argument("--pages", type=int, default=len(presets.LISTING_PAGES))
    daily.add_argument("--parallelism", type=int, default=FetchPolicy.parallelism)
    daily.add_argument("--requests-per-second", type=float)
    daily.add_argument(
        "--wave-requests", type=int, default=WAVE_REQUESTS, help="what a crash resends"
    )
    daily.add_argument(
        "--exclude", type=int, nargs="*", default=presets.EXCLUDED_APPIDS
    )
    daily.add_argument(
        "--max-unanswered", type=int, default=0, help="requests that may fail"
    )
    daily.add_argument(
        "--gated", action="store_true", help="load only if validation passes"
    )

    waves = add_command(
        "waves", _run_waves, "Show the waves that a run's live fetch has finished."
    )
    waves.add_argument("--root", required=True, help="the daily job's folder")
    waves.add_argument("--run-date", type=date.fromisoformat, default=_utc_today())
    waves.add_argument("--kind", choices=["listing", "details"], default="details")

    listing = add_command(
        "listing", _run_listing, "Show records of the live listing, and store nothing."
    )
    listing.add_argument("--api-url", default=presets.API_URL)
    listing.add_argument("--pages", type=int, default=len(presets.LISTING_PAGES))
    listing.add_argument(
        "--where", default="true", help="such as 'page = 3'; others are not asked for"
    )

    versions = add_command(
        "versions", _versions, "Show the daily table's versions, or go back to one."
    )
    versions.add_argument("--root", required=True, help="the daily job's folder")
    versions.add_argument("--table", default="games", help="the warehouse table")
    rollback_group = versions.add_mutually_exclusive_group()
    rollback_group.add_argument(
        "--roll-back", action="store_true", help="undo the current version"
    )
    rollback_group.add_argument("--restore", type=int, metavar="VERSION")

    curate = add_command("curate", _curate, "Curate landed detail files into Parquet.")
    curate.add_argument("input")
    curate.add_argument("output")

    validate = add_command(
        "validate", _run_validate, "Check a table or a query's result against rules."
    )
    validate.add_argument("table", help="a table name or an SQL query")
    validate.add_argument("--run-date", type=date.fromisoformat, default=_utc_today())
    validate_schema = add_command(
        "validate-schema",
        _run_validate_schema,
        "Check all tables of a schema against rules.",
    )
    validate_schema.add_argument("schema", help="its name in the catalog")
    for validation_parser in (validate, validate_schema):
        validation_parser.add_argument(
            "--results", required=True, help="the store of outcomes"
        )
        validation_parser.add_argument(
            "--rules", help="a Parquet table of rules; by default the standard three"
        )

    describe = add_command(
        "describe", _run_describe, "Show the schema of a table or a query's result."
    )
    describe.add_argument("table", help="a table name or an SQL query")

    stream = add_command("stream", _run_stream, "Start or resume a streaming job.")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder where Parquet files arrive"
    )
    stream.add_argument(
        "--root", required=True, help="the folder for the checkpoint and results"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludolake").setLevel(logging.INFO)
    return 0 if args.action(build_session(args.master), args) else 1
