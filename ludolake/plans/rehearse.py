"""Replay recorded API responses through the live fetch stage.

Simulates the effect of a retry policy and the cost of a crash without sending any requests.
Only the transport and the clock differ from a live fetch.
"""

import logging
import sys
import time
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date
from posixpath import join

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.bounded import MAX_RUN_ROWS, collect_bounded, collect_run_dates
from ludolake.operators.columns import union_batches
from ludolake.operators.ranking import first_row_per_group
from ludolake.plans.extract import land_details, land_listing
from ludolake.schemas import TEXT
from ludolake.sources.api import RecordedApi
from ludolake.sources.http import (
    REQUEST_KEY,
    RESPONSE_ID_HEADER,
    FetchPolicy,
    GiveUp,
    Reply,
    Transport,
    is_usable,
)
from ludolake.sources.landing import LandingZone
from ludolake.sources.ledger import Fetcher, FetchProgress, RequestLedger, log_progress
from ludolake.sources.storage import (
    materialize,
    resolve_output_path,
    release_materialized,
)
from ludolake.sources.tables import read_responses

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Replayed responses have no latency, so waves (request batches) can be much larger than live ones.
REPLAYED_WAVE_REQUESTS = 1_000_000


class VirtualClock:
    """A strictly increasing fake clock whose `sleep` advances time instead of blocking."""

    def __init__(self):
        self._now = time.time()

    def time(self) -> float:
        self._now += 1e-5
        return self._now

    monotonic = time

    def sleep(self, seconds: float) -> None:
        self._now += seconds


class Replay:
    """Factory for transports that replay a request's responses, then raise `exhausted_error`."""

    def __init__(self, exhausted_error: type[ConnectionError]):
        self._at_end = exhausted_error

    def __call__(self, recorded: Iterator[dict]) -> Transport:
        def transport(url: str, timeout: float) -> Reply:
            row = next(recorded, None)
            if row is None:
                raise self._at_end("no further response was recorded")
            return Reply(
                row["status"],
                row["body"],
                {RESPONSE_ID_HEADER: str(row["response_id"])},
            )

        return transport


class _SimulatedCrash(Exception):
    """Raised to simulate a process crash when exercising recovery."""


def _prepare_replay_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate and materialize responses, with the request key and sort columns first."""
    deduplicated = first_row_per_group(responses, ["response_id"], ["response_id"])
    replay_df = deduplicated.select(
        *REQUEST_KEY, "fetched_at", "response_id", "status", "body"
    )
    return materialize(replay_df, "recording", partition_by=["run_date"])


def _with_landed_records(
    request_stats: DataFrame, attempts: DataFrame, run_dates: Sequence[date], root: str
) -> DataFrame:
    """Write usable responses to the landing zone and add each request's landed `records` count."""
    spark = attempts.sparkSession
    api = RecordedApi(attempts)
    listing_zone, details_zone = (
        LandingZone(spark, join(root, source)) for source in ("listing", "details")
    )
    land_listing(api, run_dates, listing_zone)
    land_details(api, api.detail_requests(run_dates), run_dates, details_zone)
    landed = listing_zone.records({}, {"url": TEXT}).union(
        details_zone.records({}, {"url": TEXT})
    )
    record_counts = landed.groupBy(REQUEST_KEY).agg(F.count("*").alias("records"))
    return request_stats.join(record_counts, REQUEST_KEY, "left").fillna(0, "records")


def fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_flight: int = 4,
    wave_requests: int = REPLAYED_WAVE_REQUESTS,
) -> DataFrame:
    """Replay each request up to three times, retrying on any failure, and land the responses.

    Returns one row per request with its last attempt's response and the record count from the
    landing files. Attempts are persisted, so evaluating the result does not resend any requests.
    """
    root = resolve_output_path(spark, output_dir, "rehearsal")
    policy = FetchPolicy(parallelism=in_flight, retry_refusals=True)
    fetcher = Fetcher(policy, Replay(ConnectionError), VirtualClock(), wave_requests)
    replay_df = _prepare_replay_responses(read_responses(spark, data_dir))
    attempts = RequestLedger(spark, join(root, "attempts"), "all_runs").fetch(
        replay_df, fetcher
    )
    release_materialized(replay_df)

    recorded_id = F.when(F.col("error").isNull(), F.col("response_id"))
    request_stats = attempts.groupBy(REQUEST_KEY).agg(
        F.count("*").cast("int").alias("attempts"),
        F.bool_or(is_usable()).alias("answered"),
        F.max_by(recorded_id, "fetched_at").alias("response_id"),
        F.max_by("status", "fetched_at").alias("status"),
    )
    return _with_landed_records(
        request_stats, attempts, collect_run_dates(attempts), root
    )


def resumable_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_flight: int = 4,
    wave_requests: int = REPLAYED_WAVE_REQUESTS,
) -> DataFrame:
    """Simulate crash recovery: fetch each recorded run in waves, crash once and resume.

    A request is retried until it succeeds or its recorded responses are exhausted. Each wave holds
    at most a third of its run. The crash occurs after the second wave is received but before it is
    persisted. Returns one row per request with its wave, response ID, 429 count, landed record
    count, the run's cumulative record count at that wave, and whether the crash caused a resend.
    """
    root = resolve_output_path(spark, output_dir, "resumable_fetch")
    replay_df = _prepare_replay_responses(read_responses(spark, data_dir))
    request_counts = replay_df.groupBy("run_date").agg(F.countDistinct("url"))
    request_counts = dict(sorted(collect_bounded(request_counts, "runs", MAX_RUN_ROWS)))
    policy = FetchPolicy(parallelism=in_flight, attempts=None, retry_refusals=True)
    stored_waves = []

    def get_ledger(run_date: date | None) -> RequestLedger:
        return RequestLedger(spark, join(root, "attempts"), f"run_{run_date}")

    def fetch_all_runs(fetcher: Fetcher) -> None:
        for run_date, count in request_counts.items():
            run_fetcher = replace(
                fetcher, wave_requests=min(wave_requests, -(-count // 3))
            )
            get_ledger(run_date).fetch(
                replay_df.filter(F.col("run_date") == run_date), run_fetcher
            )

    def crash_in_second_wave(progress: FetchProgress) -> None:
        log_progress(progress)
        if progress.stage == "stored":
            stored_waves.append(progress)
        elif progress.stage == "received" and (
            stored_waves or sum(request_counts.values()) == 1
        ):
            raise _SimulatedCrash

    fetcher = Fetcher(policy, Replay(GiveUp), VirtualClock())
    try:
        fetch_all_runs(replace(fetcher, on_progress=crash_in_second_wave))
    except _SimulatedCrash:
        log.info("The drill has crashed, and starts again")
        fetch_all_runs(fetcher)
    release_materialized(replay_df)

    ledgers = {run_date: get_ledger(run_date) for run_date in request_counts or [None]}
    attempts = union_batches(*(ledger.responses() for ledger in ledgers.values()))
    waves = [
        ledger.waves().withColumn("run_date", F.lit(run_date))
        for run_date, ledger in ledgers.items()
    ]
    waves = union_batches(*waves).select(
        "run_date", "wave", "records_so_far", "times_sent"
    )
    request_stats = attempts.groupBy(*REQUEST_KEY, "wave").agg(
        F.max(F.when(is_usable(), F.col("response_id"))).alias("response_id"),
        F.count_if(F.col("status") == 429).cast("int").alias("throttled"),
    )
    landed_stats = _with_landed_records(
        request_stats, attempts, list(request_counts), root
    )
    was_resent = (F.col("times_sent") > 1).alias("resent")
    return landed_stats.join(waves, ["run_date", "wave"]).select(
        *landed_stats.columns, "records_so_far", was_resent
    )
