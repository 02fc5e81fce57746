"""A durable ledger of requests, sent in batches ("waves") so a crash loses at most one wave."""

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import join
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.columns import create_empty_df, create_local_df
from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import with_row_numbers
from ludolake.schemas import DATE, TABLE_SCHEMAS, TEXT, struct
from ludolake.sources.http import (
    REQUEST_KEY,
    Clock,
    Connect,
    FetchMeter,
    FetchPolicy,
    http_get,
    is_usable,
    send_requests,
    through,
)
from ludolake.sources.journal import Journal
from ludolake.sources.storage import staging, working_tables

log = logging.getLogger(__name__)

WAVE_REQUESTS = 1_000

_PLANNED = "planned"
_SENT = "sent"
_STORED = "stored"
_COUNTS = "requests", "answered", "records", "throttled"
_WAVE_COLUMNS = (
    "wave int, times_sent int, requests long, answered long, records long, throttled long, "
    "records_so_far long, pause_seconds double"
)


@dataclass(frozen=True)
class FetchProgress:
    """A ledger's progress. Counts are cumulative across waves, including those before a restart.

    While a wave is `sending`, the counts increase as its tasks finish. They are complete once it is
    `received`, and final once it is `stored`.
    """

    ledger: str
    wave: int
    waves: int
    stage: Literal["sending", "received", "stored"]
    requests: int = 0
    answered: int = 0
    records: int = 0
    throttled: int = 0


def log_progress(progress: FetchProgress) -> None:
    """Log the running totals."""
    if progress.stage != "received":
        log.info(
            "%(ledger)s, wave %(wave)d of %(waves)d %(stage)s: %(records)d records so far, "
            "from %(answered)d of %(requests)d requests; %(throttled)d throttled",
            vars(progress),
        )


@dataclass(frozen=True)
class Fetcher:
    """Settings for sending a ledger's requests and reporting progress."""

    policy: FetchPolicy = FetchPolicy()
    connect: Connect = through(http_get)
    clock: Clock = time
    wave_requests: int = WAVE_REQUESTS
    on_progress: Callable[[FetchProgress], None] = log_progress
    progress_seconds: float = 10.0

    def __post_init__(self):
        if self.wave_requests < 1:
            raise ValueError("a wave needs room for a request")


@contextmanager
def _run_periodically(action: Callable[[], None], seconds: float) -> Iterator[None]:
    stop_event = threading.Event()

    def run_until_stopped() -> None:
        while not stop_event.wait(seconds):
            action()

    thread = threading.Thread(target=run_until_stopped, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


class RequestLedger:
    """Tracks the requests of one fetch, their waves, and the responses of committed waves.

    Each wave writes a directory to the response log at `log_path`, which multiple ledgers may
    share. Ledger metadata is stored in `_ledgers/<name>`, which readers of the log ignore. A wave
    is committed only once its directory is recorded in the journal. A ledger supports one writer
    at a time.
    """

    def __init__(self, spark: SparkSession, log_path: str, name: str):
        self._spark = spark
        self._log_path = log_path
        self._name = name
        self._folder = join(log_path, "_ledgers", name)
        self._journal = Journal(spark, join(self._folder, "journal"))

    def fetch(
        self,
        requests: DataFrame,
        fetcher: Fetcher = Fetcher(),
        retry_failed: bool = False,
    ) -> DataFrame:
        """Send the pending (run_date, url) requests and return all `responses`.

        Call again to resume: only a wave that was in flight is resent. New requests are assigned to
        additional waves. Once all waves are committed nothing is sent, unless `retry_failed` is
        set, which schedules new waves for requests without a usable response.
        """
        self._journal.refresh()
        if retry_failed and not self._open_waves():
            excluded_df = self.responses().filter(is_usable())
        else:
            excluded_df = self._planned()
        if self._journal.notes:
            requests = requests.join(
                excluded_df.select(REQUEST_KEY), REQUEST_KEY, "left_anti"
            )
        self._plan(requests, fetcher.wave_requests)

        commits = self._journal.of_kind(_STORED)
        totals = sum((Counter(entry["tally"]) for entry in commits), Counter())
        delay = commits[-1]["pause"] if commits else 0.0
        for wave, wave_dir in self._open_waves().items():
            meter = self._send(
                wave, self._spark.read.parquet(wave_dir), fetcher, totals, delay
            )
            totals, delay = totals + meter.tally, meter.pause
        return self.responses()

    def responses(self) -> DataFrame:
        """Return all attempts from committed waves, with the response log's columns plus `wave`."""
        schema = TABLE_SCHEMAS["api_responses"]
        paths = [
            join(self._log_path, entry["folder"])
            for entry in self._journal.of_kind(_STORED)
        ]
        if not paths:
            return create_empty_df(self._spark, schema).withColumn("wave", F.lit(0))
        return self._spark.read.schema(f"{schema.toDDL()}, wave int").parquet(*paths)

    def waves(self) -> DataFrame:
        """Return one row per committed wave with its send count, metrics and final delay."""
        times_sent = Counter(entry["wave"] for entry in self._journal.of_kind(_SENT))
        rows, total_records = [], 0
        for entry in self._journal.of_kind(_STORED):
            counts = dict.fromkeys(_COUNTS, 0) | entry["tally"]
            total_records += counts["records"]
            row = {"wave": entry["wave"], "times_sent": times_sent[entry["wave"]]}
            rows.append(
                row
                | counts
                | {"records_so_far": total_records, "pause_seconds": entry["pause"]}
            )
        return create_local_df(self._spark, rows, _WAVE_COLUMNS)

    @property
    def _last_wave(self) -> int:
        return max(
            (plan["last"] for plan in self._journal.of_kind(_PLANNED)), default=0
        )

    def _open_waves(self) -> dict[int, str]:
        """Map each pending wave to the directory that holds its requests."""
        committed_waves = {entry["wave"] for entry in self._journal.of_kind(_STORED)}
        return {
            wave: join(self._folder, plan["folder"], f"wave={wave}")
            for plan in self._journal.of_kind(_PLANNED)
            for wave in range(plan["first"], plan["last"] + 1)
            if wave not in committed_waves
        }

    def _planned(self) -> DataFrame:
        schema = struct({"run_date": DATE, "url": TEXT})
        paths = [
            join(self._folder, plan["folder"])
            for plan in self._journal.of_kind(_PLANNED)
        ]
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _plan(self, requests: DataFrame, wave_size: int) -> None:
        first_wave = self._last_wave + 1
        with working_tables():
            keys_df = requests.select(REQUEST_KEY).distinct()
            numbered_df, num_requests = with_row_numbers(keys_df, REQUEST_KEY, "wave")
            if not num_requests:
                return
            waves = numbered_df.withColumn(
                "wave", F.expr(f"{first_wave} + wave DIV {wave_size}")
            )
            planned_df = lookup_join(requests, waves, REQUEST_KEY).hint(
                "rebalance", "wave"
            )
            with staging(self._spark, self._folder, "plan") as dir_name:
                planned_df.write.partitionBy("wave").parquet(
                    join(self._folder, dir_name)
                )
        last_wave = first_wave + (num_requests - 1) // wave_size
        self._journal.add(_PLANNED, folder=dir_name, first=first_wave, last=last_wave)

    def _send(
        self,
        wave: int,
        requests: DataFrame,
        fetcher: Fetcher,
        totals: Counter,
        delay: float,
    ) -> FetchMeter:
        meter = FetchMeter(self._spark)
        num_waves = self._last_wave

        def report_progress(stage: str) -> None:
            fetcher.on_progress(
                FetchProgress(
                    self._name, wave, num_waves, stage, **totals + meter.tally
                )
            )

        responses = send_requests(
            requests, fetcher.policy, fetcher.connect, fetcher.clock, delay, meter
        )
        self._journal.add(_SENT, wave=wave)
        with staging(self._spark, self._log_path, f"batch={self._name}") as dir_name:
            with _run_periodically(
                lambda: report_progress("sending"), fetcher.progress_seconds
            ):
                responses.withColumn("wave", F.lit(wave)).write.parquet(
                    join(self._log_path, dir_name)
                )
            report_progress("received")
        self._journal.add(
            _STORED, wave=wave, folder=dir_name, tally=meter.tally, pause=meter.pause
        )
        report_progress("stored")
        return meter
