"""Fetch, curate and load multiple runs, with checkpoints to resume after an interruption."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from ludolake import presets
from ludolake.operators.bounded import collect_run_dates
from ludolake.plans.curate import curate_files
from ludolake.plans.extract import land_details
from ludolake.schemas import (
    API_FIELDS,
    CURATED_FIELDS,
    DATE,
    LONG,
    OPTIONAL_FIELDS,
    TEXT,
    struct,
)
from ludolake.sources.api import CatalogApi, RecordedApi
from ludolake.sources.landing import ORIGIN, LandingZone
from ludolake.sources.runs import get_run_dir
from ludolake.sources.storage import list_dir, resolve_output_path, touch
from ludolake.sources.tables import read_language_codes, read_responses
from ludolake.sources.warehouse import CatalogTable

log = logging.getLogger(__name__)

_ORIGIN_FIELDS = {"url": TEXT, "response_id": LONG}
_LANDED_SCHEMA = struct(
    {ORIGIN: struct(_ORIGIN_FIELDS), **API_FIELDS, **OPTIONAL_FIELDS}
)

HISTORY_SCHEMA = struct({**_ORIGIN_FIELDS, **CURATED_FIELDS, "run_date": DATE})

# Called with (run_date, stage) after a stage runs but before its completion marker is written.
StopSignal = Callable[[date, str], bool]


@dataclass(frozen=True)
class ResumableLoad:
    """Loads each run into a history table through the `land`, `curate` and `load` stages.

    A stage is complete once its marker exists in `<root>/finished`. Each stage overwrites only its
    own output, so rerunning a stage that was interrupted before its marker was written discards the
    earlier output. A run that has completed `land` is never refetched.
    """

    spark: SparkSession
    api: CatalogApi
    requests_of: Callable[[date], DataFrame]
    root: str
    table: CatalogTable
    codes: Mapping[str, str] = field(default_factory=presets.LANGUAGE_CODES.copy)

    @property
    def _landing(self) -> LandingZone:
        return LandingZone(self.spark, join(self.root, "details"))

    def _curated_path(self, run_date: date) -> str:
        return get_run_dir(join(self.root, "curated"), run_date)

    def _land(self, run_date: date) -> None:
        land_details(self.api, self.requests_of(run_date), [run_date], self._landing)

    def _curate(self, run_date: date) -> None:
        landing_path = get_run_dir(self._landing.records_path, run_date)
        curate_files(
            self.spark,
            landing_path,
            self._curated_path(run_date),
            self.codes,
            _LANDED_SCHEMA,
        )

    def _load(self, run_date: date) -> None:
        curated = self.spark.read.parquet(self._curated_path(run_date))
        self.table.replace_run(curated.select(f"{ORIGIN}.*", *CURATED_FIELDS), run_date)

    def run(
        self, run_dates: Sequence[date], should_stop: StopSignal | None = None
    ) -> bool:
        """Run the pending stages. Return True if all are complete, or False if stopped early."""
        marker_dir = join(self.root, "finished")
        existing_markers = set(list_dir(self.spark, marker_dir))
        stages = {"land": self._land, "curate": self._curate, "load": self._load}
        for run_date in sorted(run_dates):
            for stage, run_stage in stages.items():
                marker = f"{run_date.isoformat()}-{stage}"
                if marker in existing_markers:
                    continue
                run_stage(run_date)
                if should_stop and should_stop(run_date, stage):
                    log.info("Stopped in stage %s of run %s", stage, run_date)
                    return False
                touch(self.spark, join(marker_dir, marker))
        return True


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: load the recorded runs, stop halfway, resume and return the table."""
    root = resolve_output_path(spark, output_dir, "resumable")
    responses = read_responses(spark, data_dir)
    api = RecordedApi(responses)
    run_dates = collect_run_dates(responses)
    table = CatalogTable.new(spark, "game_details", HISTORY_SCHEMA, root, by_run=True)
    job = ResumableLoad(
        spark,
        api,
        lambda run_date: api.detail_requests([run_date]),
        root,
        table,
        read_language_codes(spark, data_dir),
    )
    job.run(
        run_dates,
        lambda run_date, stage: (run_date, stage)
        == (run_dates[len(run_dates) // 2], "curate"),
    )
    job.run(run_dates)
    return table.read().select(
        "run_date", *_ORIGIN_FIELDS, "appid", "title", "languagesAbbs"
    )
