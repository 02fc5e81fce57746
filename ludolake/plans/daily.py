"""End-to-end daily job: list, fetch, land, curate, load and validate a single run."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.operators.bounded import collect_run_dates
from ludolake.plans.curate import curate_files
from ludolake.plans.extract import detail_requests, land_details, land_listing
from ludolake.quality.results import ResultStore, ValidationResult
from ludolake.quality.rules import Rule, standard_rules
from ludolake.schemas import DATE, WAREHOUSE_FIELDS, get_api_field_types, struct
from ludolake.sources.api import CatalogApi, RecordedApi
from ludolake.sources.landing import LandingZone, LandingReport
from ludolake.sources.runs import get_run_dir
from ludolake.sources.storage import make_dir, resolve_output_path
from ludolake.sources.tables import (
    read_language_codes,
    read_owner_ranks,
    read_responses,
)
from ludolake.sources.versions import VersionedTable
from ludolake.sources.warehouse import WarehouseTable

WAREHOUSE_SCHEMA = struct(WAREHOUSE_FIELDS)


class IncompleteFetchError(RuntimeError):
    """Raised when too many requests failed for the run to represent the full catalogue."""


@dataclass(frozen=True)
class RunReport:
    """Landing counts, load status and validation result for a single run."""

    run_date: date
    listing: LandingReport
    details: LandingReport
    loaded: bool
    validation: ValidationResult

    @property
    def passed(self) -> bool:
        return self.validation.passed


@dataclass(frozen=True)
class DailyJob:
    """A configured daily pipeline that can be run for any date.

    Writes `listing/` and `details/` (landing files), `curated/` (Parquet) and `results/`
    (validation results) under `root`. A rerun overwrites the run's files and the table's rows. Only
    validation results are appended, and requests that already succeeded against a live API are not
    resent. If `gated` is set, a run is validated first and loaded only if it passes.

    Value-level rules cannot detect missing rows, and an empty run passes all of them, so a run with
    more than `max_unanswered` failed requests is aborted before the load. None disables the limit.
    """

    spark: SparkSession
    api: CatalogApi
    root: str
    table: WarehouseTable
    codes: Mapping[str, str] = field(default_factory=presets.LANGUAGE_CODES.copy)
    rules: Sequence[Rule] = field(default_factory=standard_rules)
    excluded: Collection[int] = presets.EXCLUDED_APPIDS
    gated: bool = False
    max_unanswered: int | None = 0

    @property
    def curated_path(self) -> str:
        return join(self.root, "curated")

    @property
    def results(self) -> ResultStore:
        return ResultStore(self.spark, join(self.root, "results"))

    def run(self, run_date: date) -> RunReport:
        """Run all stages. Validation failures are returned in the report rather than raised."""
        listing_zone = LandingZone(self.spark, join(self.root, "listing"))
        details_zone = LandingZone(self.spark, join(self.root, "details"))

        listing_report = land_listing(self.api, [run_date], listing_zone)
        games = listing_zone.records(get_api_field_types("appid")).filter(
            F.col("run_date") == run_date
        )
        requests = detail_requests(games, self.api.detail_prefix, self.excluded)
        details_report = land_details(self.api, requests, [run_date], details_zone)
        failed_count = listing_report.set_aside + details_report.set_aside
        if self.max_unanswered is not None and failed_count > self.max_unanswered:
            raise IncompleteFetchError(
                f"{failed_count} requests of run {run_date} got no answer"
            )

        curated = curate_files(
            self.spark,
            get_run_dir(details_zone.records_path, run_date),
            get_run_dir(self.curated_path, run_date),
            self.codes,
        )

        if self.gated:
            validation = self.results.validate_run(curated, self.rules, run_date)
            if validation.passed:
                self.table.replace_rows(curated)
        else:
            self.table.replace_rows(curated)
            validation = self.results.validate_run(
                self.table.read(), self.rules, run_date
            )
        loaded = validation.passed or not self.gated
        return RunReport(run_date, listing_report, details_report, loaded, validation)


def daily_catalog_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for every recorded run, oldest first, and return each run's loaded rows."""
    root = resolve_output_path(spark, output_dir, "daily")
    responses = read_responses(spark, data_dir)
    job = DailyJob(
        spark,
        RecordedApi(responses),
        root,
        VersionedTable.new(spark, "games", WAREHOUSE_SCHEMA, root),
        codes=read_language_codes(spark, data_dir),
        rules=standard_rules(read_owner_ranks(spark, data_dir)),
        max_unanswered=None,
    )
    reports = [job.run(run_date) for run_date in collect_run_dates(responses)]

    make_dir(spark, job.curated_path)
    output_cols = ["appid", "title", "owners", "discount", "languagesAbbs"]
    schema = struct({"run_date": DATE, **WAREHOUSE_FIELDS})
    curated = spark.read.schema(schema).parquet(job.curated_path)
    run_date = F.col("run_date")
    run_passed = run_date.isin([report.run_date for report in reports if report.passed])
    processed_df = curated.filter(
        run_date.isin([report.run_date for report in reports])
    )
    return processed_df.select(run_date, *output_cols, run_passed.alias("run_passed"))
