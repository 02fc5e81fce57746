"""Append-only storage and summary reporting for validation outcomes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.expressions import total
from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.columns import conform_to_schema
from ludolake.operators.ranking import first_row_per_group
from ludolake.quality.rules import (
    OUTCOME_FIELDS,
    Rule,
    evaluate_quality_gate,
    run_suite,
)
from ludolake.schemas import DATE, TEXT, TIMESTAMP, struct
from ludolake.sources.storage import make_dir, make_unique_name, write_parquet

log = logging.getLogger(__name__)

RUN_NAME_TIME_FORMAT = "%Y%m%d-%H%M%S"

_STORED_SCHEMA = struct(
    {"run_name": TEXT, "checked_at": TIMESTAMP, "run_date": DATE, **OUTCOME_FIELDS}
)


class ValidationFailedError(RuntimeError):
    """Raised when at least one run fails a quality rule."""


@dataclass(frozen=True)
class ValidationResult:
    """The persisted outcomes of one validation check and the runs that failed it."""

    outcomes: DataFrame
    failed_runs: tuple[date, ...]

    @property
    def passed(self) -> bool:
        return not self.failed_runs

    def raise_if_failed(self) -> None:
        """Raise `ValidationFailedError` if any run failed, e.g. to fail a scheduler task."""
        if self.failed_runs:
            raise ValidationFailedError(
                f"runs that failed: {', '.join(map(str, self.failed_runs))}"
            )


@dataclass(frozen=True)
class ResultStore:
    """Append-only outcome store. Each check writes a new partition under `path`."""

    spark: SparkSession
    path: str

    def append(
        self, outcomes: DataFrame, checked_at: datetime | None = None
    ) -> DataFrame:
        """Persist outcomes, giving each run a `run_name` prefixed with the check timestamp."""
        checked_at = (checked_at or datetime.now(UTC)).astimezone(UTC)
        timestamp = checked_at.strftime(RUN_NAME_TIME_FORMAT)
        timestamped_df = outcomes.withColumns(
            {
                "run_name": F.concat_ws(
                    "-", F.lit(timestamp), F.lit("run"), F.col("run_date")
                ),
                "checked_at": F.lit(checked_at),
            }
        )
        partition_path = join(self.path, f"check_id={make_unique_name(timestamp)}")
        return write_parquet(
            conform_to_schema(timestamped_df, _STORED_SCHEMA),
            partition_path,
            mode="errorifexists",
        )

    def history(self) -> DataFrame:
        """Read all stored outcomes, including their `check_id`."""
        make_dir(self.spark, self.path)
        schema = struct(
            {
                **{field.name: field.dataType for field in _STORED_SCHEMA},
                "check_id": TEXT,
            }
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def _record(self, outcomes: DataFrame) -> ValidationResult:
        stored_outcomes = self.append(outcomes)
        failed_runs = collect_run_dates(
            evaluate_quality_gate(stored_outcomes, ["run_date"]).filter(
                ~F.col("passed")
            )
        )
        if failed_runs:
            log.warning(
                "Runs that failed validation: %s", ", ".join(map(str, failed_runs))
            )
        return ValidationResult(stored_outcomes, tuple(failed_runs))

    def validate_runs(
        self, records: DataFrame, rules: Sequence[Rule]
    ) -> ValidationResult:
        """Validate each `run_date` separately and persist both passing and failing outcomes."""
        return self._record(run_suite(records, rules, by=["run_date"]))

    def validate_run(
        self, records: DataFrame, rules: Sequence[Rule], run_date: date
    ) -> ValidationResult:
        """Validate the entire DataFrame as one run, even if empty, and persist the outcomes."""
        return self._record(
            run_suite(records, rules).withColumn("run_date", F.lit(run_date))
        )


def summarize_outcomes(history: DataFrame) -> DataFrame:
    """Summarize the latest check for each suite and run."""
    checks = history.groupBy("suite", "run_date", "checked_at", "check_id").agg(
        F.count("*").alias("rules"),
        F.count_if("success").alias("rules_passed"),
        F.bool_and("success").alias("success"),
        total("unexpected_count").alias("unexpected_total"),
    )
    latest_checks = first_row_per_group(
        checks, ["suite", "run_date"], [F.desc("checked_at"), F.desc("check_id")]
    )
    cumulative_window = Window.partitionBy("suite").orderBy("run_date")
    last_success = F.max(F.when(F.col("success"), F.col("run_date"))).over(
        cumulative_window
    )
    return latest_checks.drop("checked_at", "check_id").withColumn(
        "last_success_date", last_success
    )
