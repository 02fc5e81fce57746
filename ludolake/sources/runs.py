"""Tables partitioned by run date, so one run can be reprocessed without affecting the others."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ludolake.sources.storage import list_dir, make_dir


def get_run_dir(path: str, run_date: date) -> str:
    """Return the partition directory for a run."""
    return join(path, f"run_date={run_date.isoformat()}")


def get_outcome_dir(path: str, outcome: str) -> str:
    """Return the directory that contains an outcome's run partitions."""
    return join(path, f"outcome={outcome}")


def overwrite_run_partitions(df: DataFrame, path: str) -> None:
    """Write Parquet, overwriting only the `run_date` partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date").parquet(path)


def overwrite_run_text_partitions(
    lines: DataFrame,
    path: str,
    run_dates: Iterable[date],
    outcomes: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Write (outcome, run_date, value) rows as text, overwriting the given runs' partitions.

    All outcomes are written in one pass, each to `<path>/outcome=<outcome>/run_date=<run>`.
    `options` are passed to the file system. Returns the line count for each outcome.
    """
    spark = lines.sparkSession
    options = options or {}
    observation = Observation()
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    ]
    partitions = F.collect_set(F.struct("outcome", "run_date")).alias("_folders")
    (
        lines.select("outcome", "run_date", "value")
        .observe(observation, partitions, *counts)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy("outcome", "run_date")
        .text(path)
    )
    metrics = observation.get
    written_partitions = {
        tuple(partition) for partition in metrics.get("_folders") or []
    }

    # A partition that received no rows may still hold stale data from an earlier attempt.
    empty_df = spark.range(0).select(F.lit("").alias("value"))
    for run_date in run_dates:
        for outcome in outcomes:
            partition_dir = get_run_dir(get_outcome_dir(path, outcome), run_date)
            if (outcome, run_date) in written_partitions:
                continue
            if list_dir(spark, partition_dir, options):
                empty_df.write.mode("overwrite").options(**options).text(partition_dir)
            else:
                make_dir(spark, partition_dir, options)
    return {outcome: metrics.get(outcome) or 0 for outcome in outcomes}
