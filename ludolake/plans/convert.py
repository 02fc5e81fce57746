"""Convert legacy landing files from Python dict literals to JSON Lines without data loss."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ludolake.functions.json_text import starts_with_json_object
from ludolake.operators.balance import spread
from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.columns import union_batches
from ludolake.plans.curate import curate
from ludolake.schemas import API_FIELDS, LONG, TEXT, get_api_field_types, struct
from ludolake.sources.landing import (
    LandingZone,
    LandingReport,
    parse_literal_lines,
    read_lines,
    restore_files,
    with_record_json,
)
from ludolake.sources.storage import resolve_output_path, write_parquet
from ludolake.sources.tables import read_language_codes, read_table


def convert_literal_lines(
    lines: DataFrame, run_dates: Sequence[date], landing: LandingZone
) -> LandingReport:
    """Write parseable (run_date, value) lines to the landing zone and quarantine the rest verbatim.

    Null fields are preserved. Extra columns in `lines` are stored as the record's origin metadata.
    """
    origin = [name for name in lines.columns if name not in ("run_date", "value")] or [
        "run_date"
    ]
    return landing.write(with_record_json(lines), run_dates, origin, evidence=["value"])


def read_literal_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the archived landing lines and read the output back, one row per input line."""
    lines = read_table(spark, data_dir, "landing_lines")
    landing = LandingZone(spark, resolve_output_path(spark, output_dir, "converted"))
    convert_literal_lines(spread(lines), collect_run_dates(lines), landing)

    origin = {"line_id": LONG}
    fields = get_api_field_types("appid", "title", "discount", "languages", "mature")
    accepted = landing.records(
        {**fields, "tags": MapType(TEXT, TEXT)}, origin
    ).withColumns(
        {"accepted": F.lit(True), "tag_count": F.greatest(F.size("tags"), F.lit(0))}
    )
    rejected = landing.set_aside(origin).withColumn("accepted", F.lit(False))
    return union_batches(accepted, rejected).select(
        "line_id", "accepted", *fields, "tag_count"
    )


def recover_lost_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate, write and return the detail records that the JSON reader drops.

    Append them to the output of `curate_landing` to backfill it without a full reprocess.
    """
    lines = read_lines(spark, restore_files(spark, data_dir, "details"))
    non_json_lines = lines.filter(~starts_with_json_object(F.col("value")))
    records = parse_literal_lines(non_json_lines, struct(API_FIELDS))
    curated = curate(records, read_language_codes(spark, data_dir))
    return write_parquet(curated, resolve_output_path(spark, output_dir, "recovered"))
