"""Extract the game listing, select IDs, fetch their details and write both to the landing zone.

Each stage processes any number of runs in one pass and overwrites their previous output.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.functions.json_text import (
    extract_json_records,
    object_values,
    parse_record,
)
from ludolake.functions.urls import (
    build_url,
    is_detail_url,
    page_number,
    parse_key_list,
    url_source,
)
from ludolake.operators.bounded import collect_run_dates
from ludolake.operators.columns import flatten_struct, union_batches
from ludolake.operators.keys import drop_null_keys, exclude_keys, project_keys
from ludolake.schemas import LONG, TEXT, get_api_field_types, build_record_schema
from ludolake.sources.api import (
    CatalogApi,
    RecordedApi,
    answer_requests,
    is_usable,
    resolve_requests,
)
from ludolake.sources.landing import (
    LandingZone,
    LandingReport,
    read_lines,
    restore_files,
    with_record_json,
)
from ludolake.sources.storage import (
    resolve_output_path,
    make_scratch_path,
    write_parquet,
)
from ludolake.sources.tables import read_responses, read_table

log = logging.getLogger(__name__)


def land_listing(
    api: CatalogApi, run_dates: Sequence[date], landing: LandingZone
) -> LandingReport:
    """Write each listing page's records to the landing zone and quarantine failed pages."""
    pages = resolve_requests(api.listing_responses(run_dates))
    null_placeholder = F.array(F.lit(None).cast("string"))
    records = F.coalesce(object_values(F.col("body")), null_placeholder)
    rows = pages.select("run_date", "url", F.explode(records).alias("record"))
    report = landing.write(rows, run_dates, origin=["url"])
    log.info(
        "Landed %d listing records; %d pages unanswered",
        report.landed,
        report.set_aside,
    )
    return report


def land_details(
    api: CatalogApi,
    requests: DataFrame,
    run_dates: Sequence[date],
    landing: LandingZone,
) -> LandingReport:
    """Write one record per (run_date, url) request to the landing zone and quarantine failures.

    Duplicate requests are sent once but written once per occurrence. Extra columns in `requests`
    are stored as the record's origin metadata.
    """
    responses = answer_requests(requests, api.detail_responses(requests, run_dates))
    origin = [*(name for name in requests.columns if name != "run_date"), "response_id"]
    report = landing.write(
        responses.withColumnRenamed("body", "record"), run_dates, origin
    )
    log.info(
        "Landed %d detail records; %d requests unanswered",
        report.landed,
        report.set_aside,
    )
    return report


def detail_requests(
    listing: DataFrame,
    prefix: str = presets.DETAIL_PREFIX,
    excluded: Collection[int] = presets.EXCLUDED_APPIDS,
) -> DataFrame:
    """Build a (run_date, appid, url) request per listing record, skipping null and excluded IDs."""
    ids = drop_null_keys(project_keys(listing, "appid", "run_date"), "appid")
    return exclude_keys(ids, "appid", excluded).withColumn(
        "url", build_url(prefix, F.col("appid"))
    )


def requests_from_id_lists(
    id_lists: DataFrame, prefix: str = presets.DETAIL_PREFIX
) -> DataFrame:
    """Explode stringified ID lists into one (run_date, list_id, url) request per ID."""
    ids = id_lists.select(
        "run_date", "list_id", F.explode(parse_key_list(F.col("id_text"))).alias("id")
    )
    return ids.select(
        "run_date", "list_id", build_url(prefix, F.col("id")).alias("url")
    )


def save_detail_ids(
    spark: SparkSession,
    listing_path: str,
    output_dir: str,
    excluded: Collection[int] = presets.EXCLUDED_APPIDS,
    prefix: str = presets.DETAIL_PREFIX,
) -> DataFrame:
    """Build and save detail requests from listing files containing Python dict literals or JSON.

    The requests are written to `<output_dir>/ids` and returned. Unparseable lines are written to
    `<output_dir>/rejected`.
    """
    record = F.col("record")
    lines = with_record_json(read_lines(spark, listing_path)).select(
        "run_date",
        parse_record(record, build_record_schema("appid"))["appid"].alias("appid"),
        F.when(record.isNull(), F.col("value")).alias("rejected_line"),
    )
    # Materialize this narrow projection so that each line is parsed only once for both outputs.
    parsed = write_parquet(lines, make_scratch_path(spark, "listed"))
    rejected = parsed.filter(F.col("rejected_line").isNotNull()).drop("appid")
    write_parquet(rejected, join(output_dir, "rejected"))
    requests = detail_requests(parsed, prefix, excluded)
    return write_parquet(requests, join(output_dir, "ids"), partition_by=["run_date"])


def extract_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every recorded run's listing to the landing zone and read the records back."""
    responses = read_responses(spark, data_dir)
    landing = LandingZone(spark, resolve_output_path(spark, output_dir, "listing"))
    land_listing(RecordedApi(responses), collect_run_dates(responses), landing)
    fields = get_api_field_types(
        "appid", "title", "publisher", "owners", "ccu", "price", "discount"
    )
    records = landing.records(fields, origin={"url": TEXT})
    return records.select("run_date", page_number(F.col("url")).alias("page"), *fields)


def select_detail_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded: Collection[int] = presets.EXCLUDED_APPIDS,
) -> DataFrame:
    """Build detail requests from the archived listing files, one per listing record."""
    listing_path = restore_files(spark, data_dir, "listing")
    root = resolve_output_path(spark, output_dir, "detail_ids")
    return save_detail_ids(spark, listing_path, root, excluded)


def extract_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch details for the ID lists into the landing zone and read back one row per request."""
    api = RecordedApi(read_responses(spark, data_dir))
    id_lists = read_table(spark, data_dir, "id_lists")
    landing = LandingZone(spark, resolve_output_path(spark, output_dir, "details"))
    land_details(
        api, requests_from_id_lists(id_lists), collect_run_dates(id_lists), landing
    )
    origin = {"list_id": LONG, "url": TEXT}
    fields = get_api_field_types("appid", "title", "owners", "discount", "languages")
    return union_batches(
        landing.records(fields, origin).withColumn("answered", F.lit(True)),
        landing.set_aside(origin).withColumn("answered", F.lit(False)),
    ).select("run_date", *origin, "answered", *fields)


def union_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union listing and detail records from all usable responses, with nulls for missing fields."""
    url = F.col("url")
    schema = build_record_schema(
        "appid",
        "title",
        "owners",
        "discount",
        "genre",
        "languages",
        "rating",
        "platforms",
    )
    keys = ["response_id", "run_date", "source"]
    records = (
        read_responses(spark, data_dir)
        .filter(is_usable())
        .withColumn("source", url_source(url))
        .select(
            *keys,
            F.explode(extract_json_records(F.col("body"), is_detail_url(url))).alias(
                "text"
            )
        )
        .select(*keys, parse_record(F.col("text"), schema).alias("record"))
    )
    return flatten_struct(records, keys, "record")
