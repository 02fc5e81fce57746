"""Audit the response log for fetch completeness and requests that need to be retried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import pushdown_barrier, total
from ludolake.functions.json_text import extract_json_records, parse_record
from ludolake.functions.urls import is_detail_url, url_source
from ludolake.schemas import build_record_schema
from ludolake.sources.api import resolve_requests
from ludolake.sources.http import REQUEST_KEY, is_usable
from ludolake.sources.tables import read_responses

THROTTLED = 429


def run_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, requests, successes, successful retries and records per run and source."""
    url = F.col("url")
    record_count = F.when(
        is_usable(), F.size(extract_json_records(F.col("body"), is_detail_url(url)))
    )
    attempts = (
        read_responses(spark, data_dir)
        .select(
            *REQUEST_KEY, "fetched_at", "response_id", record_count.alias("records")
        )
        .distinct()
    )
    attempt = F.struct("fetched_at", "response_id", "records")
    request_stats = attempts.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.min(attempt).alias("first"),
        F.min(F.when(F.col("records").isNotNull(), attempt)).alias("answer"),
    )
    return request_stats.groupBy("run_date", url_source(url).alias("source")).agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("requests"),
        F.count("answer").alias("answered"),
        F.count_if(F.col("answer.response_id") != F.col("first.response_id")).alias(
            "retried"
        ),
        total("answer.records").alias("records"),
    )


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no usable response in their run, with the cause of the last failure."""
    attempts = (
        read_responses(spark, data_dir)
        .withColumn("ok", is_usable())
        .select(*REQUEST_KEY, "fetched_at", "response_id", "status", "error", "ok")
        .distinct()
    )
    request_stats = attempts.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.min("fetched_at").alias("first_attempt_at"),
        F.max(F.struct("fetched_at", "response_id", "status", "error")).alias("last"),
        F.bool_or("ok").alias("answered"),
    )
    status = F.col("last.status")
    cause = (
        F.when(status.isNull(), "connection")
        .when(status == THROTTLED, "throttled")
        .when(status == 200, "bad_body")
        .otherwise("http_error")
    )
    return request_stats.filter(~F.col("answered")).select(
        *REQUEST_KEY,
        "attempts",
        "first_attempt_at",
        F.col("last.fetched_at").alias("last_attempt_at"),
        status.alias("last_status"),
        F.col("last.error").alias("last_error"),
        cause.alias("cause"),
    )


def reconcile_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per run and game that listing and detail records exist and match on owners and price."""
    is_detail = F.col("is_detail")
    record = parse_record(
        F.col("text"), build_record_schema("appid", "owners", "price")
    )
    records = (
        resolve_requests(read_responses(spark, data_dir))
        .filter(F.col("body").isNotNull())
        .withColumn("is_detail", is_detail_url(F.col("url")))
        .withColumn("text", F.explode(extract_json_records(F.col("body"), is_detail)))
        .select("run_date", is_detail, pushdown_barrier(record).alias("record"))
        .filter(F.col("record.appid").isNotNull())
    )
    game_stats = records.groupBy("run_date", F.col("record.appid").alias("appid")).agg(
        F.count_if(~is_detail).alias("listing_records"),
        F.count_if(is_detail).alias("detail_records"),
        (F.min("record") == F.max("record")).alias("agrees"),
    )
    outcome = (
        F.when(F.col("detail_records") == 0, "no_details")
        .when(F.col("listing_records") == 0, "not_listed")
        .when(F.col("agrees"), "agrees")
        .otherwise("differs")
    )
    return game_stats.withColumn("outcome", outcome).drop("agrees")
