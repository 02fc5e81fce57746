"""Curate records for the warehouse by dropping nested tags and abbreviating language names."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake import presets
from ludolake.functions.tokens import abbreviate_languages
from ludolake.operators.columns import (
    conform_to_schema,
    describe_schema,
    drop_columns,
    preview,
    replace_column,
    union_batches,
)
from ludolake.operators.ranking import top_n_per_group
from ludolake.operators.snapshots import distinct_records
from ludolake.schemas import API_FIELDS, CURATED_FIELDS, DATE, WAREHOUSE_FIELDS, struct
from ludolake.sources.landing import infer_json_schema, read_json_lines, restore_files
from ludolake.sources.storage import contains_path, resolve_output_path, write_parquet
from ludolake.sources.tables import read_language_codes, read_records

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def curate(
    records: DataFrame, codes: Mapping[str, str] = presets.LANGUAGE_CODES
) -> DataFrame:
    """Drop `tags` and `languages`, and append `languagesAbbs` as the last column.

    All rows and all other columns are preserved. Requires no shuffle or Python UDF.
    """
    abbreviated = abbreviate_languages(F.col("languages"), codes)
    return replace_column(
        drop_columns(records, "tags"), "languages", "languagesAbbs", abbreviated
    )


def infer_detail_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the detail files' schema, sorted by name and always including the standard API fields.

    Fields that map to a warehouse column use its type, so a single malformed value cannot widen
    the column to string for an entire run.
    """
    inferred = {
        field.name: field.dataType for field in infer_json_schema(spark, path, ["tags"])
    }
    fields = {
        name: WAREHOUSE_FIELDS.get(name, dtype) for name, dtype in inferred.items()
    } | API_FIELDS
    sorted_names = sorted(
        fields, key=lambda name: (name.lower(), name not in API_FIELDS, name)
    )
    return struct({name: fields[name] for name in sorted_names})


def curate_files(
    spark: SparkSession,
    landing_path: str,
    curated_path: str,
    codes: Mapping[str, str] = presets.LANGUAGE_CODES,
    schema: StructType | None = None,
) -> DataFrame:
    """Curate the detail files under `landing_path` to Parquet, overwriting `curated_path`.

    Malformed JSON lines are dropped. The output keeps the input's run partitions.
    Pass `schema` to skip schema inference. Returns the written table.
    """
    if contains_path(spark, curated_path, landing_path):
        raise ValueError(f"replacing {curated_path} would destroy the input")
    schema = schema or infer_detail_schema(spark, landing_path)
    records = read_json_lines(spark, landing_path, schema)
    curated = curate(records, codes)
    output_df = write_parquet(
        curated, curated_path, partition_by=records.columns[len(schema) :]
    )
    if log.isEnabledFor(logging.INFO):
        for stage, df in (("Landed", records), ("Curated", curated)):
            log.info("%s schema:\n%s", stage, _format_preview(describe_schema(df)))
        log.info("First rows:\n%s", _format_preview(preview(output_df, PREVIEW_ROWS)))
    return output_df


def _format_preview(preview_df: DataFrame) -> str:
    return preview_df.toPandas().to_string(index=False, max_colwidth=40)


def curate_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the archived detail files and return the API fields from the Parquet output."""
    landing_path = restore_files(spark, data_dir, "details")
    codes = read_language_codes(spark, data_dir)
    curated = curate_files(
        spark, landing_path, resolve_output_path(spark, output_dir, "curated"), codes
    )
    return conform_to_schema(curated, struct({"run_date": DATE, **CURATED_FIELDS}))


def describe_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the schema of the archived detail files before and after curation."""
    landing_path = restore_files(spark, data_dir, "details")
    schema = infer_detail_schema(spark, landing_path)
    records = read_json_lines(spark, landing_path, schema).drop("run_date")
    return union_batches(
        describe_schema(records).select(F.lit("landed").alias("stage"), "*"),
        describe_schema(curate(records)).select(F.lit("curated").alias("stage"), "*"),
    )


def preview_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 curated records per run, ranked by appid.

    Ranking uses only the key columns. The 20 selected IDs per run are broadcast, so the wide
    columns of the remaining records are never shuffled.
    """
    records = read_records(spark, data_dir)
    ids = records.select("run_date", "record_id", "appid").distinct()
    order = [F.asc_nulls_last("appid"), "record_id"]
    top_ids = top_n_per_group(ids, ["run_date"], order, PREVIEW_ROWS).select(
        "record_id", "position"
    )
    preview_df = distinct_records(records.join(F.broadcast(top_ids), "record_id"))
    return curate(preview_df, read_language_codes(spark, data_dir)).select(
        "run_date",
        "position",
        "record_id",
        "appid",
        "title",
        "owners",
        "discount",
        "languagesAbbs",
    )
