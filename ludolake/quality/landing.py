"""Landing file audits: schema inference and record loss during JSON parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.expressions import safe_divide
from ludolake.functions.json_text import parse_variant_map, starts_with_json_object
from ludolake.operators.balance import spread
from ludolake.operators.columns import conform_to_schema
from ludolake.schemas import TABLE_SCHEMAS
from ludolake.sources.landing import restore_landing, with_record_json
from ludolake.sources.tables import read_table

_FILE_KEYS = ["run_date", "file_kind"]

# Integers that overflow 64 bits are represented as decimals with scale 0.
_INTEGER_TYPES = r"\A(?:BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"


def _normalize_variant_type(variant_type: Column) -> Column:
    return (
        F.when(variant_type.rlike(_INTEGER_TYPES), "long")
        .when(variant_type.startswith("DECIMAL") | (variant_type == "DOUBLE"), "double")
        .when(variant_type == "OBJECT", "struct")
        .when(variant_type.isin("BOOLEAN", "ARRAY", "STRING"), F.lower(variant_type))
    )


def infer_field_types(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Infer a common type for each top-level field in each group's JSON lines.

    Nulls and empty strings are compatible with any type. All groups are processed in one pass.
    A group containing a line with no fields also gets a row with a null field.
    """
    line, value = F.col("value"), F.col("field_value")
    fields = F.when(starts_with_json_object(line), parse_variant_map(line))
    exploded_df = lines.select(
        *by, F.explode_outer(fields).alias("field", "field_value")
    )
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    typed_df = exploded_df.withColumn("type", variant_type)
    is_empty = F.when(F.col("type") == "STRING", value.cast("string") == "").otherwise(
        False
    )
    observed_types = typed_df.select(
        *by, "field", F.when(~is_empty, F.col("type")).alias("type")
    ).distinct()

    distinct_types = F.sort_array(
        F.array_distinct(F.collect_list(_normalize_variant_type(F.col("type"))))
    )
    field_type = (
        F.when(F.size(distinct_types) == 1, F.get(distinct_types, 0))
        .when(distinct_types == F.array(F.lit("double"), F.lit("long")), "double")
        .otherwise("string")
    )
    return observed_types.groupBy(*by, "field").agg(field_type.alias("field_type"))


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's schema and flag fields absent from the previous run."""
    lines = spark.read.text(restore_landing(spark, data_dir))
    fields = infer_field_types(
        conform_to_schema(lines, TABLE_SCHEMAS["landing_lines"]), _FILE_KEYS
    )

    file_no = F.dense_rank().over(Window.partitionBy("file_kind").orderBy("run_date"))
    numbered_df = fields.withColumn("file_no", file_no).filter(
        F.col("field").isNotNull()
    )
    last_seen_file_no = F.lag("file_no", default=0).over(
        Window.partitionBy("file_kind", "field").orderBy("run_date")
    )
    return numbered_df.select(
        *_FILE_KEYS,
        "field",
        F.row_number()
        .over(Window.partitionBy(*_FILE_KEYS).orderBy("field"))
        .alias("position"),
        "field_type",
        (last_seen_file_no != F.col("file_no") - 1).alias("is_new"),
    )


def landing_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landing file's lines by whether they contain a record and parse as JSON."""
    classified_lines = with_record_json(
        spread(read_table(spark, data_dir, "landing_lines"))
    ).select(
        *_FILE_KEYS,
        F.col("record").isNotNull().alias("is_record"),
        starts_with_json_object(F.col("value")).alias("parses"),
    )
    is_record = F.col("is_record")
    is_parseable = F.col("parses")
    lost_count = F.count_if(is_record & ~is_parseable)
    return classified_lines.groupBy(*_FILE_KEYS).agg(
        F.count("*").alias("lines"),
        F.count_if(is_record & is_parseable).alias("kept"),
        lost_count.alias("lost"),
        F.count_if(~is_record & is_parseable).alias("json_only"),
        F.count_if(~is_record & ~is_parseable).alias("unreadable"),
        safe_divide(lost_count, F.count_if(is_record)).alias("loss_share"),
    )
