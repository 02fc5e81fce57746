"""Data profiling and sampling for choosing quality rules and verifying them manually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import total
from ludolake.operators.columns import column, union_batches
from ludolake.operators.ranking import top_n_per_group
from ludolake.schemas import API_FIELDS
from ludolake.sources.tables import read_records


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, lengths and the mode of each column, cast to string, per group.

    Values are pre-aggregated, so a column dominated by one value shuffles very little data. Each
    column is scanned by separate tasks, so no task holds the distinct values of all columns.
    This is cheap on columnar storage; materialize `df` first if it is expensive or nondeterministic.
    """

    def unpivot_column(name: str) -> DataFrame:
        string_value = column(name).cast("string")
        return df.select(
            *by, F.lit(name).alias("column_name"), string_value.alias("value")
        )

    value_counts = (
        union_batches(*map(unpivot_column, columns))
        .groupBy(*by, "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("fewer"), value))
    )
    return value_counts.groupBy(*by, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        total(F.when(value.isNull(), frequency)).alias("null_count"),
        total(F.when(value == "", frequency)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["fewer"]).alias("top_count"),
    )


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding `stratum_size` and a sampling `weight`.

    Rows are ordered by a hash of their unique key, so sampling is uniform within each stratum and
    deterministic for a given input and seed. Null is treated as a regular stratum value.
    """
    stratified_df = df.withColumn("_stratum", F.struct(*strata))
    stratum_sizes = stratified_df.groupBy("_stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sampled_df = top_n_per_group(
        stratified_df, ["_stratum"], [F.xxhash64(F.lit(seed), key), key], size, "_draw"
    )
    weight = F.col("stratum_size") / F.least(F.col("stratum_size"), F.lit(size))
    return (
        sampled_df.join(stratum_sizes, "_stratum")
        .withColumn("weight", weight)
        .drop("_stratum", "_draw")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each API column per run, including duplicate records."""
    return profile_columns(
        read_records(spark, data_dir), list(API_FIELDS), by=["run_date"]
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of records, stratified by run and `owners` value."""
    sample_columns = ["record_id", "run_date", "owners", "appid", "discount"]
    records = read_records(spark, data_dir).select(*sample_columns).distinct()
    return stratified_sample(records, "record_id", ["run_date", "owners"], size, seed)
