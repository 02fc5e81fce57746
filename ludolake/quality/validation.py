"""Jobs that validate stored snapshots against data quality rules."""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.functions.tokens import abbreviate_languages
from ludolake.operators.columns import column, register_view
from ludolake.quality.results import ResultStore, ValidationResult, summarize_outcomes
from ludolake.quality.rules import (
    Rule,
    check_max_length,
    rules_from_table,
    run_suite,
    standard_rules,
)
from ludolake.sources.storage import (
    resolve_output_path,
    make_unique_name,
    write_parquet,
)
from ludolake.sources.tables import (
    read_language_codes,
    read_owner_ranks,
    read_records,
    read_table,
)
from ludolake.sources.warehouse import read_batch

_METRIC_COLUMNS = ["row_count", "evaluated_count", "unexpected_count", "success"]

_TEXT_COLUMNS = [
    "title",
    "developer",
    "publisher",
    "genre",
    "languages",
    "languagesAbbs",
]


def validate_table(
    table_or_query: str, rules: Sequence[Rule], store: ResultStore
) -> ValidationResult:
    """Validate each run in a table or query result and persist the outcomes."""
    return store.validate_runs(read_batch(store.spark, table_or_query), rules)


def check_rule_table(
    spark: SparkSession, table_or_query: str, rules_df: DataFrame
) -> DataFrame:
    """Evaluate every rule in `rules_df` against each run in a table or query result."""
    return run_suite(
        read_batch(spark, table_or_query), rules_from_table(rules_df), by=["run_date"]
    )


def measure_widths(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    limit: int = presets.COLUMN_WIDTH,
) -> DataFrame:
    """Count values exceeding `limit` in characters and in UTF-8 bytes, per group and column."""

    def build_width_metrics(name: str):
        too_long_count = F.count_if(check_max_length(name, limit).is_broken(df))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("evaluated_count"),
            too_long_count.alias("over_chars"),
            F.count_if(F.octet_length(column(name)) > limit).alias("over_bytes"),
            F.max(F.length(column(name))).alias("max_chars"),
            (too_long_count == 0).alias("success"),
        )

    metrics_df = df.groupBy(*by).agg(
        F.array(*map(build_width_metrics, columns)).alias("widths")
    )
    return metrics_df.select(*by, F.inline_outer("widths"))


def _register_records_view(spark: SparkSession, data_dir: str) -> str:
    view_name = make_unique_name("game_records")
    register_view(read_records(spark, data_dir), view_name)
    return view_name


def validate_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all snapshots against the standard rules and persist one outcome per run and rule.

    `run_passed` tells the caller which runs failed.
    """
    store = ResultStore(spark, resolve_output_path(spark, output_dir, "results"))
    rules = standard_rules(read_owner_ranks(spark, data_dir))
    outcomes = validate_table(
        _register_records_view(spark, data_dir), rules, store
    ).outcomes
    run_passed = (
        F.bool_and("success").over(Window.partitionBy("run_name")).alias("run_passed")
    )
    return outcomes.select(
        "run_date", "column_name", "rule_kind", *_METRIC_COLUMNS, run_passed, "run_name"
    )


def run_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all snapshots against the rule table and return one row per run and rule."""
    rules_df = read_table(spark, data_dir, "quality_rules")
    outcomes = check_rule_table(
        spark, _register_records_view(spark, data_dir), rules_df
    )
    return outcomes.select("run_date", "rule_id", "suite", *_METRIC_COLUMNS)


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the outcome of every rule on every run, then rebuild the report from the result store."""
    root = resolve_output_path(spark, output_dir, "quality")
    store = ResultStore(spark, join(root, "results"))
    rules_df = read_table(spark, data_dir, "quality_rules")
    store.append(
        check_rule_table(spark, _register_records_view(spark, data_dir), rules_df)
    )
    return write_parquet(summarize_outcomes(store.history()), join(root, "report"))


def check_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's text columns, including raw and abbreviated languages, fit the warehouse."""
    abbreviated = abbreviate_languages(
        F.col("languages"), read_language_codes(spark, data_dir)
    )
    records = read_records(spark, data_dir).withColumn("languagesAbbs", abbreviated)
    return measure_widths(records, _TEXT_COLUMNS, by=["run_date"])
