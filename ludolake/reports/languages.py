"""Reports on game language coverage and names missing from the language code lookup."""

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import map_lookup
from ludolake.functions.tokens import (
    ascii_lower,
    parse_language_names,
    normalize_languages,
    map_token,
)
from ludolake.operators.snapshots import latest_games
from ludolake.sources.storage import resolve_output_path, write_parquet
from ludolake.sources.tables import read_language_codes, read_records

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of games that support each language."""
    records = read_records(spark, data_dir)
    total_games = records.agg(F.count_distinct("appid")).scalar()
    languages = normalize_languages(
        F.col("languages"), read_language_codes(spark, data_dir)
    )
    return (
        latest_games(records)
        .select(F.explode(languages).alias("language"))
        .groupBy("language")
        .agg(F.count("*").alias("games"))
        .withColumn("share", F.col("games") / total_games)
    )


def explode_game_languages(games: DataFrame, codes: Mapping[str, str]) -> DataFrame:
    """Explode language lists into one row per game and language, retaining the source names."""
    exploded_df = games.select(
        "appid",
        F.posexplode(parse_language_names(F.col("languages"))).alias("pos", "name"),
    )
    return (
        exploded_df.groupBy("appid", map_token(F.col("name"), codes).alias("language"))
        .agg(
            (F.min("pos") + 1).alias("position"),
            F.count("*").cast("int").alias("mentions"),
            F.sort_array(F.collect_set("name")).alias("source_names"),
        )
        .withColumn("known", F.col("language").isin(sorted(set(codes.values()))))
        .select("appid", "language", "position", "mentions", "known", "source_names")
    )


def language_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the game-language bridge table, which avoids column width truncation."""
    games = latest_games(read_records(spark, data_dir))
    bridge = explode_game_languages(games, read_language_codes(spark, data_dir))
    return write_parquet(
        bridge, resolve_output_path(spark, output_dir, "game_languages")
    )


def unknown_language_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped language names, suggesting a code where a case-insensitive match exists."""
    codes = read_language_codes(spark, data_dir)
    by_code_descending = sorted(codes.items(), key=lambda entry: entry[1], reverse=True)
    min_code_by_name = {
        name.translate(_ASCII_LOWER): code for name, code in by_code_descending
    }

    unmapped_names = F.filter(
        parse_language_names(F.col("languages")), lambda name: ~name.isin(list(codes))
    )
    occurrences = (
        read_records(spark, data_dir)
        .select(
            "record_id", "appid", "run_date", F.explode(unmapped_names).alias("piece")
        )
        .distinct()
    )
    return (
        occurrences.groupBy("piece")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("appid").alias("games"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .withColumn(
            "suggested_code", map_lookup(ascii_lower(F.col("piece")), min_code_by_name)
        )
    )
