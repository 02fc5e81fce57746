"""Flatten nested tags for a warehouse, as one column per tag or one string per game."""

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import collection_literal
from ludolake.functions.tags import (
    TAG_PREFIX,
    distinct_tag_name,
    present_names,
    safe_tag_name,
    tag_string,
    tag_votes,
)
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.columns import (
    flatten_struct,
    names_with_prefix,
    select_by_prefix,
    union_batches,
)
from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import with_row_numbers
from ludolake.operators.snapshots import daily_snapshots, latest_games
from ludolake.sources.storage import (
    materialize,
    resolve_output_path,
    make_scratch_path,
    working_tables,
    write_parquet,
)
from ludolake.sources.tables import read_records

WIDE_TABLE_KEY = "tagged_appid"

# Stay just under typical warehouse limits on columns per table.
COLUMNS_PER_GROUP = 1_000


def distinct_tags(records_df: DataFrame) -> DataFrame:
    """Return the distinct tags across all records."""
    return records_df.select(
        F.explode(tag_votes(F.col("tags"))["tag"]).alias("tag")
    ).distinct()


def _with_column_names(tags_df: DataFrame) -> DataFrame:
    """Add `base_name`, its tag count (`sharing`) and a unique `column_name` to distinct tags."""
    tag, base_name = F.col("tag"), F.col("base_name")
    named_df = tags_df.withColumn("base_name", safe_tag_name(tag))
    named_df = named_df.withColumn("folded", F.lower(base_name))
    name_counts_df = named_df.groupBy("folded").agg(F.count("*").alias("sharing"))
    column_name = F.when(F.col("sharing") > 1, distinct_tag_name(tag)).otherwise(
        base_name
    )
    joined_df = lookup_join(named_df, name_counts_df, ["folded"]).drop("folded")
    return joined_df.withColumn("column_name", column_name)


@dataclass(frozen=True)
class WideTags:
    """A wide table in `folder` with one vote column per tag, split into column groups.

    All groups share a join key. Group 0 contains every game; other groups contain only games with
    at least one of their tags. The tag set stays distributed regardless of cardinality: only one
    group's column names are collected to the driver at a time.
    """

    spark: SparkSession
    folder: str

    def write(
        self, games_df: DataFrame, group_columns: int = COLUMNS_PER_GROUP
    ) -> "WideTags":
        """Parse tags once and write them in sorted order, `group_columns` columns per group."""
        with working_tables():
            tag_vote_pairs = F.inline_outer(tag_votes(F.col("tags")))
            votes_df = materialize(
                games_df.select(F.col("appid").alias(WIDE_TABLE_KEY), tag_vote_pairs),
                "tag_votes",
            )
            named_df = _with_column_names(votes_df.select("tag").dropna().distinct())
            numbered_df, num_tags = with_row_numbers(
                named_df.select("tag", "column_name"), ["tag"], "number"
            )
            group_expr = F.expr(f"CAST(number DIV {group_columns} AS int)")
            mapping_df = numbered_df.withColumn("column_group", group_expr)
            mapping_df = write_parquet(mapping_df, join(self.folder, "columns"))

            all_games_df = votes_df.select(
                WIDE_TABLE_KEY, F.lit(0).alias("column_group")
            )
            map_entry = F.when(F.col("votes").isNotNull(), F.struct("number", "votes"))
            sparse_df = (
                union_batches(votes_df.join(mapping_df, "tag"), all_games_df)
                .groupBy(WIDE_TABLE_KEY, "column_group")
                .agg(F.map_from_entries(F.collect_list(map_entry)).alias("cells"))
            )
            if num_tags > group_columns:
                sparse_df = materialize(
                    sparse_df, "sparse_rows", partition_by=["column_group"]
                )
            for group_id in range(max(1, -(-num_tags // group_columns))):
                in_group = F.col("column_group") == group_id
                columns = mapping_df.filter(in_group).select("number", "column_name")
                columns = sorted(collect_bounded(columns, "columns", group_columns))
                fields_sql = ", ".join(
                    f"cells[{index}L] AS {name}" for index, name in columns
                )
                nested_df = sparse_df.filter(in_group).withColumn(
                    "cells", F.expr(f"struct({fields_sql})")
                )
                write_parquet(
                    flatten_struct(nested_df, [WIDE_TABLE_KEY], "cells"),
                    self._path(group_id),
                )
        return self

    def _path(self, group_id: int) -> str:
        return join(self.folder, "wide", str(group_id))

    def columns(self) -> DataFrame:
        """Read the mapping from `tag` to `column_name`, column `number` and `column_group`."""
        return self.spark.read.parquet(join(self.folder, "columns"))

    def group(self, group_id: int) -> DataFrame:
        """Read the join key and tag columns of one column group."""
        return self.spark.read.parquet(self._path(group_id))

    def gather(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Transform each group in its own query plan, add `column_group` and union the results."""
        max_group_id = self.columns().agg(F.max("column_group")).first()[0] or 0
        group_dfs = (
            transform(self.group(group_id)).withColumn("column_group", F.lit(group_id))
            for group_id in range(max_group_id + 1)
        )
        if not max_group_id:
            return next(group_dfs)
        scratch_path = make_scratch_path(self.spark, "gathered_groups")
        for group_df in group_dfs:
            combined_df = write_parquet(group_df, scratch_path, mode="append")
        return combined_df


def wide_cells(wide: DataFrame) -> DataFrame:
    """Unpivot one column group of a wide tag table, dropping null votes."""
    column_names = collection_literal(
        names_with_prefix(wide, TAG_PREFIX), "array<string>"
    )
    votes = F.expr(f"array(* EXCEPT ({WIDE_TABLE_KEY}))").cast("array<bigint>")
    return (
        select_by_prefix(wide, TAG_PREFIX, keep=[WIDE_TABLE_KEY])
        .select(WIDE_TABLE_KEY, votes.alias("cells"))
        .select(WIDE_TABLE_KEY, F.posexplode("cells").alias("place", "votes"))
        .filter(F.col("votes").isNotNull())
        .select(
            WIDE_TABLE_KEY, F.get(column_names, "place").alias("column_name"), "votes"
        )
    )


def attach_tags(games_df: DataFrame, wide_tags: WideTags) -> DataFrame:
    """Inner join games to a wide tag table, listing their non-null tag columns in `tag_names`."""

    def list_non_null_columns(wide: DataFrame) -> DataFrame:
        names = present_names(names_with_prefix(wide, TAG_PREFIX))
        return wide.select(F.col(WIDE_TABLE_KEY).alias("appid"), names.alias("names"))

    names_by_group = F.collect_list(
        F.when(F.col("names") != "", F.struct("column_group", "names"))
    )
    tag_names = F.array_join(F.sort_array(names_by_group)["names"], ", ").alias(
        "tag_names"
    )
    tag_names_df = (
        wide_tags.gather(list_non_null_columns).groupBy("appid").agg(tag_names)
    )
    return games_df.drop("tags").join(tag_names_df, "appid")


def tag_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct tag's column name and the number of tags sharing its base name."""
    return _with_column_names(
        materialize(distinct_tags(read_records(spark, data_dir)), "tags")
    )


def flatten_tags_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each game's latest tags as a wide table, and return the votes in long format."""
    games_df = latest_games(read_records(spark, data_dir))
    wide_tags = WideTags(
        spark, resolve_output_path(spark, output_dir, "wide_tags")
    ).write(games_df)
    long_df = wide_tags.gather(wide_cells).join(wide_tags.columns(), "column_name")
    all_games_df = (
        wide_tags.group(0).select(WIDE_TABLE_KEY).join(long_df, WIDE_TABLE_KEY, "left")
    )
    return all_games_df.select(WIDE_TABLE_KEY, "tag", "column_name", "votes")


def list_wide_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide tag table, and return each game with the names of its non-null tag columns."""
    games_df = latest_games(read_records(spark, data_dir))
    wide_tags = WideTags(
        spark, resolve_output_path(spark, output_dir, "wide_tags")
    ).write(games_df)
    return attach_tags(games_df.select("appid", "title", "owners"), wide_tags)


def attach_tag_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and run with its tags as a string, built row-wise without a join."""
    return daily_snapshots(read_records(spark, data_dir)).select(
        "appid",
        "run_date",
        "title",
        "owners",
        tag_string(F.col("tags")).alias("tag_names"),
    )
