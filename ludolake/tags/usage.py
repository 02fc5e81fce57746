"""Tag usage and co-occurrence metrics, computed from each game's latest record."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import array_sum, pushdown_barrier, safe_divide
from ludolake.functions.tags import tag_names, tag_votes
from ludolake.operators.columns import register_view
from ludolake.operators.itemsets import frequent_sets
from ludolake.operators.joins import lookup_join
from ludolake.operators.similarity import find_similar_pairs
from ludolake.operators.snapshots import latest_games
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records

# Pre-aggregate by tag and votes so that max_by selects the top game from few rows.
_POPULARITY_SQL = """
SELECT tag,
       sum(games) AS games,
       sum(votes * games) AS votes,
       coalesce(sum(players), 0) AS players,
       max_by(first_appid, votes) AS top_appid
FROM (
    SELECT tag, votes, count(*) AS games, sum(ccu) AS players, min(appid) AS first_appid
    FROM {game_tags}
    GROUP BY tag, votes
)
GROUP BY tag
"""


def tag_sets(records: DataFrame) -> DataFrame:
    """Return (appid, tags) for each tagged game, with the tag names sorted."""
    names = pushdown_barrier(tag_names(F.col("tags"))).alias("tags")
    return latest_games(records).select("appid", names).filter(F.size("tags") > 0)


def top_tags_per_game(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each game's top tags and their vote share, ranked with a per-row array sort."""
    tags = F.col("tags")

    def votes_desc_key(tag: Column) -> Column:
        return F.struct(F.bitwise_not(tag["votes"]).alias("fewer"), tag.alias("tag"))

    sorted_tags = F.sort_array(F.transform(tags, votes_desc_key))
    return (
        latest_games(read_records(spark, data_dir))
        .select("appid", tag_votes(tags).alias("tags"))
        .select("appid", tags, array_sum(tags["votes"]).alias("all_votes"))
        .select(
            "appid", "all_votes", F.posexplode(F.slice(sorted_tags, 1, places)["tag"])
        )
        .select(
            "appid",
            (F.col("pos") + 1).alias("position"),
            "col.tag",
            "col.votes",
            safe_divide("col.votes", "all_votes").alias("vote_share"),
        )
    )


def tag_popularity(
    spark: SparkSession, data_dir: str, view: str = "game_tags"
) -> DataFrame:
    """Aggregate game, vote and player counts per tag.

    The source view (appid, ccu, tag, votes) stays registered for later SQL queries.
    """
    games = latest_games(read_records(spark, data_dir))
    game_tags = games.select("appid", "ccu", F.inline(tag_votes(F.col("tags"))))
    return spark.sql(_POPULARITY_SQL, game_tags=register_view(game_tags, view))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count, Jaccard similarity and lift for each pair of co-occurring tags.

    Pairs are generated from each record's small tag array and pre-aggregated before the shuffle.
    """
    game_tags = materialize(
        tag_sets(read_records(spark, data_dir)).select("tags"), "tag_sets"
    )
    tagged_game_count = game_tags.agg(F.count("*")).scalar()
    tag_counts = game_tags.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    subsequent_tags = F.slice("tags", F.col("pos") + 2, F.size("tags"))
    pairs = (
        game_tags.select("tags", F.posexplode("tags").alias("pos", "tag_a"))
        .select("tag_a", F.explode(subsequent_tags).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count("*").alias("games"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, tag_counts.toDF(f"tag_{side}", side), [f"tag_{side}"]
        )
    pair_count, count_a, count_b = (
        F.col(name).cast("double") for name in ("games", "a", "b")
    )
    return pairs.select(
        "tag_a",
        "tag_b",
        "games",
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        (pair_count * tagged_game_count / (count_a * count_b)).alias("lift"),
    )


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, min_games: int = 10, min_share: float = 0.01
) -> DataFrame:
    """Return frequent tag itemsets of any size that meet both `min_games` and `min_share`."""
    game_tags = materialize(
        tag_sets(read_records(spark, data_dir)).select("tags"), "tag_sets"
    )
    tagged_game_count = game_tags.count()
    min_support_count = max(
        min_games, ceil(Fraction(str(min_share)) * tagged_game_count)
    )
    return frequent_sets(game_tags, "tags", min_support_count).select(
        F.col("set").alias("tag_set"),
        F.size("set").alias("set_size"),
        F.col("rows").alias("games"),
        safe_divide("rows", F.lit(tagged_game_count)).alias("support"),
    )


def similar_games(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_tags: int = 10
) -> DataFrame:
    """Return all pairs of games whose tag sets meet the Jaccard similarity threshold.

    Games with fewer than `min_tags` tags are excluded because small sets match by chance.
    """
    game_tags = tag_sets(read_records(spark, data_dir)).filter(
        F.size("tags") >= min_tags
    )
    materialized = materialize(game_tags, "tag_sets")
    pairs = find_similar_pairs(
        materialized, "appid", "tags", Fraction(str(threshold)), min_tags
    )
    return pairs.toDF("appid_a", "appid_b", "shared_tags", "jaccard")
