"""Predict a game's main genre from its tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import pushdown_barrier
from ludolake.functions.tags import tag_names
from ludolake.functions.tokens import main_genre
from ludolake.models.evaluation import is_held_out
from ludolake.operators.joins import lookup_join
from ludolake.operators.snapshots import latest_games
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records


def predict_genres(games: DataFrame) -> DataFrame:
    """Add `predicted_genre` using naive Bayes trained on the `tags` of games not `held_out`.

    The model is a DataFrame of tag-genre co-occurrence counts, so it scales to any number of tags
    and genres. Each game is scored against the genres that co-occur with any of its tags, falling
    back to the most frequent genre if there are none.
    """
    train_df = games.filter(~F.col("held_out") & F.col("main_genre").isNotNull())
    train_df = train_df.select(F.col("main_genre").alias("genre"), "tags")
    genre_totals = train_df.groupBy("genre").agg(
        F.count("*").alias("games"), F.sum(F.size("tags")).alias("uses")
    )
    genre_tags = train_df.select("genre", F.explode("tags").alias("tag"))
    tag_counts = genre_tags.groupBy("genre", "tag").count()
    model = materialize(lookup_join(tag_counts, genre_totals, ["genre"]), "genre_model")
    most_frequent = F.min(F.struct(-F.col("games"), "genre"))
    vocab_size, fallback_genre = model.agg(
        F.count_distinct("tag"), most_frequent["genre"]
    ).first()

    game_tags = games.select("appid", F.explode("tags").alias("tag"))
    known_tag_counts = (
        game_tags.join(model, "tag", "left_semi")
        .groupBy("appid")
        .agg(F.count("*").alias("known"))
    )
    log_count_sums = (
        game_tags.join(model, "tag")
        .groupBy("appid", "genre", "games", "uses")
        .agg(F.sum(F.log1p("count")).alias("evidence"))
    )
    score = (
        F.log("games")
        + F.col("evidence")
        - F.col("known") * F.log(F.col("uses") + vocab_size)
    )
    top_genres = log_count_sums.join(known_tag_counts, "appid").groupBy("appid")
    top_genres = top_genres.agg(
        F.min(F.struct(F.round(-score, 9), "genre"))["genre"].alias("best")
    )
    prediction = F.coalesce("best", F.lit(fallback_genre).cast("string")).alias(
        "predicted_genre"
    )
    return games.join(top_genres, "appid", "left").select(*games.columns, prediction)


def genre_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged game's main genre, if any, and the genre predicted from its tags."""
    games = latest_games(read_records(spark, data_dir)).select(
        "appid",
        is_held_out("appid").alias("held_out"),
        main_genre(F.col("genre")).alias("main_genre"),
        pushdown_barrier(tag_names(F.col("tags"))).alias("tags"),
    )
    return predict_genres(
        materialize(games.filter(F.size("tags") > 0), "tagged_games")
    ).drop("tags")
