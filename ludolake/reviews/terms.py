"""TF-IDF keyword extraction from each game's reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import top_n_per_group
from ludolake.operators.snapshots import get_latest_reviews
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_reviews


def review_key_terms(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each game's top terms by TF-IDF, treating all its reviews as one document.

    A term is a lowercased sequence of letters in any script. Terms that occur for every game score
    zero and are excluded.
    """
    words = F.regexp_extract_all("review_text", F.lit(r"\p{L}+"), 0)
    term_counts = (
        get_latest_reviews(read_reviews(spark, data_dir))
        .select("appid", F.explode(words).alias("word"))
        .groupBy("appid", F.lower("word").alias("term"))
        .agg(F.count("*").alias("uses"))
    )
    term_counts = materialize(term_counts, "term_uses")
    num_games = term_counts.agg(F.count_distinct("appid")).scalar()
    doc_frequencies = term_counts.groupBy("term").agg(F.count("*").alias("games_using"))
    scored = lookup_join(term_counts, doc_frequencies, ["term"]).withColumn(
        "score", F.col("uses") * F.log(num_games / F.col("games_using"))
    )
    order_by = [F.round("score", 6).desc(), "term"]
    return top_n_per_group(
        scored.filter(F.col("score") > 0), ["appid"], order_by, places
    ).select("appid", "position", "term", "uses", "games_using", "score")
