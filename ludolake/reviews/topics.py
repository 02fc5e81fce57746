"""Unsupervised topic extraction from reviews.

A topic is a cluster of words that co-occur more often than expected by chance. The word graph is
stored as an edge table and clustered by label propagation (Biemann, "Chinese Whispers", 2006), so
the vocabulary can be of any size. Each review is written in one language, so each language has its
own topics. A cluster of only one or two words is a topic if it has a word that is prominent in its
language and is not just a modifier of other topics.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup_join
from ludolake.operators.ranking import top_n_per_group
from ludolake.operators.snapshots import get_latest_reviews
from ludolake.reviews.words import (
    is_in_word_list,
    stop_words,
    vote_counts,
    with_word_polarity,
    words,
)
from ludolake.sources.storage import materialize, release_materialized, working_tables
from ludolake.sources.tables import read_reviews

# Words outside these document frequency bounds are too rare or too common to indicate a topic.
_MIN_REVIEWS = 5
_MAX_DOC_FREQUENCY = 0.2

# Each word is paired with this many following words, keeping the pair count linear in review length.
_COOCCURRENCE_WINDOW = 8

# Two words share an edge if their co-occurrence count reaches both this lift and this z-score.
_MIN_LIFT = 1.5
_MIN_Z_SCORE = 3.5

# A smaller cluster is a topic only if a word's share of its language's reviews is in this range.
_MIN_TOPIC_WORDS = 3
_PROMINENT_SHARES = 0.05, 0.8

_LABEL_WORDS = 6

# Synchronous updates can oscillate forever, so later iterations update only about half of the words.
_FULL_ITERATIONS = 8
_MAX_ITERATIONS = 200


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return (word, reviews, language, is_prominent) for candidate topic words."""
    # Append an empty sentinel word to every review, so that its count is the number of reviews.
    word = F.explode(F.array_append("words", "")).alias("word")
    occurrences = documents.select(
        F.coalesce("language", F.lit("")).alias("language"), "voted_up", word
    )
    occurrences = occurrences.groupBy("word", "language").agg(
        F.count("*").alias("count"), *vote_counts()
    )
    occurrences = materialize(occurrences, "word_uses")
    language_totals = occurrences.filter(F.col("word") == "").select(
        "language", F.col("count").alias("size")
    )
    word_counts = (
        occurrences.filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.sum("count").alias("reviews"),
            F.max(F.struct("count", "language")).alias("main"),
            *(F.sum(vote).alias(vote) for vote in ("up", "down")),
        )
    )
    max_reviews = language_totals.agg(F.sum("size")).scalar() * _MAX_DOC_FREQUENCY
    is_stop_word = is_in_word_list(F.col("word"), stop_words())
    is_eligible = F.col("reviews").between(_MIN_REVIEWS, max_reviews) & ~is_stop_word
    candidates = (
        with_word_polarity(word_counts)
        .filter(is_eligible & ~F.col("is_verdict"))
        .select("*", "main.*")
    )
    doc_frequency = F.col("count") / F.col("size")
    is_prominent = doc_frequency.between(*_PROMINENT_SHARES) & (F.col("leaning") == 0)
    vocabulary = lookup_join(candidates, language_totals, ["language"]).withColumn(
        "is_prominent", is_prominent
    )
    return materialize(
        vocabulary.select("word", "reviews", "language", "is_prominent"), "vocabulary"
    )


def _count_cooccurrences(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return (language, word, other, count) for co-occurring words, in both directions."""
    tokens = documents.select("review_id", F.posexplode("words").alias("place", "word"))
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    # Words co-occur just by sharing a language, so expected counts are computed per language.
    sequences = tokens.join(vocabulary, "word").groupBy("review_id", "language")
    sequences = sequences.agg(ordered_words.alias("words"))
    tokens = sequences.select(
        "language", "words", F.posexplode_outer("words").alias("place", "word")
    )
    context_word = F.explode(
        F.slice("words", F.col("place") + 2, _COOCCURRENCE_WINDOW)
    ).alias("other")
    pairs = tokens.select("language", "word", context_word)
    sorted_pair = F.least("word", "other").alias("word"), F.greatest(
        "word", "other"
    ).alias("other")
    both_directions = F.stack(F.lit(2), "word", "other", "other", "word").alias(
        "word", "other"
    )
    cooccurrences = (
        pairs.groupBy("language", *sorted_pair)
        .count()
        .select("language", both_directions, "count")
    )
    return materialize(cooccurrences, "word_meetings")


def _links(cooccurrences: DataFrame) -> DataFrame:
    """Return symmetric weighted edges (word, other, pull) for words that co-occur above chance."""
    word_totals = cooccurrences.groupBy("word").agg(F.sum("count").alias("own"))
    language_totals = cooccurrences.groupBy("language").agg(F.sum("count").alias("all"))
    cooccurrences = lookup_join(
        lookup_join(cooccurrences, word_totals, ["word"]),
        word_totals.toDF("other", "theirs"),
        ["other"],
    )
    expected = F.col("own") / F.col("all") * F.col("theirs") + 1
    z_score = (F.col("count") - expected) / F.sqrt(expected)
    edges = lookup_join(cooccurrences, language_totals, ["language"]).filter(
        (F.col("count") >= _MIN_LIFT * expected) & (z_score >= _MIN_Z_SCORE)
    )
    edge_weight = (z_score * 1000).cast("long").alias("pull")
    return edges.select("word", "other", edge_weight)


def cluster_words(edges: DataFrame) -> DataFrame:
    """Cluster words by weighted label propagation and return (word, group).

    Each word adopts the label with the highest total edge weight until no label would change. A
    self-loop gives a word's current label the weight of its strongest edge. Raises RuntimeError if
    the labels do not converge.
    """
    self_loops = edges.groupBy("word").agg(
        F.col("word").alias("other"), F.max("pull").alias("pull")
    )
    all_edges = materialize(edges.unionByName(self_loops), "word_pulls")
    messages = all_edges.withColumn("group", F.col("other"))
    to_release = []
    for iteration in range(_MAX_ITERATIONS):
        label_scores = (
            messages.repartition("word")
            .groupBy("word", "group")
            .agg(
                (-F.sum("pull")).alias("weakness"),
                F.bool_or(F.expr("word = other")).alias("is_own"),
            )
        )
        best_labels = label_scores.groupBy("word").agg(
            F.min(F.struct("weakness", "group"))["group"].alias("best"),
            F.max(F.when(F.col("is_own"), F.col("group"))).alias("own"),
        )
        pending_changes = Observation()
        best_labels = best_labels.observe(
            pending_changes, F.count_if(F.expr("best != own")).alias("words")
        )
        can_update = F.lit(iteration < _FULL_ITERATIONS) | (
            F.xxhash64("word", F.lit(iteration)) > 0
        )
        next_label = (
            F.when(can_update, F.col("best")).otherwise(F.col("own")).alias("group")
        )
        labels = materialize(best_labels.select("word", next_label), "word_groups")
        release_materialized(*to_release)
        if not pending_changes.get.get("words"):
            return labels
        messages = all_edges.join(labels.withColumnRenamed("word", "other"), "other")
        to_release = [labels]
    raise RuntimeError(
        f"the groups of words have not settled in {_MAX_ITERATIONS} passes"
    )


def _with_topic_flags(members: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Flag whether each word's cluster `is_large` and whether the word `stands_alone` as a topic."""
    size_flags = members.groupBy("group").agg(
        (F.count("*") >= _MIN_TOPIC_WORDS).alias("is_large")
    )
    members = materialize(lookup_join(members, size_flags, ["group"]), "grouped_words")
    contexts = cooccurrences.join(
        members.select(F.col("word").alias("other"), "is_large"), "other"
    )
    large_cluster_margin = F.sum(
        F.when(F.col("is_large"), F.col("count")).otherwise(-F.col("count"))
    )
    contexts = contexts.groupBy("word").agg(
        (large_cluster_margin > 0).alias("describes")
    )
    is_standalone = F.col("is_prominent") & ~F.col("describes").eqNullSafe(True)
    return members.join(contexts, "word", "left").withColumn(
        "stands_alone", is_standalone
    )


def extract_topics(documents: DataFrame) -> DataFrame:
    """Extract topics from rows of review_id, language, voted_up and distinct `words`.

    Returns one row per `word` with its topic's `language`, most frequent word (`topic`) and top
    `terms`.
    """
    with working_tables() as keep:
        vocabulary = _build_vocabulary(documents)
        cooccurrences = _count_cooccurrences(documents, vocabulary)
        members = vocabulary.join(cluster_words(_links(cooccurrences)), "word", "left")
        members = _with_topic_flags(
            members.withColumn("group", F.coalesce("group", "word")), cooccurrences
        )
        top_words = top_n_per_group(
            members, ["group"], [F.desc("reviews"), "word"], _LABEL_WORDS
        )
        terms = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
        is_topic = F.bool_or(F.col("is_large") | F.col("stands_alone")).alias(
            "is_theme"
        )
        topics = top_words.groupBy("group", "language").agg(
            terms.alias("terms"), is_topic
        )
        topics = topics.filter("is_theme").select(
            "group",
            F.nullif("language", F.lit("")).alias("language"),
            F.col("terms")[0].alias("topic"),
            F.array_join("terms", ", ").alias("terms"),
        )
        topic_words = lookup_join(members.select("word", "group"), topics, ["group"])
        return keep(materialize(topic_words.drop("group"), "themes"))


def compute_topic_shares(documents: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Return each topic's review count and share of reviews per game.

    A review is split across its topics in proportion to their matching words. Reviews that match no
    topic are grouped under a null topic, so each game's shares sum to 1.
    """
    topic_keys = ["topic", "language", "terms"]
    mentions = documents.select("review_id", F.explode("words").alias("word")).join(
        topic_words, "word"
    )
    mention_counts = mentions.groupBy("review_id", *topic_keys).count()
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("review_id"))
    return (
        documents.select("appid", "review_id")
        .join(mention_counts.withColumn("weight", weight), "review_id", "left")
        .groupBy("appid", *topic_keys)
        .agg(
            F.count("*").alias("reviews"),
            F.sum(F.coalesce("weight", F.lit(1))).alias("weight"),
        )
        .withColumn(
            "share", F.col("weight") / F.sum("weight").over(Window.partitionBy("appid"))
        )
        .drop("weight")
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Materialize each review's latest version, replacing its text with its distinct `words`."""
    distinct_words = F.array_distinct(
        words(F.lower(F.coalesce("review_text", F.lit(""))))
    )
    documents = get_latest_reviews(reviews).select(
        "appid", "review_id", "language", "voted_up", distinct_words.alias("words")
    )
    return materialize(documents, "review_words")


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from all reviews, label them by top words and return their shares per game."""
    documents = review_words(read_reviews(spark, data_dir))
    return compute_topic_shares(documents, extract_topics(documents))
