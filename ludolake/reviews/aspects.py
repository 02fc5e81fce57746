"""Aspect-based sentiment analysis of game reviews."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.expressions import map_lookup, safe_divide
from ludolake.operators.snapshots import get_latest_reviews
from ludolake.reviews.words import learn_sentiment_lexicon, stop_words, with_words
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_reviews, read_table

# Keywords for each aspect: English, then German, Spanish, Russian and Chinese.
ASPECT_WORDS = {
    "controls": "aiming camera controller controls gamepad interface keybinds menu menus "
    "kamera steuerung cámara controles камера управление 操作",
    "difficulty": "balance boss bosses challenge checkpoints difficulty grind grinding pacing "
    "schwierigkeit dificultad сложность 难度",
    "graphics": "animation animations art artwork graphics lighting palette scenery textures "
    "visuals grafik gráficos графика 画面",
    "multiplayer": "cheaters lobby matchmaking multiplayer netcode ranking server servers "
    "teammates mehrspieler multijugador мультиплеер 联机",
    "performance": "bugs crashes fps framerate lag loading memory optimisation optimization "
    "performance resolution shaders stutter leistung rendimiento оптимизация 优化",
    "price": "bundle cost discount dlc expansion microtransactions money price refund value "
    "preis precio цена 价格",
    "sound": "ambience audio melodies mixing music sound soundtrack voice voices "
    "musik música sonido звук музыка 音乐 音效",
    "story": "campaign characters dialogue ending lore narrative plot story writing "
    "geschichte campaña historia история сюжет 剧情",
}

# Aspect keywords that carry negative sentiment on their own.
ISSUE_WORDS = ("bugs", "cheaters", "crashes", "lag", "stutter")

_CLAUSE_DELIMITER_PATTERN = r"[.!?;\n。！？；]+| (?:but|aber|pero|но) "

# An aspect is "praised" or "blamed" when at least two thirds of its non-neutral opinions agree.
_VERDICT_THRESHOLD = 1 / 3


def _filter_isin(items: Column, allowed_values: Iterable[str]) -> Column:
    return F.filter(items, lambda item: item.isin(list(allowed_values)))


def aspect_clauses(reviews: DataFrame, word_to_aspect: Mapping[str, str]) -> DataFrame:
    """Return one row per clause and `aspect` it mentions, with its `words` and `negated` words."""
    clause = F.posexplode(
        F.split(F.lower("review_text"), _CLAUSE_DELIMITER_PATTERN)
    ).alias("place", "clause")
    clauses = with_words(
        reviews.select("review_id", "appid", "voted_up", clause), "clause"
    )
    keywords = _filter_isin(F.concat("words", "negated"), word_to_aspect)
    aspects = F.array_distinct(
        F.transform(keywords, lambda word: map_lookup(word, word_to_aspect))
    )
    return clauses.withColumn("aspect", F.explode(aspects))


def score_aspect_sentiment(
    reviews: DataFrame, aspect_words: Mapping[str, str] = ASPECT_WORDS
) -> DataFrame:
    """Score each review's `opinion` of each aspect it mentions: > 0 is positive, < 0 is negative.

    An aspect is scored from the words of its own clause, so a review that recommends a game can
    still be negative about its price. A clause with no sentiment words is negative if it mentions
    one of the aspect's issue words, and positive if it negates one.
    """
    word_to_aspect = {
        word: aspect
        for aspect, keywords in aspect_words.items()
        for word in keywords.split()
    }
    clauses = materialize(aspect_clauses(reviews, word_to_aspect), "aspect_clauses")
    lexicon = learn_sentiment_lexicon(clauses, stop_words().union(word_to_aspect))

    def tag_with_sign(words_col: str, sign: int) -> Column:
        return F.transform(
            words_col,
            lambda word: F.struct(word.alias("word"), F.lit(sign).alias("sign")),
        )

    clause_keys = ["appid", "aspect", "review_id", "place"]
    tokens = clauses.select(
        *clause_keys,
        F.inline(F.concat(tag_with_sign("words", 1), tag_with_sign("negated", -1)))
    )
    issue_to_aspect = {
        word: word_to_aspect[word] for word in ISSUE_WORDS if word in word_to_aspect
    }
    issue_score = F.when(
        map_lookup(F.col("word"), issue_to_aspect) == F.col("aspect"), -F.col("sign")
    )
    clause_score = F.coalesce(
        F.sum(F.col("sign") * F.col("polarity")), F.sum(issue_score), F.lit(0)
    )
    # Every clause contains an aspect keyword, so filtering out irrelevant words drops no clause.
    is_relevant = F.col("polarity").isNotNull() | F.col("word").isin(
        list(word_to_aspect)
    )
    tokens = tokens.join(lexicon, "word", "left").filter(is_relevant)
    clause_tones = tokens.groupBy(*clause_keys).agg(
        F.signum(clause_score).alias("tone")
    )
    return clause_tones.groupBy("appid", "aspect", "review_id").agg(
        F.sum("tone").alias("opinion")
    )


def summarize_aspect_sentiment(
    reviews: DataFrame, aspect_words: Mapping[str, str] = ASPECT_WORDS
) -> DataFrame:
    """Count total, positive and negative reviews per game and aspect, and assign a `verdict`.

    Each review counts once per aspect, regardless of how often it mentions it.
    """
    opinions = score_aspect_sentiment(reviews, aspect_words)
    positive = F.col("praise")
    negative = F.col("blame")
    balance = F.col("balance")
    verdict = (
        F.when(balance.isNull(), "neutral")
        .when(balance >= _VERDICT_THRESHOLD, "praised")
        .when(balance <= -_VERDICT_THRESHOLD, "blamed")
        .otherwise("mixed")
    )
    return (
        opinions.groupBy("appid", "aspect")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("opinion") > 0).alias("praise"),
            F.count_if(F.col("opinion") < 0).alias("blame"),
        )
        .withColumn("balance", F.try_divide(positive - negative, positive + negative))
        .withColumn("verdict", verdict)
    )


def review_aspect_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's review sentiment on performance, story, price and other aspects."""
    return summarize_aspect_sentiment(get_latest_reviews(read_reviews(spark, data_dir)))


def review_aspect_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predictions per aspect against human labels, which are never used for training.

    Only labelled reviews present in the reviews table are counted. `noted` counts those labelled
    with the aspect, `found` those predicted to mention it, and `both` the true positives.
    `same_tone` is the sentiment accuracy on true positives with one distinct non-null tone label.
    """
    reviews = materialize(get_latest_reviews(read_reviews(spark, data_dir)), "reviews")
    labels = read_table(spark, data_dir, "review_aspects").join(
        reviews, "review_id", "left_semi"
    )
    unanimous_tone = F.when(F.min("tone") == F.max("tone"), F.min("tone"))
    ground_truth = labels.dropna(subset="aspect").groupBy("review_id", "aspect")
    ground_truth = ground_truth.agg(
        unanimous_tone.alias("noted_tone"), F.lit(True).alias("is_noted")
    )
    opinion = F.col("opinion")
    tone = F.when(opinion > 0, "praise").when(opinion < 0, "blame").otherwise("neutral")
    predictions = (
        score_aspect_sentiment(reviews)
        .join(labels, "review_id", "left_semi")
        .withColumn("tone", tone)
    )
    counts = (
        predictions.join(ground_truth, ["review_id", "aspect"], "full")
        .groupBy("aspect")
        .agg(
            F.count("is_noted").alias("noted"),
            F.count("tone").alias("found"),
            F.count_if(F.col("is_noted") & F.col("tone").isNotNull()).alias("both"),
            F.avg((F.col("tone") == F.col("noted_tone")).cast("int")).alias(
                "same_tone"
            ),
        )
    )
    return counts.withColumns(
        {
            "precision": safe_divide("both", "found"),
            "recall": safe_divide("both", "noted"),
        }
    )
