"""Review tokenization, negation handling and sentiment lexicon learning."""

from collections.abc import Collection
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.expressions import collection_literal
from ludolake.operators.columns import create_local_df
from ludolake.sources.storage import materialize

# Words that flip the polarity of what follows, in English, German, Spanish, Russian and Chinese.
# The lookahead on the first character is only a performance optimization.
_NEGATOR_PATTERN = (
    r"(?=[nhkн不没])(?:不|没有?|"
    r"(?:n['’]t|(?<!\p{L})(?:not|never|no|hardly|nicht|keine?|nunca|не|нет))(?!\p{L}))"
)
_NEGATION_SCOPE_PATTERN = _NEGATOR_PATTERN + r"([^\p{P}\n]*)"

# Seed words with a fixed polarity. The rest of the lexicon, in any language, is learned from votes.
_POSITIVE_WORDS = {
    "amazing",
    "beautiful",
    "excellent",
    "fantastic",
    "fun",
    "good",
    "great",
    "perfect",
    "好",
}
_NEGATIVE_WORDS = {
    "awful",
    "bad",
    "boring",
    "broken",
    "buggy",
    "poor",
    "terrible",
    "ugly",
    "差",
}

_STOP_WORD_LANGUAGES = (
    "english",
    "french",
    "german",
    "portuguese",
    "russian",
    "spanish",
)

# A word carries sentiment if its shift in the log odds of a vote reaches this size and z-score.
_MIN_SHIFT = 0.6
_MIN_Z_SCORE = 3.0


def words(text: Column) -> Column:
    """Tokenize lowercased text. Chinese yields bigrams, or a unigram for an isolated character."""
    non_han_tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}&&[^\p{IsHan}]]+"), 0)
    han_tokens = F.regexp_extract_all(
        text, F.lit(r"(?=(\p{IsHan}{2}|(?<!\p{IsHan})\p{IsHan}))"), 1
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.regexp_extract_all(text, F.lit("[a-z]+"), 0)).otherwise(
        F.concat(non_han_tokens, han_tokens)
    )


def with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Replace a lowercased text column with its `negated` words and its remaining `words`.

    A negation's scope extends from the negator to the next punctuation mark.
    """
    text = F.col(text_col)
    negation_scopes = F.col("_stretches")
    has_no_negation = F.size(negation_scopes) == 0
    with_scopes = df.withColumn(
        "_stretches", F.regexp_extract_all(text, F.lit(_NEGATION_SCOPE_PATTERN), 1)
    )
    non_negated_text = F.when(has_no_negation, text).otherwise(
        F.regexp_replace(text, _NEGATION_SCOPE_PATTERN, " ")
    )
    negated = F.when(has_no_negation, negation_scopes).otherwise(
        words(F.array_join(negation_scopes, " "))
    )
    return (
        with_scopes.withColumn(text_col, non_negated_text)
        .withColumns({"words": words(text), "negated": negated})
        .drop(text_col, "_stretches")
    )


def is_in_word_list(word: Column, word_list: Collection[str]) -> Column:
    """Check whether the word is in a large list, which is passed to Spark as a single literal."""
    return F.array_contains(
        collection_literal(sorted(word_list), "array<string>"), word
    )


@cache
def stop_words() -> frozenset[str]:
    """Return Spark's default stop words for the most common review languages."""
    word_lists = map(StopWordsRemover.loadDefaultStopWords, _STOP_WORD_LANGUAGES)
    return frozenset(word for word_list in word_lists for word in word_list)


def vote_counts() -> tuple[Column, Column]:
    """Return aggregate expressions that count `up` and `down` votes from `voted_up`."""
    return F.count_if("voted_up").alias("up"), F.count_if(~F.col("voted_up")).alias(
        "down"
    )


def with_word_polarity(counts: DataFrame) -> DataFrame:
    """Add each word's polarity (`leaning`) and whether it clearly carries sentiment (`is_verdict`).

    Expects materialized (word, up, down) counts. The polarity is 1 or -1 for seed words and for
    words that occur with one vote far more often than the corpus baseline.
    """
    up = F.col("up") + 1
    down = F.col("down") + 1
    word = F.col("word")
    log_odds_ratio = (
        F.log(up / down)
        - counts.agg(F.log((F.sum("up") + 1) / (F.sum("down") + 1))).scalar()
    )
    seed_polarity = F.when(word.isin(*_POSITIVE_WORDS), 1).when(
        word.isin(*_NEGATIVE_WORDS), -1
    )
    learned_polarity = F.when(
        F.abs(log_odds_ratio) >= _MIN_SHIFT, F.signum(log_odds_ratio).cast("int")
    ).otherwise(0)
    is_significant = (learned_polarity != 0) & (
        F.abs(log_odds_ratio) / F.sqrt(1 / up + 1 / down) >= _MIN_Z_SCORE
    )
    return counts.withColumns(
        {
            "leaning": F.coalesce(seed_polarity, learned_polarity),
            "is_verdict": seed_polarity.isNotNull() | is_significant,
        }
    )


def learn_sentiment_lexicon(
    documents: DataFrame, neutral_words: Collection[str]
) -> DataFrame:
    """Learn (word, polarity) from rows of `voted_up` and `words`: 1 is positive, -1 is negative.

    `neutral_words` are excluded so that, for example, an article is not learned as positive just
    because reviews in its language skew positive.
    """
    tokens = documents.select("voted_up", F.explode("words").alias("word"))
    counts = with_word_polarity(
        materialize(tokens.groupBy("word").agg(*vote_counts()), "word_votes")
    )
    learned_lexicon = counts.filter(
        F.col("is_verdict")
        & ~is_in_word_list(
            F.col("word"), {*neutral_words, *_POSITIVE_WORDS, *_NEGATIVE_WORDS}
        )
    )
    seed_lexicon = [
        {"word": word, "polarity": 1 if word in _POSITIVE_WORDS else -1}
        for word in _POSITIVE_WORDS | _NEGATIVE_WORDS
    ]
    seed_lexicon = create_local_df(
        documents.sparkSession, seed_lexicon, "word string, polarity int"
    )
    return materialize(
        seed_lexicon.union(learned_lexicon.select("word", "leaning")), "verdict_words"
    )
