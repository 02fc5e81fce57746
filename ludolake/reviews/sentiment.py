"""Sentiment classifier that predicts from review text whether the player recommends the game."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.models.evaluation import is_held_out
from ludolake.operators.snapshots import get_latest_reviews
from ludolake.reviews.words import with_words
from ludolake.sources.storage import materialize, resolve_output_path
from ludolake.sources.tables import read_reviews

# Feature hashing gives every term a weight, regardless of vocabulary size.
_NUM_FEATURES = 2**17


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add `terms`: the review's distinct words, with negated words treated as separate terms."""
    lowercased = reviews.withColumn(
        "_text", F.lower(F.coalesce("review_text", F.lit("")))
    )
    negated_terms = F.transform("negated", lambda word: F.concat(F.lit("not "), word))
    terms = F.array_distinct(F.concat("words", negated_terms))
    return with_words(lowercased, "_text").select(
        *reviews.columns, terms.alias("terms")
    )


def train_sentiment(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `voted_up` on `terms`. Needs at least one review with a vote."""
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES),
        LogisticRegression(
            family="binomial",
            maxIter=15,
            regParam=5e-4,
            standardization=False,
            probabilityCol="chances",
        ),
    ]
    labelled = train_df.select("terms", F.col("voted_up").cast("double").alias("label"))
    return Pipeline(stages=stages).fit(labelled)


def with_probability(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `probability` that the player recommends the game. Requires a `terms` column."""
    probability = F.round(vector_to_array(F.col("chances"))[1], 9).alias("probability")
    return model.transform(reviews).select(*reviews.columns, probability)


def score_reviews(reviews: DataFrame, model_path: str) -> DataFrame:
    """Add `probability` to new reviews using a saved model."""
    return with_probability(with_terms(reviews), PipelineModel.load(model_path)).drop(
        "terms"
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model, holding out 20% of reviews for evaluation, then score every review.

    If the training set has no votes, no model is trained and every review gets probability 0.5.
    """
    reviews = with_terms(get_latest_reviews(read_reviews(spark, data_dir))).select(
        "review_id", is_held_out("review_id").alias("held_out"), "voted_up", "terms"
    )
    reviews = materialize(reviews, "review_terms")
    train_df = reviews.filter(~F.col("held_out") & F.col("voted_up").isNotNull())
    if train_df.isEmpty():
        return reviews.drop("terms").withColumn("probability", F.lit(0.5))
    model_path = resolve_output_path(spark, output_dir, "sentiment_model")
    train_sentiment(train_df).write().overwrite().save(model_path)
    # Reload: the fitted model references its session, which can't always be serialized to executors.
    return with_probability(reviews, PipelineModel.load(model_path)).drop("terms")
