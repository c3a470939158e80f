"""Sentiment classifier trained on star ratings, for slang and languages that no lexicon covers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.ratings import rating_to_sentiment
from reviewlytics.functions.text import split_tokens, unigrams_and_bigrams
from reviewlytics.schemas import NEGATIVE, POSITIVE

# Terms are hashed to this many features, so model size is independent of vocabulary size.
HASHED_FEATURES = 2**18


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a positive or negative rating, with that polarity as ``actual_label``."""
    labelled = reviews.withColumn("actual_label", rating_to_sentiment(F.col("rating")))
    return labelled.filter(F.col("actual_label").isin(POSITIVE, NEGATIVE))


def is_holdout(every_nth: int = 5) -> Column:
    """Return whether a review is held out of training for use in the test set."""
    return F.col("seq") % every_nth == 0


def train(labelled: DataFrame) -> PipelineModel:
    """Fit naive Bayes to the unigrams and bigrams of normalised text, in a single pass.

    One empty example per label smooths the priors, so both classes always exist.
    """
    dummy_examples = labelled.sparkSession.range(0, 2, 1, 1).select(
        F.lit(""), F.col("id").cast("double")
    )
    examples = labelled.select(
        "review", (F.col("actual_label") == POSITIVE).cast("double").alias("label")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    pipeline = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.5)])
    return pipeline.fit(_with_terms(examples.union(dummy_examples)))


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``positive_probability`` and ``predicted_label``, using only the ``review`` column."""
    probability = vector_to_array(F.col("probability"))[1].alias("positive_probability")
    scored = model.transform(_with_terms(reviews)).select(*reviews.columns, probability)
    label = F.when(F.col("positive_probability") >= 0.5, POSITIVE).otherwise(NEGATIVE)
    return scored.withColumn("predicted_label", label)


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of predictions that match ``actual_label``, or None if there are none."""
    is_correct = F.col("predicted_label") == F.col("actual_label")
    return predictions.agg(F.avg(is_correct.cast("int"))).first()[0]


def _with_terms(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(
        "terms", unigrams_and_bigrams(split_tokens(F.col("review")))
    )
