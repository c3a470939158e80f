"""Queries for lexicon-based sentiment, its evaluation, and models trained on ratings."""

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.operators import sentiment_insights as insights
from reviewlytics.operators.cleaning import filter_nonempty_reviews
from reviewlytics.operators.word_weights import learn_word_weights
from reviewlytics.plans.models import train_polarity_model
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.sources.scratch import new_output_folder


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning and sentiment stages and return the saved scored reviews.

    One row per non-empty clean review, with a compound score between -1 and 1, positive, negative
    and neutral proportions, and a label that is neutral for scores within 0.05 of zero.
    """
    return (
        ReviewTables(spark, folder).new_run().run(until="sentiment").saved("sentiment")
    )


def word_valences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's contribution to its review's score, before and after context rules.

    One row per occurrence of a lexicon word, for debugging unexpected labels. The three preceding
    words can boost or negate it, and 'but' shifts weight to the words that follow.
    """
    tables = ReviewTables(spark, folder)
    return tables.scorer().explain(tables.clean().select("seq", "review"))


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review count and percentage for each sentiment label.

    Covers all scored reviews regardless of bank. ``share_text`` is formatted for reports.
    """
    return insights.label_distribution(ReviewTables(spark, folder).scored())


def legacy_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare current label counts with legacy runs that scored empty reviews as 'nan'.

    Explains why older reports had more reviews. One row per bank and label; ``placeholder_count``
    is the number of legacy reviews scored as the 'nan' placeholder.
    """
    tables = ReviewTables(spark, folder)
    return insights.legacy_counts(tables.clean(), tables.scorer())


def sentiment_rating_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate ratings and sentiment labels to show where they disagree.

    Includes all 15 combinations. The expected label is negative for ratings 1-2, neutral for 3 and
    positive for 4-5.
    """
    return insights.rating_agreement(ReviewTables(spark, folder).scored())


def sentiment_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate ten neutral thresholds against the ratings and flag the most accurate.

    Thresholds range from 0.05 to 0.50. Ties are broken by the lowest threshold.
    """
    return insights.threshold_sweep(ReviewTables(spark, folder).scored())


def influential_words(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each bank's top ten positive and top ten negative words by frequency.

    Polarity is determined after applying context rules, so 'good' in 'not good' counts as negative.
    """
    tables = ReviewTables(spark, folder)
    return insights.influential_words(tables.scorer().explain(tables.clean()))


def lexicon_gap_words(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest words missing from the lexicon that are associated with very low or high ratings.

    A word must appear in at least five reviews with a mean rating of at most 2 or at least 4. Stop
    words and words shorter than three characters are excluded.
    """
    tables = ReviewTables(spark, folder)
    return insights.find_lexicon_gaps(
        tables.clean(), tables["sentiment_lexicon"], tables["stop_words"]
    )


def sentiment_by_script(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews that the lexicon cannot score, by bank and writing system.

    These reviews are labeled neutral regardless of content, which biases the metrics for banks
    whose customers write in Ethiopic or other scripts.
    """
    return insights.coverage_by_script(ReviewTables(spark, folder).scored())


def predict_review_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Train a polarity classifier on ratings, save it, and predict on a 20% holdout set.

    No lexicon is required, so it handles slang and any language. Three-star reviews are excluded
    as neutral; the holdout set contains reviews whose ``seq`` is a multiple of 5.
    """
    reviews = filter_nonempty_reviews(ReviewTables(spark, folder).clean())
    return train_polarity_model(reviews, new_output_folder(spark, "polarity"))


def learn_word_valences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each word's effect on the star rating to produce a draft lexicon.

    Fits a ridge regression of rating on word presence, which controls for co-occurring words.
    Returns one row per word that appears in at least five reviews.
    """
    return learn_word_weights(
        filter_nonempty_reviews(ReviewTables(spark, folder).clean())
    )
