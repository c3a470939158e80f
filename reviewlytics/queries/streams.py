"""Streaming jobs that each run until all available rows of an input table are processed.

Each job checkpoints its progress alongside its output tables. When restarted at the same location,
it resumes from the checkpoint, and its result does not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.plans.models import load_themes, save_themes
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.sources.scratch import new_output_folder
from reviewlytics.sources.tables import Tables
from reviewlytics.streaming.analyzed_reviews import LoadStream
from reviewlytics.streaming.raw_reviews import CleanStream, DailySentimentStream
from reviewlytics.streaming.store_reviews import (
    CurrentRatingsStream,
    IngestStream,
    LowRatingAlertStream,
    TopicCountStream,
)


def stream_ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream app store records into the raw table, deduplicating by review version.

    A refetched version is dropped however late it arrives; an edited review adds a row.
    """
    tables = Tables(spark, folder)
    job = IngestStream(spark, new_output_folder(spark, "raw-reviews"), tables["apps"])
    return job.catch_up(tables.path("store_reviews"))


def stream_clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw reviews into the clean table, deduplicating across all micro-batches.

    The table matches the batch stage's output for all rows processed so far.
    """
    job = CleanStream(spark, new_output_folder(spark, "clean-reviews"))
    return job.catch_up(Tables(spark, folder).path("raw_reviews"))


def stream_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and score incoming raw reviews, and aggregate daily totals per bank and label.

    Reviews are grouped by event date, so a late-arriving review updates an earlier day's total.
    """
    tables = ReviewTables(spark, folder)
    job = DailySentimentStream(
        spark, new_output_folder(spark, "daily-sentiment"), tables.scorer()
    )
    return job.catch_up(tables.path("raw_reviews"))


def stream_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Save a topic model, apply it to incoming store reviews, and count them per app and topic.

    The model uses the initial centroids and the vocabulary of the raw reviews, and is not refitted.
    A rising ``unknown_count`` (reviews with no in-vocabulary term) signals that it needs refitting.
    """
    tables = ReviewTables(spark, folder)
    model_path = new_output_folder(spark, "themes")
    save_themes(tables.themes(tables.corpus()), model_path)
    output_path = new_output_folder(spark, "topic-counts")
    job = TopicCountStream(
        spark, output_path, tables.tokenizer(), load_themes(spark, model_path)
    )
    return job.catch_up(tables.path("store_reviews"))


def stream_load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream analysed reviews into the warehouse, quarantine invalid rows, and count per batch.

    Unlike in the batch load, an invalid row does not fail its batch. The counts are read back from
    the review and reject tables.
    """
    tables = ReviewTables(spark, folder)
    return LoadStream(tables.warehouse(), tables["apps"]).catch_up(
        tables.path("analyzed_reviews")
    )


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each app's current rating as reviews are added and edited.

    An edit retracts the review's previous rating; a late-arriving older version is ignored.
    """
    job = CurrentRatingsStream(spark, new_output_folder(spark, "current-ratings"))
    return job.catch_up(Tables(spark, folder).path("store_reviews"))


def stream_low_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag sliding windows in which an app receives mostly low ratings.

    Windows span 24 hours and slide by 6 hours. Returns one row per app and window containing a one-
    or two-star rating. An alert requires at least five such ratings that also form a majority.
    """
    job = LowRatingAlertStream(spark, new_output_folder(spark, "alerts"))
    return job.catch_up(Tables(spark, folder).path("store_reviews"))
