"""Cleaning the raw reviews, and accounting for what is lost on the way."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.functions.text import normalize_text
from reviewlytics.operators import cleaning, quality
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.sources.outputs import save
from reviewlytics.sources.parquet_files import repartition_if_needed
from reviewlytics.sources.scratch import new_output_folder
from reviewlytics.sources.tables import Tables


def parse_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw reviews into typed columns and flag malformed ratings and dates.

    Null markers such as 'N/A' become null without being flagged, which distinguishes missing values
    from malformed ones. No rows are dropped.
    """
    return ReviewTables(spark, folder).typed()


def normalize_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase raw review text and strip URLs, mentions, hashtags and punctuation.

    Letters and digits in any script are preserved. Null and emoji-only reviews become ''.
    """
    raw = repartition_if_needed(Tables(spark, folder)["raw_reviews"], "seq")
    return raw.select("seq", normalize_text(F.col("review")).alias("review"))


def quarantine_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write reviews dropped during cleaning to a quarantine folder with the rejection reason.

    Rows keep their raw values so they can be repaired, and duplicates reference the first
    occurrence in ``duplicate_of``. Quarantined and clean rows together account for the full input.
    """
    dropped = cleaning.dropped_reviews(Tables(spark, folder)["raw_reviews"])
    return save(dropped, new_output_folder(spark, "quarantine"))


def duplicate_review_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize duplicate groups and flag those dropped because the first row has no valid date.

    The deduplication key is text, bank and rating. Only the first occurrence is kept, so if its
    date is missing or malformed the review is dropped even when a later duplicate has a valid one.
    """
    return cleaning.find_duplicate_groups(ReviewTables(spark, folder).typed())


def missing_data_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Check the missing-value rate against the 5% target at each cleaning step.

    Returns three rows: after parsing, after deduplication and after cleaning. Values that fail to
    parse count as missing.
    """
    return quality.profile_missing_values(ReviewTables(spark, folder).typed())


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per bank after each stage and check whether at least 400 remain.

    Shows whether rows are dropped for duplicates, missing values, empty text or having no tokens
    for topic modeling. Unknown and null bank codes are included.
    """
    tables = ReviewTables(spark, folder)
    return quality.funnel(tables.typed(), tables.tokenizer())
