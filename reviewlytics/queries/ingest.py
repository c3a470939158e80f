"""Ingestion queries for landed app store records and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.operators import exports, ingest
from reviewlytics.plans.ingest import CurrentReviews, import_exports, ingest_reviews
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.sources import files
from reviewlytics.sources.csv_files import read_csv, write_csv
from reviewlytics.sources.parquet_files import repartition_if_needed
from reviewlytics.sources.scratch import new_output_folder
from reviewlytics.sources.tables import Tables


def ingest_store_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the configured apps' store records into the raw CSV, tagged with bank and source.

    Selects records fetched in English for Ethiopia and returns the written rows. Values and
    duplicates are left as is, since the cleaning stage handles validation and deduplication.
    """
    tables = Tables(spark, folder)
    output_path = files.join(new_output_folder(spark, "ingest"), "raw_reviews.csv")
    return ingest_reviews(
        spark, [tables.path("store_reviews")], tables["apps"], output_path
    ).reviews


def ingest_source_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report record counts and ingestion status for each configured app.

    Distinguishes silent scraper failures from low-volume apps. One row per app, ranked by collected
    count: 'failed' if no records landed, 'short' if fewer than 400 were collected, otherwise 'ok'.
    """
    tables = Tables(spark, folder)
    return ingest.source_status(tables["store_reviews"], tables["apps"])


def newest_one_star_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's latest 400 one-star reviews for its support team.

    Repeated fetches of the same version are deduplicated; each edit is a separate row. Reviews with
    a null timestamp rank last.
    """
    tables = Tables(spark, folder)
    return ingest.get_latest_reviews_per_bank(
        tables["store_reviews"], tables["apps"], ingest.Feed(score=1)
    )


def merge_refetched_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the current reviews table, then upsert the last 30 days of fetches.

    Customers edit reviews and the scraper refetches them, so only the latest fetch per
    ``store_id`` is kept, along with its first and last fetch timestamps.
    """
    records = Tables(spark, folder)["store_reviews"]
    fetch_day = F.unix_date(F.col("fetched_at").cast("date"))
    is_recent = fetch_day > (records.agg(F.max(fetch_day)).first()[0] or 0) - 30
    current_reviews = CurrentReviews(spark, new_output_folder(spark, "current-reviews"))
    current_reviews.merge(records.filter(~is_recent))
    current_reviews.merge(records.filter(is_recent))
    return current_reviews.read()


def review_edit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per app whose rating was later raised or lowered, to measure win-backs.

    Compares each review's first and last fetch with a rating from 1 to 5. ``mean_change``
    is averaged over reviews whose rating changed.
    """
    return ingest.summarize_rating_changes(Tables(spark, folder)["store_reviews"])


def audit_review_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Identify CSV exports that are empty, malformed, ambiguous or missing columns.

    Returns one row per file with its status, so senders can be told what to fix. Includes the
    record count for valid files and the missing columns for incomplete ones.
    """
    return exports.audit_exports(
        repartition_if_needed(Tables(spark, folder)["review_exports"], "file_id")
    )


def read_review_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all valid CSV exports into one typed table and list the rejected files.

    Columns are matched by header name, ignoring order, case and surrounding whitespace. Each record
    is identified by its file and its position within that file.
    """
    export_files = repartition_if_needed(
        Tables(spark, folder)["review_exports"], "file_id"
    )
    return import_exports(export_files, new_output_folder(spark, "exports"))


def csv_hand_over(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed reviews to CSV for downstream tools and read them back.

    The round trip is lossless: quotes, line breaks and surrounding spaces are preserved, ratings
    remain integers, and no time zone conversion is applied to dates.
    """
    output_path = new_output_folder(spark, "hand-over")
    write_csv(
        ReviewTables(spark, folder).typed().select(*schemas.TYPED_REVIEWS.names),
        output_path,
    )
    return read_csv(spark, output_path, schemas.TYPED_REVIEWS)
