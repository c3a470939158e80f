"""Filter and reconcile the records landed from the app store."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics.functions.ratings import is_valid_rating
from reviewlytics.operators.frames import join_lookup, top_per_group

# Minimum sample size for a bank's metrics to be meaningful.
MIN_REVIEWS_PER_BANK = 400

# Columns that order the versions of a review by recency, highest precedence first.
RECENCY_COLUMNS = ("fetched_at", "posted_at", "score", "content", "app_id")


@dataclass(frozen=True)
class Feed:
    """Which landed records to take, and the source to tag them with. No ``score`` means all."""

    lang: str = "en"
    country: str = "et"
    score: int | None = None
    source: str = "Google Play"

    def accepts(self) -> Column:
        """Check whether a store record belongs to this feed."""
        matches_locale = (F.col("lang") == self.lang) & (
            F.col("country") == self.country
        )
        if self.score is None:
            return matches_locale
        return matches_locale & (F.col("score") == self.score)


def collect_reviews(
    records_df: DataFrame,
    apps_df: DataFrame,
    feed: Feed = Feed(),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return the feed's records for configured apps as raw reviews, with ``keep`` columns first."""
    joined_df = join_lookup(
        records_df.filter(feed.accepts()), apps_df.select("app_id", "bank"), ["app_id"]
    )
    return joined_df.select(
        *keep,
        F.col("content").alias("review"),
        F.col("score").alias("rating"),
        F.col("posted_at").alias("date"),
        "bank",
        F.lit(feed.source).alias("source"),
    )


def count_reviews_per_bank(reviews_df: DataFrame) -> DataFrame:
    """Count reviews per bank code, largest first, excluding rows with a null bank."""
    counts_df = (
        reviews_df.dropna(subset="bank")
        .groupBy("bank")
        .agg(F.count("*").alias("review_count"))
    )
    return counts_df.orderBy(F.desc("review_count"), "bank")


def get_latest_reviews_per_bank(
    records_df: DataFrame,
    apps_df: DataFrame,
    feed: Feed = Feed(),
    limit: int = MIN_REVIEWS_PER_BANK,
) -> DataFrame:
    """Return each bank's latest distinct review versions in the feed, with null dates last."""
    versions_df = collect_reviews(records_df, apps_df, feed, keep=("store_id",))
    distinct_df = versions_df.select("bank", "store_id", "date", "review").distinct()
    order_by = [
        F.desc_nulls_last("date"),
        F.asc("store_id"),
        F.asc_nulls_last("review"),
    ]
    latest_df = top_per_group(distinct_df, ["bank"], order_by, limit)
    return latest_df.select("bank", "rank_no", "store_id", "date", "review")


def source_status(
    records_df: DataFrame,
    apps_df: DataFrame,
    feed: Feed = Feed(),
    min_reviews: int = MIN_REVIEWS_PER_BANK,
) -> DataFrame:
    """Return the ingestion status of each configured app.

    The status is 'failed' if no records landed, 'short' if fewer than ``min_reviews`` match the
    feed, and 'ok' otherwise.
    """
    app_stats_df = records_df.groupBy("app_id").agg(
        F.count("*").alias("landed_count"),
        F.count_if(feed.accepts()).alias("collected_count"),
        F.max(F.when(feed.accepts(), F.col("posted_at"))).alias("newest_posted_at"),
    )
    counts_df = apps_df.join(app_stats_df, "app_id", "left").fillna(
        0, ["landed_count", "collected_count"]
    )
    status = (
        F.when(F.col("landed_count") == 0, "failed")
        .when(F.col("collected_count") < min_reviews, "short")
        .otherwise("ok")
    )
    app_rank_window = Window.orderBy(F.desc("collected_count"), "bank")
    return counts_df.select(
        "bank",
        *app_stats_df.columns,
        status.alias("status"),
        F.row_number().over(app_rank_window).alias("rank_no"),
    )


def get_current_reviews(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each ``store_id``, with its first and last fetch times."""
    return _newest(records_df.withColumn("first_fetched_at", F.col("fetched_at")))


def merge_current_reviews(snapshots_df: DataFrame) -> DataFrame:
    """Merge ``get_current_reviews`` results. Row order and duplicates do not affect the output."""
    return _newest(snapshots_df.withColumnRenamed("last_fetched_at", "fetched_at"))


def summarize_rating_changes(records_df: DataFrame) -> DataFrame:
    """Summarise rating changes per app, from each review's oldest rated record to its newest."""
    version = F.struct("fetched_at", "posted_at", "score", "app_id")
    history_df = (
        records_df.filter(is_valid_rating(F.col("score")))
        .groupBy("store_id")
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
    )
    rating_change = F.col("newest.score") - F.col("oldest.score")
    return history_df.groupBy("newest.app_id").agg(
        F.count("*").alias("review_count"),
        F.count_if(rating_change > 0).alias("raised_count"),
        F.count_if(rating_change < 0).alias("lowered_count"),
        F.avg(F.when(rating_change != 0, rating_change)).alias("mean_change"),
    )


def _newest(records_df: DataFrame) -> DataFrame:
    # This is a sort-based aggregation, and a leading hash key sorts much faster than a string.
    latest_df = records_df.groupBy(F.xxhash64("store_id"), "store_id").agg(
        F.max(F.struct(*RECENCY_COLUMNS)).alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return latest_df.select(
        "store_id",
        "newest.app_id",
        "newest.content",
        "newest.score",
        "newest.posted_at",
        "first_fetched_at",
        F.col("newest.fetched_at").alias("last_fetched_at"),
    )
