"""Streaming jobs over review records fetched from the app store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlytics import schemas
from reviewlytics.functions.numbers import rounded_mean
from reviewlytics.functions.ratings import is_low_rating, is_valid_rating
from reviewlytics.functions.text import normalize_text
from reviewlytics.operators.frames import sum_by_key, union_all
from reviewlytics.operators.ingest import RECENCY_COLUMNS, Feed, collect_reviews
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.operators.topics import Corpus, Themes
from reviewlytics.schemas import BOOLEAN, INT, LONG, STRING, TIME, struct
from reviewlytics.sources.scratch import materialize
from reviewlytics.sources.versioned import Update, VersionedTables
from reviewlytics.streaming import state
from reviewlytics.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Appends each version of a review to the raw table once, deduplicating repeated fetches."""

    name = "ingest"
    source_schema = schemas.STORE_REVIEWS

    _REVIEWS = struct(
        store_id=STRING,
        review=STRING,
        rating=INT,
        date=TIME,
        bank=STRING,
        source=STRING,
    )

    def __init__(
        self, spark: SparkSession, location: str, apps: DataFrame, feed: Feed = Feed()
    ):
        super().__init__(VersionedTables(spark, location, {"reviews": self._REVIEWS}))
        self._apps = apps
        self._feed = feed

    def transform(self, stream: DataFrame) -> DataFrame:
        versions_df = collect_reviews(
            stream, self._apps, self._feed, keep=("store_id",)
        )
        return state.deduplicate_stream(versions_df)

    def apply(self, batch: DataFrame, update: Update) -> None:
        update.append("reviews", batch)

    def read(self) -> DataFrame:
        """Return the raw reviews ingested so far."""
        return self.tables.read("reviews")


class CurrentRatingsStream(StreamJob):
    """Maintains each app's rating, computed from the latest version of every review.

    Each batch appends its latest record per review to the ``ledger`` table. Ledger lookups are
    limited to reviews whose app or score has ever changed, so refetching any other review
    requires no lookup.
    """

    name = "current_ratings"
    source_schema = schemas.STORE_REVIEWS

    _TOTALS = struct(
        app_id=STRING, review_count=LONG, rated_count=LONG, low_count=LONG, stars=LONG
    )

    def __init__(self, spark: SparkSession, location: str):
        record_schema = StructType(
            [schemas.STORE_REVIEWS[name] for name in ("store_id", *RECENCY_COLUMNS)]
        )
        ledger_schema = struct(
            record_schema, first_batch=LONG, is_new=BOOLEAN, has_varied=BOOLEAN
        )
        table_schemas = {"totals": self._TOTALS, "ledger": ledger_schema}
        super().__init__(VersionedTables(spark, location, table_schemas))

    def transform(self, stream: DataFrame) -> DataFrame:
        change_hash = F.xxhash64("app_id", "score")
        records_df = stream.select("store_id", *RECENCY_COLUMNS)
        return state.with_history(
            records_df, "store_id", has_varied=F.min(change_hash) != F.max(change_hash)
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        records_df, history_df = state.split_rows_and_history(batch, "store_id")
        needs_lookup = F.col("has_varied") & ~F.col("is_new")
        prior_entries_df = state.lookup_ledger_entries(
            update, history_df.filter(needs_lookup), "store_id"
        )
        entries_df = state.append_to_ledger(
            update, self._newest(records_df).join(history_df, "store_id")
        )
        deltas_df = self._figures(entries_df.filter("is_new"))
        if prior_entries_df is not None:
            previous_df = materialize(self._newest(prior_entries_df))
            latest_df = self._newest(
                entries_df.filter(needs_lookup)
                .select(previous_df.columns)
                .union(previous_df)
            )
            retractions_df = state.build_retractions(
                self._figures(previous_df), ["app_id"]
            )
            deltas_df = union_all([deltas_df, retractions_df, self._figures(latest_df)])
        state.add_to_totals(update, deltas_df, ["app_id"])

    @staticmethod
    def _newest(records_df: DataFrame) -> DataFrame:
        latest_df = records_df.groupBy("store_id").agg(
            F.max(F.struct(*RECENCY_COLUMNS)).alias("newest")
        )
        return latest_df.select("store_id", "newest.*")

    @staticmethod
    def _figures(records_df: DataFrame) -> DataFrame:
        score = F.col("score")
        return records_df.select(
            "app_id",
            F.lit(1).alias("review_count"),
            F.when(is_valid_rating(score), 1).otherwise(0).alias("rated_count"),
            F.when(is_low_rating(score), 1).otherwise(0).alias("low_count"),
            F.when(is_valid_rating(score), score).otherwise(0).alias("stars"),
        )

    def read(self) -> DataFrame:
        """Return the counts and average rating for every app that has a current review."""
        average_rating = rounded_mean(F.col("stars"), F.col("rated_count"))
        return (
            self.tables.read("totals")
            .withColumn("average_rating", average_rating)
            .drop("stars")
        )


class LowRatingAlertStream(StreamJob):
    """Flags sliding windows where an app's low ratings reach a threshold and are the majority."""

    name = "low_rating_alerts"
    source_schema = schemas.STORE_REVIEWS

    _PERIOD = struct(app_id=STRING, period_start=TIME, period_end=TIME)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        min_low_count: int = 5,
    ):
        periods_schema = struct(
            self._PERIOD, review_count=LONG, low_count=LONG, alert=BOOLEAN
        )
        super().__init__(VersionedTables(spark, location, {"periods": periods_schema}))
        self._window = (window_duration, slide_duration)
        self._min_low = min_low_count

    def transform(self, stream: DataFrame) -> DataFrame:
        rated_df = stream.filter(
            F.col("posted_at").isNotNull() & is_valid_rating(F.col("score"))
        )
        return state.deduplicate_stream(
            rated_df.select("app_id", "store_id", "posted_at", "score")
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        deltas_df = batch.withColumn(
            "period", F.window("posted_at", *self._window)
        ).select(
            "app_id",
            F.col("period.start").alias("period_start"),
            F.col("period.end").alias("period_end"),
            F.lit(1).alias("review_count"),
            is_low_rating(F.col("score")).cast("int").alias("low_count"),
        )
        existing_df = update.read("periods").drop("alert")
        merged_df = sum_by_key(existing_df.unionByName(deltas_df), self._PERIOD.names)
        low_count = F.col("low_count")
        should_alert = (low_count >= self._min_low) & (
            low_count * 2 > F.col("review_count")
        )
        update.replace("periods", merged_df.withColumn("alert", should_alert))

    def read(self) -> DataFrame:
        """Return the windows with at least one low rating, including those still open."""
        return self.tables.read("periods").filter(F.col("low_count") > 0)


class TopicCountStream(StreamJob):
    """Assigns each distinct text of a review to a fixed topic and counts topics per app."""

    name = "topic_counts"
    source_schema = schemas.STORE_REVIEWS

    _TOTALS = struct(
        app_id=STRING, topic_cluster=INT, review_count=LONG, unknown_count=LONG
    )

    def __init__(
        self, spark: SparkSession, location: str, tokenizer: Tokenizer, themes: Themes
    ):
        super().__init__(VersionedTables(spark, location, {"totals": self._TOTALS}))
        self._tokenizer = tokenizer
        self._themes = themes

    def transform(self, stream: DataFrame) -> DataFrame:
        return state.deduplicate_stream(
            stream.select("app_id", "store_id", "content").dropna()
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        indexed_df = materialize(
            batch.select(
                F.monotonically_increasing_id().alias("seq"),
                "app_id",
                normalize_text(F.col("content")).alias("review"),
            )
        )
        corpus = Corpus(self._tokenizer.documents(indexed_df), self._themes.vocabulary)
        counts_df = self._themes.assign(corpus.vectors("app_id")).withColumns(
            {
                "review_count": F.lit(1),
                "unknown_count": (F.size("features") == 0).cast("int"),
            }
        )
        state.add_to_totals(update, counts_df, ["app_id", "topic_cluster"])

    def read(self) -> DataFrame:
        """Return current topic counts. ``unknown_count`` counts fully out-of-vocabulary reviews."""
        return self.tables.read("totals")
