"""Streaming jobs over raw reviews that produce the same results as the batch stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.operators import cleaning
from reviewlytics.operators.frames import sum_by_key
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.schemas import BINARY, DATE, LONG, STRING, struct
from reviewlytics.sources.versioned import Update, VersionedTables
from reviewlytics.streaming import state
from reviewlytics.streaming.job import StreamJob


class _DeduplicatingStream(StreamJob):
    """Base job that deduplicates reviews by ``copy_key``, keeping the row with the lowest ``seq``.

    Files can arrive out of order, so a late row with a lower ``seq`` may supersede an emitted row.
    """

    source_schema = schemas.RAW_REVIEWS

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed_df = cleaning.parse_reviews(stream).select(*schemas.TYPED_REVIEWS.names)
        dedup_key = cleaning.dedup_key().alias("copy_key")
        return state.with_history(parsed_df, dedup_key, seq=F.min("seq"))

    @staticmethod
    def winners(batch: DataFrame) -> DataFrame:
        """Return the batch rows with the lowest ``seq`` so far per key, joined to their history.

        The join key is the unique ``seq``, so heavily duplicated reviews do not cause skew.
        """
        rows_df, history_df = state.split_rows_and_history(batch, "copy_key")
        return rows_df.drop("copy_key").join(history_df.hint("merge"), "seq").distinct()

    @staticmethod
    def displaced(batch: DataFrame) -> DataFrame:
        """Return the keys whose previously emitted row is superseded in this batch."""
        rows_df, history_df = state.split_rows_and_history(batch, "copy_key")
        superseded_df = history_df.filter(~F.col("is_new")).join(
            rows_df, "seq", "left_semi"
        )
        return superseded_df.select("copy_key", "first_batch")


class CleanStream(_DeduplicatingStream):
    """Maintains the clean review table using append-only writes.

    Superseded rows are soft-deleted: an entry in ``tombstones`` filters them out at read time.
    """

    name = "clean"

    def __init__(self, spark: SparkSession, location: str):
        table_schemas = {
            "reviews": struct(schemas.CLEAN_REVIEWS, copy_key=BINARY, added_in=LONG),
            "tombstones": struct(hidden_key=BINARY, hidden_in=LONG),
        }
        super().__init__(VersionedTables(spark, location, table_schemas))

    def apply(self, batch: DataFrame, update: Update) -> None:
        commit_version = F.lit(update.version).cast(LONG)
        tombstones_df = self.displaced(batch).select("copy_key", commit_version)
        if not tombstones_df.isEmpty():
            update.append("tombstones", tombstones_df.toDF("hidden_key", "hidden_in"))
        clean_df = cleaning.finalize_reviews(self.winners(batch), "copy_key")
        update.append("reviews", clean_df.withColumn("added_in", commit_version))

    def read(self) -> DataFrame:
        """Return the current clean reviews, excluding tombstoned rows."""
        snapshot = self.tables.snapshot()
        is_deleted = F.expr("copy_key = hidden_key AND added_in < hidden_in")
        active_df = snapshot.read("reviews").join(
            snapshot.read("tombstones"), is_deleted, "left_anti"
        )
        return active_df.select(*schemas.CLEAN_REVIEWS.names)


class DailySentimentStream(_DeduplicatingStream):
    """Maintains review counts and rating sums per bank, day and sentiment label.

    Late reviews update the totals for their event date. The ``ledger`` table records every
    addition and retraction by key.
    """

    name = "daily_sentiment"

    _DIMENSIONS = struct(bank=STRING, review_date=DATE, sentiment_label=STRING)
    _TOTALS = struct(_DIMENSIONS, review_count=LONG, rating_sum=LONG)

    def __init__(self, spark: SparkSession, location: str, scorer: SentimentScorer):
        ledger_schema = struct(self._TOTALS, copy_key=BINARY, first_batch=LONG)
        table_schemas = {"totals": self._TOTALS, "ledger": ledger_schema}
        super().__init__(VersionedTables(spark, location, table_schemas))
        self._scorer = scorer

    def apply(self, batch: DataFrame, update: Update) -> None:
        key_cols = ("copy_key", "first_batch")
        scored_df = self._scorer.score(
            cleaning.filter_nonempty_reviews(
                cleaning.finalize_reviews(self.winners(batch), *key_cols)
            )
        )
        deltas_df = scored_df.select(
            *key_cols,
            "bank",
            F.col("date").cast("date").alias("review_date"),
            "sentiment_label",
            F.lit(1).alias("review_count"),
            F.col("rating").alias("rating_sum"),
        )
        prior_entries_df = state.lookup_ledger_entries(
            update, self.displaced(batch), "copy_key"
        )
        if prior_entries_df is not None:
            group_cols = [*key_cols, *self._DIMENSIONS.names]
            net_df = sum_by_key(prior_entries_df, group_cols).filter(
                F.col("review_count") != 0
            )
            deltas_df = deltas_df.unionByName(
                state.build_retractions(net_df, group_cols)
            )
        state.add_to_totals(
            update, state.append_to_ledger(update, deltas_df), self._DIMENSIONS.names
        )

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self.tables.read("totals")
