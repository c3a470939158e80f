"""Table maintenance jobs. Each makes one atomic commit, so a failed update changes nothing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.numbers import total
from reviewlytics.functions.text import normalize_text
from reviewlytics.operators.copies import mark_duplicates
from reviewlytics.operators.frames import sum_by_key, join_lookup
from reviewlytics.operators.kmeans import KMeans
from reviewlytics.operators.reporting import (
    REPORT_DIMENSIONS,
    aggregate_reviews,
    with_bank_name,
)
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.operators.topics import Corpus, fit_topics
from reviewlytics.operators.vocabulary import Pruning, Vocabulary
from reviewlytics.plans.models import write_keyword_document
from reviewlytics.schemas import LONG, STRING
from reviewlytics.sources.parquet_files import repartition_if_needed
from reviewlytics.sources.scratch import materialize
from reviewlytics.sources.versioned import VersionedTables
from reviewlytics.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rescore_reviews(warehouse: Warehouse, scorer: SentimentScorer) -> DataFrame:
    """Rescore and update all stored reviews, and return those whose sentiment changed.

    The rewritten files keep the old label and score in two extra columns to avoid a second pass.
    """
    with warehouse.update() as txn:
        stored = repartition_if_needed(txn.read("reviews"), "review_id")
        normalized = stored.withColumnsRenamed(
            {"sentiment_label": "old_label", "sentiment_score": "old_score"}
        ).withColumn("review", normalize_text(F.col("review_text")))
        scored = scorer.score(normalized, key="review_id").withColumn(
            "sentiment_score", F.col("compound_score").cast(schemas.SCORE)
        )
        saved = txn.replace(
            "reviews", scored.select(*stored.columns, "old_label", "old_score")
        )
    label = F.col("sentiment_label")
    score = F.col("sentiment_score")
    is_unchanged = label.eqNullSafe(F.col("old_label")) & score.eqNullSafe(
        F.col("old_score")
    )
    return saved.filter(~is_unchanged).select(
        "review_id",
        "old_label",
        label.alias("new_label"),
        "old_score",
        score.alias("new_score"),
    )


def relabel_topics(
    warehouse: Warehouse,
    tokenizer: Tokenizer,
    keywords_path: str,
    kmeans: KMeans = KMeans(),
) -> DataFrame:
    """Refit the topic model on all stored reviews, update them, and write the keyword JSON.

    Returns each review's old and new topic. Reviews with no tokens are kept with a null cluster
    and label. Previous topic assignments do not affect the new ones.
    """
    rename_map = {"topic_cluster": "old_cluster", "topic_label": "old_label"}
    with warehouse.update() as txn:
        stored = repartition_if_needed(txn.read("reviews"), "review_id")
        renamed = stored.withColumnsRenamed(rename_map)
        normalized = renamed.withColumns(
            {"seq": F.col("review_id"), "review": normalize_text(F.col("review_text"))}
        )
        tokenized = materialize(tokenizer.attach(normalized).drop("review"))
        has_tokens = F.col("review_processed") != ""
        documents = tokenized.filter(has_tokens)
        topics = fit_topics(
            Corpus(documents, Vocabulary.build(documents)), kmeans, renamed.columns
        )
        all_reviews = topics.members.unionByName(
            tokenized.filter(~has_tokens), allowMissingColumns=True
        )
        relabelled = all_reviews.withColumn(
            "topic_cluster", F.col("topic_cluster").cast(LONG)
        )
        saved = txn.replace(
            "reviews", relabelled.select(*stored.columns, *rename_map.values())
        )
    write_keyword_document(topics.keywords, keywords_path, kmeans.k, Pruning())
    return saved.select(
        "review_id", "old_cluster", "old_label", "topic_cluster", "topic_label"
    )


def delete_retired_banks(warehouse: Warehouse, apps: DataFrame) -> DataFrame:
    """Delete banks no longer listed in ``apps``, cascading the delete to their reviews.

    Returns deleted and kept review counts per original bank, plus one row for orphaned reviews.
    """
    is_deleted = F.col("deleted")
    with warehouse.update() as txn:
        reviews = txn.read("reviews")
        configured = apps.select("bank_name", F.lit(False).alias("deleted")).distinct()
        banks = materialize(
            txn.read("banks").join(configured, "bank_name", "left").fillna(True)
        )
        retired_banks = banks.filter(is_deleted)
        if count := retired_banks.count():
            txn.replace(
                "reviews", join_lookup(reviews, retired_banks, ["bank_id"], "left_anti")
            )
            txn.replace("banks", banks.filter(~is_deleted).select(*schemas.BANKS.names))
    log.info("Deleted %d retired banks", count)

    counts_by_bank = materialize(reviews.groupBy("bank_id").count())
    review_count = F.coalesce("count", F.lit(0))
    bank_summary = banks.join(counts_by_bank, "bank_id", "left").select(
        "bank_id",
        "bank_name",
        is_deleted,
        F.when(is_deleted, review_count).otherwise(0).alias("reviews_deleted"),
        F.when(is_deleted, 0).otherwise(review_count).alias("reviews_kept"),
    )
    orphan_summary = counts_by_bank.join(banks, "bank_id", "left_anti").agg(
        F.lit(False).alias("deleted"),
        F.lit(0).alias("reviews_deleted"),
        total(F.col("count")).alias("reviews_kept"),
    )
    return bank_summary.unionByName(orphan_summary, allowMissingColumns=True)


def deduplicate_stored_reviews(warehouse: Warehouse) -> DataFrame:
    """Deduplicate on all columns but ``review_id``, keeping the earliest; return the removed IDs."""
    dedup_columns = [
        name for name in schemas.STORED_REVIEWS.names if name != "review_id"
    ]
    with warehouse.update() as txn:
        reviews = txn.read("reviews")
        marked = mark_duplicates(reviews, dedup_columns, "review_id", "kept_review_id")
        duplicates = marked.filter(F.col("kept_review_id").isNotNull())
        removed = materialize(
            duplicates.select("review_id", "kept_review_id", "bank_id")
        )
        if count := removed.count():
            txn.replace("reviews", reviews.join(removed, "review_id", "left_anti"))
    log.info("Removed %d repeated reviews", count)
    return removed


class ReportTotals:
    """Incrementally maintained review counts and rating sums by bank, sentiment and topic."""

    _KEYS = ("bank_name", "sentiment_label", "topic_label")
    _TABLES = {
        "totals": schemas.struct(
            **dict.fromkeys(_KEYS, STRING),
            review_count=LONG,
            rating_sum=LONG,
            added_count=LONG,
        ),
        "counted_batches": schemas.struct(batch_id=LONG),
    }

    def __init__(self, spark: SparkSession, location: str):
        self._tables = VersionedTables(spark, location, self._TABLES)

    def rebuild(self, reviews: DataFrame, banks: DataFrame) -> None:
        """Recompute totals from the full review table, preserving the processed batch IDs."""
        aggregates = with_bank_name(
            aggregate_reviews(reviews, *REPORT_DIMENSIONS), banks, "left"
        )
        with self._tables.update() as txn:
            txn.replace(
                "totals",
                sum_by_key(aggregates.withColumn("added_count", F.lit(0)), self._KEYS),
            )

    def add(self, loaded: DataFrame) -> None:
        """Add newly loaded rows, skipping processed batches. Needs ``batch_id`` and ``bank_name``."""
        batch_totals = materialize(aggregate_reviews(loaded, "batch_id", *self._KEYS))
        with self._tables.update() as txn:
            new_batches = batch_totals.join(
                txn.read("counted_batches"), "batch_id", "left_anti"
            )
            if new_batches.isEmpty():
                return
            increment = new_batches.drop("batch_id").withColumn(
                "added_count", F.col("review_count")
            )
            txn.replace(
                "totals",
                sum_by_key(txn.read("totals").unionByName(increment), self._KEYS),
            )
            txn.append("counted_batches", new_batches.select("batch_id").distinct())

    def read(self) -> DataFrame:
        """Return totals. ``added_count`` is the part of ``review_count`` added since the rebuild."""
        return self._tables.read("totals")
