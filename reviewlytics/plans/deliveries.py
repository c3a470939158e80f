"""Incrementally load review deliveries into a completed run, using its existing themes."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.operators import cleaning, loading, reporting
from reviewlytics.operators.copies import drop_existing_keys
from reviewlytics.operators.frames import sum_by_key, join_lookup, number_rows
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.operators.topics import Corpus
from reviewlytics.plans import models, stages
from reviewlytics.plans.full_run import FullRun
from reviewlytics.plans.ingest import import_exports
from reviewlytics.plans.load import register_banks
from reviewlytics.sources import files
from reviewlytics.sources.inputs import read_input
from reviewlytics.sources.scratch import materialize, scratch_scope
from reviewlytics.sources.warehouse import append_reviews

log = logging.getLogger(__name__)

_LAST_BATCH_KEY = "last_delivery_batch"


def add_delivery(run: FullRun, exports: DataFrame) -> int:
    """Append new reviews from export files, refresh the report, and return the number added.

    Records are ordered after all earlier ones, by ``file_id`` and ``record_no``. They are
    deduplicated against all earlier raw rows, so loading a delivery is idempotent. Existing
    reviews and themes are unchanged. The new rows and their deduplication keys are committed
    atomically. Unusable files are listed in ``deliveries/<attempt>/unusable``.
    """
    run.require("report")
    apps = read_input(run.spark, run.inputs.apps, schemas.APPS, "the app configuration")
    records = import_exports(
        exports, files.join(run.location, "deliveries", uuid4().hex)
    )
    register_banks(run.warehouse, apps)
    added_count = 0
    with scratch_scope(), run.warehouse.update() as update:
        deduplicated = cleaning.deduplicate(
            number_rows(records, ["file_id", "record_no"], "seq")
        )
        incoming = deduplicated.withColumn("copy_key", cleaning.dedup_key())
        existing_keys = run.copy_keys().unionByName(update.read("delivered_keys"))
        new_rows = materialize(
            drop_existing_keys(incoming, existing_keys, ["copy_key"])
        )
        if not new_rows.isEmpty():
            batch_id = update.marks[_LAST_BATCH_KEY] = (
                update.marks.get(_LAST_BATCH_KEY, 1) + 1
            )
            validated = loading.validate_rows(
                _analyze(run, new_rows, batch_id), apps, max_topic_length=None
            )
            accepted = loading.accepted_rows(validated, keep=["is_unknown"])
            with_bank_ids = loading.with_bank_id(accepted, update.read("banks"))
            added, added_count = append_reviews(update, with_bank_ids)
            bank_counts = added.groupBy("batch_id", "bank_id").agg(
                F.count("*").alias("added_count"),
                F.count_if("is_unknown").alias("unknown_count"),
            )
            update.append("delivered_counts", bank_counts)
            update.append("delivered_keys", new_rows.select("copy_key"))
    log.info("The delivery added %d reviews", added_count)
    run.attempt("report")
    return added_count


def summarize_deliveries(run: FullRun) -> DataFrame:
    """Return per-bank metrics, including the number of reviews added by deliveries.

    ``unknown_count`` counts added reviews with no vocabulary terms. A growing value indicates
    vocabulary drift, meaning the themes should be refitted.
    """
    snapshot = run.warehouse.snapshot()
    banks = snapshot.read("banks")
    aggregates = reporting.aggregate_reviews(
        snapshot.read("reviews"), "bank_id", "sentiment_label"
    )
    delivery_counts = sum_by_key(
        snapshot.read("delivered_counts").drop("batch_id"), ["bank_id"]
    )
    return (
        reporting.bank_findings(aggregates, banks)
        .select("bank_name", "review_count", "average_rating", "negative_count")
        .join(reporting.with_bank_name(delivery_counts, banks), "bank_name", "left")
        .fillna(0, ["added_count", "unknown_count"])
    )


def _analyze(run: FullRun, records: DataFrame, batch_id: int) -> DataFrame:
    """Clean deduplicated records, score their sentiment, and assign the run's nearest theme."""
    spark, inputs = run.spark, run.inputs
    lexicon = read_input(
        spark, inputs.sentiment_lexicon, schemas.SENTIMENT_LEXICON, "the lexicon"
    )
    scored = SentimentScorer(lexicon).score(
        cleaning.filter_nonempty_reviews(cleaning.finalize_reviews(records))
    )
    tokenizer = stages.read_tokenizer(
        spark, inputs.stop_words, inputs.lemmas, inputs.apps
    )
    themes = models.load_themes(spark, run.model())
    labels = models.load_labels(spark, run.model())

    keep_cols = (
        "bank",
        "source",
        "date",
        "rating",
        "review",
        "sentiment_label",
        "compound_score",
    )
    vectors = Corpus(
        materialize(tokenizer.documents(scored)), themes.vocabulary
    ).vectors(*keep_cols)
    unassigned = vectors.withColumn("topic_cluster", F.lit(None).cast("int"))
    assigned = themes.assign(vectors) if themes.numbers else unassigned
    return join_lookup(assigned, labels, ["topic_cluster"], "left").withColumns(
        {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "date": F.col("date").cast("string"),
            "topic_cluster": F.col("topic_cluster").cast("bigint"),
            "is_unknown": F.size("features") == 0,
        }
    )
