"""Validation and preparation of analysed reviews for loading into the bank and review tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.errors import ConfigurationError
from reviewlytics.functions.parsing import null_if_missing, parse_time
from reviewlytics.operators.frames import join_lookup
from reviewlytics.schemas import REVIEW_WIDTHS

DEFAULT_SOURCE = "Google Play Store"
MAX_TOPIC_LENGTH = REVIEW_WIDTHS["topic_label"]

# Violations that a database would reject. A single such row fails its whole batch.
FATAL_REASONS = ("label_too_long", "topic_too_long", "score_overflow")

# Stored rows that match on these columns are the same review, regardless of how it was scored.
NATURAL_KEY = ("bank_id", "review_text", "rating", "review_date")


def find_missing_banks(apps: DataFrame, banks: DataFrame) -> DataFrame:
    """Return configured banks missing from ``banks``, each with its lowest code as ``app_name``."""
    apps_by_bank = apps.dropna(subset="bank_name").groupBy("bank_name")
    configured_banks = apps_by_bank.agg(F.min("bank").alias("app_name"))
    return configured_banks.join(banks.select("bank_name"), "bank_name", "left_anti")


def assign_bank_ids(new_banks: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential ids after ``last_id`` to ``find_missing_banks`` rows, ordered by name."""
    row_number = F.row_number().over(Window.orderBy("bank_name")).cast("bigint")
    return new_banks.withColumn("bank_id", row_number + last_id).select(
        *schemas.BANKS.names
    )


def validate_rows(
    analyzed: DataFrame,
    apps: DataFrame,
    max_topic_length: int | None = MAX_TOPIC_LENGTH,
) -> DataFrame:
    """Add ``bank_name`` and the first rejection ``reason``, which is null for valid rows.

    If ``max_topic_length`` is None, topic label length is not checked.
    """
    bank_names = apps.select(null_if_missing(F.col("bank")).alias("bank"), "bank_name")
    score = F.col("compound_score")
    score_overflows = (
        score.isNotNull() & ~F.isnan(score) & score.try_cast(schemas.SCORE).isNull()
    )
    reason = (
        F.when(null_if_missing(F.col("review")).isNull(), "no_review")
        .when(F.col("rating").isNull(), "no_rating")
        .when(F.col("bank_name").isNull(), "unknown_bank")
        .when(
            F.length("sentiment_label") > REVIEW_WIDTHS["sentiment_label"],
            "label_too_long",
        )
        .when(F.length("topic_label") > F.lit(max_topic_length), "topic_too_long")
        .when(score_overflows, "score_overflow")
    )
    joined = join_lookup(analyzed, bank_names, ["bank"], "left")
    return joined.select(*analyzed.columns, "bank_name", reason.alias("reason"))


def failed_batches(validated: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each batch containing a row with a fatal rejection reason."""
    return (
        validated.filter(F.col("reason").isin(*FATAL_REASONS))
        .select("batch_id")
        .distinct()
    )


def mark_rolled_back(validated: DataFrame, failed_batch_ids: DataFrame) -> DataFrame:
    """Set ``reason`` to 'batch_rolled_back' on otherwise valid rows in failed batches."""
    batch_reasons = failed_batch_ids.withColumn(
        "batch_reason", F.lit("batch_rolled_back")
    )
    joined = join_lookup(validated, batch_reasons, ["batch_id"], "left")
    return joined.withColumn("reason", F.coalesce("reason", "batch_reason")).drop(
        "batch_reason"
    )


def accepted_rows(
    validated: DataFrame, source: str = DEFAULT_SOURCE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows cast to the review table's types, with batch and bank name but no ids."""
    if len(source) > REVIEW_WIDTHS["source"]:
        raise ConfigurationError(
            f"The source name exceeds {REVIEW_WIDTHS['source']} characters"
        )
    return validated.filter(F.col("reason").isNull()).select(
        "batch_id",
        "bank_name",
        F.col("review").alias("review_text"),
        "rating",
        parse_time(F.col("date")).cast("date").alias("review_date"),
        null_if_missing(F.col("sentiment_label")).alias("sentiment_label"),
        F.col("compound_score").try_cast(schemas.SCORE).alias("sentiment_score"),
        "topic_cluster",
        null_if_missing(F.col("topic_label")).alias("topic_label"),
        F.lit(source).alias("source"),
        *keep,
    )


def with_bank_id(accepted: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``bank_id`` by looking up each row's ``bank_name`` in ``banks``."""
    return join_lookup(
        accepted, banks.select("bank_name", "bank_id"), ["bank_name"], "left"
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their original values and rejection reason."""
    return validated.dropna(subset="reason").select(*schemas.REJECTED_REVIEWS.names)
