"""Clean raw reviews: parse, deduplicate, drop incomplete rows and normalise text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.digests import hash_columns
from reviewlytics.functions.parsing import (
    null_if_missing,
    parse_time,
    parse_whole_number,
)
from reviewlytics.functions.text import normalize_text
from reviewlytics.operators.copies import deduplicate_by_key, mark_duplicates
from reviewlytics.operators.frames import evaluate_once

# Rows that match on these parsed values are duplicates. Text is compared before normalisation.
DEDUP_COLUMNS = ("review", "bank", "rating")

# The text that legacy runs scored when a review was empty after cleaning.
LEGACY_PLACEHOLDER = "nan"


def parse_reviews(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw text fields. Missing-value markers and unparsable values become null.

    ``bad_rating`` and ``bad_date`` flag values that were present but did not parse. With
    ``strict``, an unparsable rating fails the job instead.
    """
    fields = {
        name: null_if_missing(F.col(name)) for name in raw_df.columns if name != "seq"
    }
    rating = parse_whole_number(F.col("rating"))
    date = parse_time(F.col("date"))
    bad_rating = fields["rating"].isNotNull() & rating.isNull()
    if strict:
        error_message = F.concat(
            F.lit("The rating is not a whole number: "), F.col("rating")
        )
        rating = F.when(bad_rating, F.raise_error(error_message)).otherwise(rating)
    return raw_df.select(
        "seq",
        fields["review"].alias("review"),
        rating.alias("rating"),
        date.alias("date"),
        fields["bank"].alias("bank"),
        fields["source"].alias("source"),
        bad_rating.alias("bad_rating"),
        (fields["date"].isNotNull() & date.isNull()).alias("bad_date"),
    )


def deduplicate(typed_df: DataFrame, **aggregations: Column) -> DataFrame:
    """Keep the first row by ``seq`` of each duplicate group, with the group size in ``copies``."""
    reviews_df = typed_df.select(*schemas.TYPED_REVIEWS.names)
    return deduplicate_by_key(
        reviews_df, DEDUP_COLUMNS, "seq", copies=F.count("*"), **aggregations
    )


def dedup_key() -> Column:
    """Return the 32-byte hash of a typed row's deduplication columns."""
    return hash_columns(*DEDUP_COLUMNS)


def is_complete() -> Column:
    """Check whether a typed row has the review, rating and date required for analysis."""
    return (
        F.col("review").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("date").isNotNull()
    )


def finalize_reviews(deduped_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop incomplete rows after deduplication and normalise the text, which may become empty."""
    complete_df = deduped_df.filter(is_complete()).withColumn(
        "review", normalize_text(F.col("review"))
    )
    return complete_df.select(*schemas.CLEAN_REVIEWS.names, *extra_cols)


def clean(raw_df: DataFrame) -> DataFrame:
    """Run all cleaning steps.

    Deduplication runs first, so a whole duplicate group is dropped if its first row has a bad date.
    """
    return finalize_reviews(deduplicate(parse_reviews(raw_df)))


def legacy_text(review: Column) -> Column:
    """Replace missing-value text with the placeholder, matching the legacy CSV round trip."""
    return F.coalesce(null_if_missing(review), F.lit(LEGACY_PLACEHOLDER))


def filter_nonempty_reviews(reviews_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Drop reviews left empty by cleaning. With ``legacy``, keep all and apply ``legacy_text``."""
    reviews_df = evaluate_once(reviews_df, "review", F.col("review"))
    if legacy:
        return reviews_df.withColumn("review", legacy_text(F.col("review")))
    return reviews_df.filter(F.col("review") != "")


def dropped_reviews(raw_df: DataFrame) -> DataFrame:
    """Return the rows ``clean`` drops, with their raw values and the first matching reason."""
    typed_df = raw_df.withColumns(
        {
            "_review": null_if_missing(F.col("review")),
            "_bank": null_if_missing(F.col("bank")),
            "_rating": parse_whole_number(F.col("rating")),
        }
    )
    marked_df = mark_duplicates(
        typed_df, [f"_{name}" for name in DEDUP_COLUMNS], "seq", "duplicate_of"
    )
    reason = (
        F.when(F.col("duplicate_of").isNotNull(), "duplicate")
        .when(null_if_missing(F.col("review")).isNull(), "no_review")
        .when(null_if_missing(F.col("rating")).isNull(), "no_rating")
        .when(F.col("_rating").isNull(), "bad_rating")
        .when(null_if_missing(F.col("date")).isNull(), "no_date")
        .when(parse_time(F.col("date")).isNull(), "bad_date")
    )
    with_reason_df = marked_df.select(
        "seq",
        reason.alias("reason"),
        "duplicate_of",
        "review",
        "rating",
        "date",
        "bank",
    )
    return with_reason_df.filter(F.col("reason").isNotNull())


def find_duplicate_groups(typed_df: DataFrame) -> DataFrame:
    """Summarise each group of two or more duplicates.

    ``lost_to_bad_date`` flags groups dropped for a bad first date despite a later complete row.
    """
    groups_df = typed_df.groupBy(*DEDUP_COLUMNS).agg(
        F.min("seq").alias("first_seq"),
        F.count("*").alias("copies"),
        F.count_distinct("date").alias("distinct_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.when(is_complete(), F.col("seq"))).alias("first_complete"),
    )
    lost_to_bad_date = F.coalesce(
        F.col("first_complete") > F.col("first_seq"), F.lit(False)
    )
    return groups_df.filter(F.col("copies") > 1).select(
        "first_seq",
        *DEDUP_COLUMNS,
        "copies",
        "distinct_dates",
        "first_date",
        "last_date",
        lost_to_bad_date.alias("lost_to_bad_date"),
    )
