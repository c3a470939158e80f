"""Sentiment summary statistics and diagnostics for lexicon accuracy and coverage."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.numbers import percent, format_percent, total
from reviewlytics.functions.ratings import STARS, rating_to_sentiment, is_valid_rating
from reviewlytics.functions.text import dominant_script, split_tokens
from reviewlytics.operators.cleaning import LEGACY_PLACEHOLDER, legacy_text
from reviewlytics.operators.frames import evaluate_once, top_per_group
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.operators.terms import MIN_WORD_LENGTH
from reviewlytics.schemas import LABELS, NEGATIVE, NEUTRAL, POSITIVE

THRESHOLDS = tuple(Decimal("0.05") * step for step in range(1, 11))


def label_distribution(scored: DataFrame) -> DataFrame:
    """Return the count and share of each sentiment label present in the data."""
    counts = scored.groupBy("sentiment_label").agg(F.count("*").alias("review_count"))
    count = F.col("review_count")
    total_count = F.sum("review_count").over(Window.partitionBy())
    return counts.withColumns(
        {
            "share_pct": percent(count, total_count),
            "share_text": format_percent(count, total_count),
        }
    )


def legacy_counts(clean_reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Compare label counts per bank under the current and legacy text handling.

    The legacy handling read empty reviews as 'nan'. A review is scored twice only if its two
    text variants differ.
    """
    text = F.col("review")
    old_text = legacy_text(F.col("review"))

    def build_variant(review: Column, is_legacy: Column, is_current: Column) -> Column:
        return F.struct(
            review.alias("review"),
            is_legacy.alias("legacy"),
            is_current.alias("current"),
        )

    variants = F.array(
        build_variant(old_text, F.lit(True), text == old_text),
        build_variant(text, F.lit(False), (text != old_text) & (text != "")),
    )
    exploded = (
        evaluate_once(clean_reviews, "review", text)
        .select("seq", "bank", F.inline(variants))
        .filter(F.col("legacy") | F.col("current"))
        .withColumn("reading", F.struct("seq", "legacy"))
    )
    scored = scorer.score(exploded, key="reading")
    return scored.groupBy("bank", "sentiment_label").agg(
        F.count_if("legacy").alias("legacy_count"),
        F.count_if(F.col("legacy") & (text == LEGACY_PLACEHOLDER)).alias(
            "placeholder_count"
        ),
        F.count_if("current").alias("current_count"),
    )


def rating_agreement(scored: DataFrame) -> DataFrame:
    """Cross-tabulate star ratings and sentiment labels, including combinations with no reviews."""
    rating = F.col("rating")
    label = F.col("sentiment_label")
    count = F.col("review_count")
    counts = scored.filter(is_valid_rating(rating)).groupBy(rating, label).count()
    cells = [
        F.struct(
            F.lit(stars).alias("rating"),
            F.lit(name).alias("sentiment_label"),
            total(F.col("count"), (rating == stars) & (label == name)).alias(
                "review_count"
            ),
        )
        for stars in STARS
        for name in LABELS
    ]
    crosstab = counts.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    share = percent(count, F.sum(count).over(Window.partitionBy(rating)))
    return crosstab.withColumns(
        {
            "share_pct": F.coalesce(share, F.lit(0.0)),
            "agrees": rating_to_sentiment(rating) == label,
        }
    )


def threshold_sweep(
    scored: DataFrame, thresholds: tuple[Decimal, ...] = THRESHOLDS
) -> DataFrame:
    """Evaluate the accuracy of each neutral threshold against star ratings and flag the best.

    Thresholds are evaluated on a histogram of the four-decimal scores rather than on every review.
    """
    threshold_expr = F.explode(F.lit(list(thresholds)).cast("array<decimal(3,2)>"))
    histogram = (
        scored.filter(is_valid_rating(F.col("rating")))
        .groupBy(
            rating_to_sentiment(F.col("rating")).alias("implied"), "compound_score"
        )
        .count()
    )
    # Add an all-null row so that every threshold appears even if there are no reviews.
    null_row = scored.sparkSession.range(0, 1, 1, 1).select()
    padded = histogram.unionByName(null_row, allowMissingColumns=True)
    exploded = padded.withColumn("threshold", threshold_expr)
    score = F.col("compound_score").cast(schemas.SCORE)
    threshold = F.col("threshold")
    label = (
        F.when(score >= threshold, POSITIVE)
        .when(score <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    count = F.col("count")
    match_count = total(count, label == F.col("implied"))
    metrics = exploded.groupBy(threshold).agg(
        *(
            total(count, label == name).alias(f"{name.lower()}_count")
            for name in LABELS
        ),
        match_count.alias("agreeing_count"),
        F.try_divide(match_count, total(count)).alias("accuracy"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("agreeing_count"), threshold))
    return metrics.withColumn("is_best", rank == 1)


def influential_words(valences: DataFrame, limit: int = 10) -> DataFrame:
    """Return each bank's most frequent words with positive and with negative adjusted valence.

    ``valences`` is the output of ``SentimentScorer.explain`` and must include a ``bank`` column.
    """
    valence = F.col("valence")
    direction = F.when(valence > 0, "up").otherwise("down").alias("direction")
    counts = (
        valences.filter(valence != 0)
        .groupBy("bank", direction, "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("negated").alias("negated_count"),
            F.sum(valence).alias("total_valence"),
        )
    )
    sort_cols = [F.desc("occurrences"), F.asc("word")]
    return top_per_group(counts, ["bank", "direction"], sort_cols, limit).select(
        "bank",
        "direction",
        "rank_no",
        "word",
        "occurrences",
        "negated_count",
        "total_valence",
    )


def find_lexicon_gaps(
    clean_reviews: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    min_reviews: int = 5,
) -> DataFrame:
    """Find out-of-lexicon words with a mean review rating <= 2 or >= 4, excluding stop words."""
    count = F.col("review_count")
    rating_sum = F.col("stars")
    review_words = clean_reviews.filter(is_valid_rating(F.col("rating"))).select(
        "rating",
        F.explode(F.array_distinct(split_tokens(F.col("review")))).alias("word"),
    )
    polarity = F.when(rating_sum <= 2 * count, "negative").when(
        rating_sum >= 4 * count, "positive"
    )
    candidates = (
        review_words.filter(F.length("word") >= MIN_WORD_LENGTH)
        .groupBy("word")
        .agg(F.count("*").alias("review_count"), F.sum("rating").alias("stars"))
        .filter((count >= min_reviews) & polarity.isNotNull())
    )
    known_words = stop_words.select("word").union(lexicon.select("token"))
    return candidates.join(known_words, "word", "left_anti").select(
        "word",
        count,
        (rating_sum / count).alias("mean_rating"),
        polarity.alias("leaning"),
    )


def coverage_by_script(scored: DataFrame) -> DataFrame:
    """Report lexicon coverage per bank and script, counting the reviews with no scored words."""
    return scored.groupBy("bank", dominant_script(F.col("review")).alias("script")).agg(
        F.count("*").alias("review_count"),
        F.count_if(F.col("scored_words") == 0).alias("unscored_count"),
        F.count_if(F.col("sentiment_label") == NEUTRAL).alias("neutral_count"),
        F.avg("rating").alias("mean_rating"),
    )
