"""Metrics and chart data for the management report.

Metrics are computed from pre-aggregated rows with a ``review_count`` and a ``rating_sum``. Both
measures are additive, so one small aggregate table can replace the review table for many metrics.
Rows are aggregated by ``bank_id`` before joining bank names, and rankings use one row per bank.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics.functions.numbers import (
    format_count,
    percent,
    percent_text,
    rounded_mean,
    total,
)
from reviewlytics.functions.ratings import STARS, is_valid_rating
from reviewlytics.operators.frames import top_per_group
from reviewlytics.schemas import LABELS, NEGATIVE, NEUTRAL, POSITIVE

REPORT_DIMENSIONS = ("bank_id", "sentiment_label", "topic_label")
TOP_TOPICS = 5

# Only segments above the threshold are labelled. The label gap is a fraction of the tallest bar.
_LABEL_THRESHOLD_PCT = 5
_LABEL_GAP = 0.01


def aggregate_reviews(reviews: DataFrame, *dimensions: str | Column) -> DataFrame:
    """Compute the review count and rating sum, grouped by ``dimensions``."""
    return reviews.groupBy(*dimensions).agg(
        F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def with_bank_name(df: DataFrame, banks: DataFrame, how: str = "inner") -> DataFrame:
    """Replace ``bank_id`` with a leading ``bank_name``. Unknown banks are dropped by default."""
    other_cols = [name for name in df.columns if name != "bank_id"]
    joined = df.join(banks.select("bank_id", "bank_name"), "bank_id", how)
    return joined.select("bank_name", *other_cols)


def overall_rating(aggregates: DataFrame) -> DataFrame:
    """Return one row with the review count, mean rating and whether any reviews exist."""
    count = total(F.col("review_count"))
    return aggregates.agg(
        count.alias("total_reviews"), _mean_rating(), (count > 0).alias("populated")
    )


def bank_metrics(aggregates: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the review count and mean rating per bank, ranked by review count."""
    return _rank_banks(aggregates, banks, _mean_rating())


def bank_findings(aggregates: DataFrame, banks: DataFrame) -> DataFrame:
    """Return ``bank_metrics`` plus the count and percentage of each of the three sentiment labels.

    Reviews with an unexpected or null label are included in ``review_count`` but no label count.
    """
    label_counts = {
        label.lower(): total(F.col("review_count"), F.col("sentiment_label") == label)
        for label in LABELS
    }
    ranked = _rank_banks(
        aggregates,
        banks,
        _mean_rating(),
        *(count.alias(f"{name}_count") for name, count in label_counts.items()),
    )
    return ranked.withColumns(
        {
            f"{name}_pct": F.col(f"{name}_count") / F.col("review_count") * 100
            for name in label_counts
        }
    )


def sentiment_table(findings: DataFrame) -> DataFrame:
    """Select the sentiment counts and percentages from ``bank_findings``."""
    label_names = [label.lower() for label in (POSITIVE, NEGATIVE, NEUTRAL)]
    return findings.select(
        "bank_name",
        "rank_no",
        *(f"{name}_count" for name in label_names),
        F.col("review_count").alias("total_count"),
        *(f"{name}_pct" for name in label_names),
    )


def sentiment_counts(aggregates: DataFrame, banks: DataFrame) -> DataFrame:
    """Count reviews per bank and stored sentiment label, including unexpected and null labels."""
    counts = with_bank_name(
        aggregates.groupBy("bank_id", "sentiment_label").agg(_total_review_count()),
        banks,
    )
    rank_window = Window.partitionBy("bank_name").orderBy(
        *_order_by_count_desc("sentiment_label")
    )
    return counts.withColumn("rank_no", F.row_number().over(rank_window))


def top_negative_topics(aggregates: DataFrame, limit: int = TOP_TOPICS) -> DataFrame:
    """Return the top topics by negative review count across all banks, including unknown ones."""
    sort_cols = _order_by_count_desc("topic_label")
    negative = aggregates.filter(F.col("sentiment_label") == NEGATIVE)
    top_topics = (
        negative.groupBy("topic_label")
        .agg(_total_review_count())
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return top_topics.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*"
    )


def star_distribution(aggregates: DataFrame, banks: DataFrame) -> DataFrame:
    """Return each bank's count and share of 1-5 stars, given aggregates by bank and ``rating``."""
    count = F.col("review_count")
    rating = F.col("rating")
    rating_counts = [
        F.struct(
            F.lit(stars).alias("rating"),
            total(count, rating == stars).alias("review_count"),
        )
        for stars in STARS
    ]
    by_bank = aggregates.filter(is_valid_rating(rating)).groupBy("bank_id")
    histograms = by_bank.agg(
        F.array(*rating_counts).alias("cells"), F.sum(count).alias("rated")
    )
    exploded = with_bank_name(histograms, banks).select(
        "bank_name", F.inline("cells"), "rated"
    )
    return exploded.withColumn("share_pct", percent(count, F.col("rated"))).drop(
        "rated"
    )


def top_topics_per_bank(
    aggregates: DataFrame, banks: DataFrame, label: str, limit: int = TOP_TOPICS
) -> DataFrame:
    """Return each bank's most frequent topics among reviews with the given sentiment ``label``.

    ``lift`` is the topic's share within the bank divided by its share across all banks.
    """
    count = F.col("review_count")
    filtered = aggregates.filter(F.col("sentiment_label") == label)
    topic_counts = with_bank_name(
        filtered.groupBy("bank_id", "topic_label").agg(_total_review_count()), banks
    )
    topic_counts = topic_counts.withColumn(
        "of_topic", F.sum(count).over(Window.partitionBy("topic_label"))
    )
    topic_counts = topic_counts.withColumn(
        "of_bank", F.sum(count).over(Window.partitionBy("bank_name"))
    )
    top_topics = top_per_group(
        topic_counts, ["bank_name"], _order_by_count_desc("topic_label"), limit
    )

    grand_total = F.sum(F.when(F.col("rank_no") == 1, F.col("of_bank"))).over(
        Window.partitionBy()
    )
    share = percent(count, F.col("of_bank"))
    lift = share / percent(F.col("of_topic"), grand_total)
    return top_topics.select(
        "bank_name",
        "rank_no",
        "topic_label",
        count,
        share.alias("share_pct"),
        lift.alias("lift"),
    )


def volume_chart(metrics: DataFrame) -> DataFrame:
    """Build the bars and labels of the review volume chart from ``bank_metrics``."""
    height = F.col("review_count")
    return metrics.select(
        "bank_name",
        (F.col("rank_no") - 1).alias("x"),
        height.alias("height"),
        format_count(height).alias("label_text"),
        (height + F.max(height).over(Window.partitionBy()) * _LABEL_GAP).alias(
            "label_y"
        ),
    )


def sentiment_chart(findings: DataFrame) -> DataFrame:
    """Build the stacked percentage bars of the sentiment chart from ``bank_findings``."""
    segments, bottom = [], F.lit(0.0)
    for label in LABELS:
        count = F.col(f"{label.lower()}_count")
        height = F.col(f"{label.lower()}_pct")
        show_label = count * 100 > F.col("review_count") * _LABEL_THRESHOLD_PCT
        segments.append(
            F.struct(
                F.lit(label).alias("segment"),
                "x",
                bottom.alias("bottom"),
                height.alias("height"),
                (bottom + height / 2).alias("label_y"),
                F.when(show_label, percent_text(height)).alias("label_text"),
            )
        )
        bottom += height
    bars = findings.withColumn(
        "x", F.row_number().over(Window.orderBy("bank_name")) - 1
    )
    return bars.select("bank_name", F.inline(F.array(*segments)))


def dashboard_cube(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Build a cube of review counts and mean ratings over bank, month, sentiment and topic.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). The 16
    grouping sets are computed from the finest-grained aggregates rather than the raw reviews.
    """
    month = F.trunc("review_date", "month").alias("review_month")
    aggregates = with_bank_name(
        aggregate_reviews(reviews, *REPORT_DIMENSIONS, month), banks, "left"
    )
    dimensions = ["bank_name", "review_month", "sentiment_label", "topic_label"]
    cube = aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        _total_review_count(),
        _mean_rating(),
    )
    return cube.select("rolled_up", *dimensions, "review_count", "average_rating")


def _rank_banks(
    aggregates: DataFrame, banks: DataFrame, *agg_exprs: Column
) -> DataFrame:
    metrics = with_bank_name(
        aggregates.groupBy("bank_id").agg(_total_review_count(), *agg_exprs), banks
    )
    rank = F.row_number().over(Window.orderBy(*_order_by_count_desc("bank_name")))
    return metrics.select("bank_name", rank.alias("rank_no"), *metrics.columns[1:])


def _order_by_count_desc(tiebreak_col: str) -> list[Column]:
    return [F.desc("review_count"), F.asc_nulls_last(tiebreak_col)]


def _total_review_count() -> Column:
    return F.sum("review_count").alias("review_count")


def _mean_rating() -> Column:
    return rounded_mean(F.sum("rating_sum"), F.sum("review_count")).alias(
        "average_rating"
    )
