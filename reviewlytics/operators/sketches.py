"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of raw terms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.operators.reporting import with_bank_name
from reviewlytics.operators.terms import all_terms, ngram_length, pair_terms

PERCENTILES = (10, 25, 50, 75, 90)

# Number of buckets that per-task sketches are merged into before the final merge.
_MERGE_FAN_IN = 64


def vocabulary_size(documents: DataFrame, precision: int = 14) -> DataFrame:
    """Count occurrences and estimate distinct unigrams and bigrams, per bank and overall.

    Uses HyperLogLog with ``2**precision`` registers; the default has a standard error of 0.8%. The
    overall estimate comes from the union of the per-bank sketches, so the text is scanned once.
    """

    def summarize_ngrams(n: int) -> Column:
        term = F.when(ngram_length(F.col("term")) == n, F.col("term"))
        return F.struct(
            F.lit(n).alias("ngram"),
            F.count(term).alias("occurrences"),
            F.hll_sketch_agg(term, precision).alias("sketch"),
        )

    # Group by bank only: Spark falls back to sort-based aggregation if a task has many groups.
    sketches = (
        documents.select("bank", F.explode(all_terms()).alias("term"))
        .groupBy("bank")
        .agg(F.array(summarize_ngrams(1), summarize_ngrams(2)).alias("summaries"))
        .select("bank", F.inline("summaries"))
        .filter(F.col("occurrences") > 0)
    )
    estimates = sketches.groupingSets(
        [["bank", "ngram"], ["ngram"]], "bank", "ngram"
    ).agg(
        F.when(F.grouping("bank") == 1, "all").otherwise("bank").alias("scope"),
        F.sum("occurrences").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
    )
    return estimates.select("scope", "bank", "ngram", "occurrences", "distinct_terms")


def score_quantiles(
    reviews: DataFrame,
    banks: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate ``sentiment_score`` percentiles per bank, with rank error up to ``1 / accuracy``."""
    scores = F.percentile_approx(
        "sentiment_score", [p / 100 for p in percentiles], accuracy
    )
    quantiles = (
        reviews.filter(F.col("sentiment_score").isNotNull())
        .groupBy("bank_id")
        .agg(F.count("*").alias("scored_count"), scores.alias("scores"))
    )
    percentile_scores = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "scores")
    ).alias("percentile", "score")
    exploded = with_bank_name(quantiles, banks).select(
        "bank_name", "scored_count", percentile_scores
    )
    return exploded.select("bank_name", "percentile", "scored_count", "score")


def frequent_phrases(
    documents: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return bigrams that make up at least ``min_share`` of all bigrams, with estimated counts.

    Counts are accurate to within ``max_error * total_count``. There are no false negatives, and
    every returned bigram has a true share of at least ``min_share - 2 * max_error``.
    """
    # The frequent-items sketch has an error bound of 3.5 / max_tracked times the total count.
    max_tracked = F.lit(math.ceil(3.5 / max_error))
    share_threshold = min_share - max_error
    phrases = documents.select(F.explode(pair_terms()).alias("phrase"))
    partial_sketches = (
        phrases.withColumn("lane", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("phrase"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("count"),
        )
    )
    # Group by a constant so that empty input yields no rows: Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("count").alias("total_count"),
    )
    k = F.lit(math.ceil(1 / (share_threshold - max_error)))
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    candidates = merged.select(
        F.inline(top_k).alias("phrase", "estimated_count"), "total_count"
    )
    return candidates.filter(
        F.col("estimated_count") >= F.col("total_count") * share_threshold
    )
