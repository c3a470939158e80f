"""Default stop words for when no list is supplied: English stop words and bank-specific terms."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.functions.text import normalize_text, split_tokens
from reviewlytics.operators.frames import join_lookup, union_all
from reviewlytics.operators.terms import MIN_WORD_LENGTH

# Words that are common in banking app reviews regardless of topic.
GENERIC_WORDS = ("bank", "mobile", "app", "next")

_REASONS = ("generic", "code", "name")


def domain_words(apps: DataFrame) -> DataFrame:
    """Return ``(word, reason)`` for domain stop words, which identify an app rather than a topic.

    The reason is the first match of 'generic', 'code' (part of a bank code) or 'name' (part of
    exactly one distinct bank name). Words shared by several names, such as "savings", do not match
    'name' because they can still be topics.
    """

    def explode_distinct_words(normalized: Column) -> Column:
        return F.explode(F.array_distinct(split_tokens(normalized))).alias("word")

    bank_names = apps.select(
        normalize_text(F.col("bank_name")).alias("name")
    ).distinct()
    candidates = (
        _words_to_dataframe(apps.sparkSession, GENERIC_WORDS),
        apps.select(explode_distinct_words(normalize_text(F.col("bank")))),
        bank_names.select(explode_distinct_words(F.col("name")))
        .groupBy("word")
        .count()
        .filter("count = 1"),
    )
    ranked = [
        df.select("word", F.lit(rank).alias("rank"))
        for rank, df in enumerate(candidates)
    ]
    return (
        union_all(ranked)
        .filter(F.length("word") >= MIN_WORD_LENGTH)
        .groupBy("word")
        .agg(F.lit(list(_REASONS))[F.min("rank")].alias("reason"))
    )


def as_stop_words(words: DataFrame, origin: str = "domain") -> DataFrame:
    """Convert ``words`` to the ``(word, origin)`` stop-word schema."""
    return words.select("word", F.lit(origin).alias("origin"))


def default_stop_words(apps: DataFrame) -> DataFrame:
    """Build a stop-word table from Spark's English stop words and the apps' ``domain_words``."""
    english_words = _words_to_dataframe(
        apps.sparkSession, StopWordsRemover.loadDefaultStopWords("english")
    )
    domain_only_words = domain_words(apps).join(english_words, "word", "left_anti")
    return as_stop_words(english_words, "english").unionByName(
        as_stop_words(domain_only_words)
    )


def with_review_counts(words: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review_count``, the number of normalised reviews that contain each ``word``."""
    review_words = reviews.select(
        F.explode(F.array_distinct(split_tokens(F.col("review")))).alias("word")
    )
    matched_words = join_lookup(
        review_words, words.select("word"), ["word"], "left_semi"
    )
    counts = matched_words.groupBy("word").agg(F.count("*").alias("review_count"))
    return words.join(counts, "word", "left").fillna(0, "review_count")


def _words_to_dataframe(spark: SparkSession, words) -> DataFrame:
    return spark.sql(
        "SELECT explode(split(:words, ' ')) AS word", {"words": " ".join(words)}
    )
