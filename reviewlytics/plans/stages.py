"""The three analysis stages. Each reads the previous stage's output and writes to a new folder."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlytics import schemas
from reviewlytics.functions.numbers import total
from reviewlytics.operators import cleaning
from reviewlytics.operators.kmeans import KMeans
from reviewlytics.operators.quality import MISSING_TARGET_PCT, REQUIRED_VALUES
from reviewlytics.operators.sentiment import SentimentRules, SentimentScorer
from reviewlytics.operators.sentiment_insights import label_distribution
from reviewlytics.operators.stop_words import default_stop_words
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.operators.topics import Corpus, fit_topics
from reviewlytics.operators.vocabulary import Pruning
from reviewlytics.plans.models import save_topics, write_keyword_document
from reviewlytics.session import run_concurrently
from reviewlytics.sources.inputs import read_input, read_raw_reviews
from reviewlytics.sources.outputs import save

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResult:
    """The reviews written by a stage and the metrics it reported."""

    reviews: DataFrame
    figures: dict


def run_cleaning(
    spark: SparkSession, raw_path: str, output: str, strict: bool = False
) -> StageResult:
    """Clean the raw reviews in CSV or Parquet. The figures are taken during the one pass."""
    deduplicated = cleaning.deduplicate(
        cleaning.parse_reviews(read_raw_reviews(spark, raw_path), strict)
    )
    is_complete = cleaning.is_complete()
    null_count = sum(F.col(name).isNull().cast("int") for name in REQUIRED_VALUES)
    observation = Observation()
    observed = deduplicated.observe(
        observation,
        total(F.col("copies")).alias("raw"),
        F.count("*").alias("deduplicated"),
        F.count_if(is_complete).alias("clean"),
        (F.avg(F.when(is_complete, null_count)) * 100 / len(REQUIRED_VALUES)).alias(
            "missing_pct"
        ),
    )
    saved = save(cleaning.finalize_reviews(observed), output)

    metrics = observation.get
    log.info(
        "Rows: %(raw)d raw, %(deduplicated)d deduplicated, %(clean)d complete", metrics
    )
    if metrics["missing_pct"] is None:
        log.warning("No review is left after cleaning")
    elif metrics["missing_pct"] >= MISSING_TARGET_PCT:
        log.warning(
            "Missing data is %(missing_pct).2f%%, which misses the target", metrics
        )
    else:
        log.info("Missing data is %(missing_pct).2f%%, within the target", metrics)
    return StageResult(saved, metrics)


def run_sentiment(
    spark: SparkSession,
    clean_path: str,
    lexicon_path: str,
    output: str,
    rules: SentimentRules = SentimentRules(),
    legacy: bool = False,
) -> StageResult:
    """Score non-empty clean reviews. For ``legacy``, see ``cleaning.filter_nonempty_reviews``."""
    reviews = read_input(spark, clean_path, schemas.CLEAN_REVIEWS, "the clean reviews")
    lexicon = read_input(
        spark, lexicon_path, schemas.SENTIMENT_LEXICON, "the sentiment lexicon"
    )
    scored = SentimentScorer(lexicon, rules).score(
        cleaning.filter_nonempty_reviews(reviews, legacy)
    )
    saved = save(scored.select(*schemas.SCORED_REVIEWS.names), output)

    label_shares = dict(
        sorted(
            label_distribution(saved).select("sentiment_label", "share_text").collect()
        )
    )
    log.info("Sentiment shares: %s", ", ".join(map(" ".join, label_shares.items())))
    return StageResult(saved, label_shares)


def read_tokenizer(
    spark: SparkSession,
    stop_words_path: str | None,
    lemmas_path: str | None,
    apps_path: str | None = None,
) -> Tokenizer:
    """Build a tokenizer from the word lists at the given paths, any of which may be None.

    Stop words default to the English list plus the app names from ``apps_path``. Without
    ``lemmas_path``, tokens are not lemmatized.
    """

    def read_or_empty(
        path: str | None, schema: StructType, description: str
    ) -> DataFrame:
        if path is None:
            return spark.read.schema(schema).parquet()
        return read_input(spark, path, schema, description)

    if stop_words_path is None:
        stop_words = default_stop_words(
            read_or_empty(apps_path, schemas.APPS, "the app configuration")
        )
    else:
        stop_words = read_or_empty(
            stop_words_path, schemas.STOP_WORDS, "the stop words"
        )
    return Tokenizer(
        stop_words, read_or_empty(lemmas_path, schemas.LEMMAS, "the lemmas")
    )


def run_topics(
    spark: SparkSession,
    scored: str,
    tokenizer: Tokenizer,
    output: str,
    keywords: str,
    kmeans: KMeans = KMeans(),
    pruning: Pruning = Pruning(),
    model: str | None = None,
) -> StageResult:
    """Cluster the scored reviews, save them with their topic, and write the keyword JSON.

    If ``model`` is set, the topic model is saved to that folder for labeling new reviews.
    """
    reviews = read_input(spark, scored, schemas.SCORED_REVIEWS, "the scored reviews")
    passthrough_cols = [name for name in reviews.columns if name != "seq"]
    corpus = Corpus.build(reviews, tokenizer, *passthrough_cols, pruning=pruning)
    topics = fit_topics(corpus, kmeans, passthrough_cols)
    observation = Observation()
    write_tasks = [
        partial(
            save,
            topics.members.observe(observation, F.count("*").alias("reviews")),
            output,
        )
    ]
    if model:
        write_tasks.append(partial(save_topics, topics, model))
    saved, *_ = run_concurrently(spark, *write_tasks)
    write_keyword_document(topics.keywords, keywords, kmeans.k, pruning)

    metrics = {
        **observation.get,
        "terms": corpus.vocabulary.size,
        "iterations": topics.iterations,
        "longest_label": max(
            (len(row.topic_label) for row in topics.keywords.collect()), default=0
        ),
    }
    log.info(
        "Clustered %(reviews)d reviews over %(terms)d terms in %(iterations)d steps",
        metrics,
    )
    return StageResult(saved, metrics)
