"""Standalone sentiment and topic stages for uncleaned reviews from external tools.

The input only needs a ``review`` column, which is trimmed but otherwise unchanged. Duplicates
are kept, and other columns pass through unless their name collides with a result column.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.text import normalize_text, strip_spaces, tokenize
from reviewlytics.operators.frames import evaluate_once
from reviewlytics.operators.kmeans import KMeans
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.operators.topics import Corpus, fit_topics
from reviewlytics.operators.vocabulary import Pruning, Vocabulary
from reviewlytics.plans.models import save_topics, write_keyword_document
from reviewlytics.plans.stages import StageResult
from reviewlytics.sources.inputs import read_as_given
from reviewlytics.sources.outputs import save
from reviewlytics.sources.scratch import materialize

log = logging.getLogger(__name__)

_SCORE_COLUMNS = schemas.SCORED_REVIEWS.names[len(schemas.CLEAN_REVIEWS) :]
_THEME_COLUMNS = ["review_processed", "topic_cluster", "topic_label"]


def score_external_reviews(
    spark: SparkSession, reviews: str, scorer: SentimentScorer, output: str
) -> StageResult:
    """Score sentiment on the normalised text of non-empty reviews, and save the results."""
    trimmed = _read_external_reviews(spark, reviews).withColumn(
        "normalized", normalize_text(F.col("review"))
    )
    saved = save(
        _restore_input_columns(
            scorer.score(trimmed, text="normalized"), _SCORE_COLUMNS
        ),
        output,
    )
    metrics = {"trimmed": saved.count()}
    log.info("Scored the %(trimmed)d reviews that are left after trimming", metrics)
    return StageResult(saved, metrics)


def cluster_as_written(
    spark: SparkSession,
    reviews: str,
    tokenizer: Tokenizer,
    output: str,
    keywords: str,
    kmeans: KMeans = KMeans(),
    model: str | None = None,
) -> StageResult:
    """Cluster the reviews that have tokens, save them with their topic, and write the keyword JSON.

    Punctuation is treated as a token delimiter: "can't log-in" yields can, t, log and in.
    """
    trimmed = _read_external_reviews(spark, reviews)
    pretokenized = trimmed.withColumn(
        "spaced", F.array_join(tokenize(F.col("review")), " ")
    )
    processed = tokenizer.attach(pretokenized, text="spaced")
    tokenized = materialize(processed.select("seq", "given", "review_processed"))
    documents = tokenized.filter(F.col("review_processed") != "")
    corpus = Corpus(documents, Vocabulary.build(documents))
    topics = fit_topics(corpus, kmeans, keep=["given", "review_processed"])
    write_keyword_document(topics.keywords, keywords, kmeans.k, Pruning())
    if model:
        save_topics(topics, model)
    saved = save(_restore_input_columns(topics.members, _THEME_COLUMNS), output)
    metrics = {"trimmed": tokenized.count(), "tokenized": saved.count()}
    log.info(
        "%(trimmed)d reviews are left after trimming, %(tokenized)d after tokenising",
        metrics,
    )
    return StageResult(saved, metrics)


def _read_external_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read trimmed, non-empty reviews with a surrogate key and the input row as struct ``given``."""
    df = read_as_given(spark, path, "review", "the reviews").select(
        F.struct("*").alias("given")
    )
    with_ids = df.withColumn("seq", F.monotonically_increasing_id())
    trimmed = evaluate_once(
        with_ids, "review", strip_spaces(F.col("given.review").cast("string"))
    )
    input_struct = F.col("given").withField("review", F.col("review"))
    return trimmed.filter(F.col("review") != "").withColumn("given", input_struct)


def _restore_input_columns(df: DataFrame, result_columns: list[str]) -> DataFrame:
    input_columns = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("given")[name].alias(name) for name in input_columns), *result_columns
    )
