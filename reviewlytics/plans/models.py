"""Jobs that fit, compare and save models."""

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.numbers import round_significant
from reviewlytics.operators import polarity
from reviewlytics.operators.frames import join_lookup, union_all
from reviewlytics.operators.kmeans import KMeans
from reviewlytics.operators.mixtures import fit_mixtures
from reviewlytics.operators.sparse_blocks import TIE_TOLERANCE
from reviewlytics.operators.topics import Corpus, FittedTopics, Themes
from reviewlytics.operators.vocabulary import VOCABULARY, Pruning, Vocabulary
from reviewlytics.session import run_concurrently
from reviewlytics.sources import files
from reviewlytics.sources.inputs import read_input
from reviewlytics.sources.outputs import save
from reviewlytics.sources.scratch import materialize

log = logging.getLogger(__name__)

TOPIC_COUNTS = (5, 10, 15, 20)

_LABEL_SCHEMA = schemas.struct(topic_cluster=schemas.INT, topic_label=schemas.STRING)


def write_keyword_document(
    keywords: DataFrame, path: str, k: int, pruning: Pruning
) -> None:
    """Write the output of ``topics.name_topics`` as JSON for analysts to name the ``k`` themes."""
    topics = sorted(keywords.collect(), key=lambda topic: topic.topic_cluster)
    document = {
        "parameters": {
            "K_clusters": k,
            "TFIDF_max_df": pruning.max_df,
            "TFIDF_min_df": pruning.min_df,
            "TFIDF_ngram_range": "(1, 2)",
        },
        "topics": {
            t.topic_name: {"keywords": t.keywords, "inferred_theme": None}
            for t in topics
        },
    }
    text = json.dumps(document, indent=4, ensure_ascii=False)
    files.write_text(keywords.sparkSession, path, text + "\n")


def save_themes(themes: Themes, folder: str) -> None:
    """Save the ``vocabulary`` (with IDF) and ``centroids`` needed to assign topics to new reviews."""
    save(themes.vocabulary.table, files.join(folder, "vocabulary"))
    save(themes.term_weights(), files.join(folder, "centroids"))


def save_topics(topics: FittedTopics, folder: str) -> None:
    """Save the topic model with ``save_themes``, along with its ``labels``."""
    labels = topics.keywords.select(_LABEL_SCHEMA.names).coalesce(1)
    run_concurrently(
        labels.sparkSession,
        partial(save_themes, topics.themes, folder),
        partial(save, labels, files.join(folder, "labels")),
    )


def load_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``topic_cluster`` to ``topic_label`` mapping written by ``save_topics``."""
    return read_input(
        spark, files.join(folder, "labels"), _LABEL_SCHEMA, "the topic labels"
    )


def load_themes(spark: SparkSession, folder: str) -> Themes:
    """Load the vocabulary and centroids written by ``save_themes``."""
    terms = read_input(
        spark, files.join(folder, "vocabulary"), VOCABULARY, "the vocabulary"
    )
    weights = read_input(
        spark, files.join(folder, "centroids"), schemas.CENTROIDS, "the centroids"
    )
    return Themes.from_terms(Vocabulary(terms), weights)


def refine_themes(
    corpus: Corpus,
    initial_themes: Themes,
    output: str,
    kmeans: KMeans = KMeans(tolerance=0.0),
) -> DataFrame:
    """Warm-start k-means from existing themes, run until assignments converge, and save the model."""
    vectors = materialize(corpus.vectors())
    clustering = kmeans.refine(vectors, initial_themes.centroids)
    refined = replace(initial_themes, centroids=clustering.means)
    save_themes(refined, output)
    log.info(
        "Refined %d themes in %d iterations",
        len(initial_themes.numbers),
        clustering.iterations,
    )

    distance = F.when(F.col("distance") >= TIE_TOLERANCE, F.col("distance")).otherwise(
        0.0
    )
    iterations = F.lit(clustering.iterations)
    return refined.assign(vectors).select(
        "seq",
        "topic_cluster",
        distance.alias("distance"),
        iterations.alias("iterations"),
    )


def compare_topic_counts(
    corpus: Corpus,
    output: str,
    k_values: Sequence[int] = TOPIC_COUNTS,
    kmeans: KMeans = KMeans(),
) -> DataFrame:
    """Fit k-means concurrently for each k, and save the inertia and cluster sizes per k.

    Returns each review's cluster assignment for every k, with that clustering's inertia.
    """
    vectors = materialize(corpus.vectors())
    unit_vector_count = vectors.filter(F.size("features") > 0).count()
    sample = materialize(replace(kmeans, k=max(k_values)).draw_sample(vectors))

    def fit(k: int) -> list[DataFrame]:
        clustering = replace(kmeans, k=k).fit(vectors, corpus.vocabulary.size, sample)
        results = clustering.assigner.assign(vectors), clustering.means.summary()
        return [df.withColumn("k", F.lit(k)) for df in results]

    assignments, summaries = zip(
        *run_concurrently(vectors.sparkSession, *(partial(fit, k) for k in k_values))
    )
    size = F.col("member_count")
    inertia = F.greatest(
        unit_vector_count - F.sum(size * F.col("squared_length")), F.lit(0.0)
    )
    metrics = (
        union_all(summaries)
        .filter(size > 0)
        .groupBy("k")
        .agg(
            round_significant(inertia, 12).alias("inertia"),
            F.min(size).alias("smallest_cluster"),
            F.max(size).alias("largest_cluster"),
        )
    )
    assigned = join_lookup(union_all(assignments), save(metrics, output), ["k"])
    return assigned.select(
        "k", "seq", F.col("cluster").alias("topic_cluster"), "inertia"
    )


def fit_topic_mixtures(corpus: Corpus, output: str, k: int = 10) -> DataFrame:
    """Fit a topic mixture model, save ``mixtures`` and ``keywords``, and return the term table."""
    model = fit_mixtures(corpus, k)
    save(model.mixtures, files.join(output, "mixtures"))
    save(model.keywords(), files.join(output, "keywords"))
    return model.terms


def train_polarity_model(reviews: DataFrame, output: str) -> DataFrame:
    """Train on rated reviews outside the holdout set; save ``model`` and holdout ``predictions``.

    Load the saved model with ``PipelineModel.load`` to use it with ``polarity.predict``.
    """
    labelled = polarity.labelled_reviews(reviews).select(
        "seq", "review", "actual_label"
    )
    labelled = materialize(labelled)
    model = polarity.train(labelled.filter(~polarity.is_holdout()))
    model.save(files.join(output, "model"))
    predictions = polarity.predict(model, labelled.filter(polarity.is_holdout()))
    saved = save(predictions.drop("review"), files.join(output, "predictions"))
    log.info("Accuracy on the held-out reviews: %s", polarity.accuracy(saved))
    return saved
