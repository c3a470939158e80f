"""Tests for topic model properties, since a fitted model has no single correct output."""

import json
from dataclasses import replace

import numpy as np
import pytest
from reviewlytics.plans import models
from reviewlytics.queries.reviews import ReviewTables
from tests import dense
from tests.support import assert_same_rows, rows


@pytest.fixture(params=["larger_tables", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_saved_themes_converge_in_one_iteration(spark, awkward_tables, tmp_path):
    tables = ReviewTables(spark, awkward_tables)
    corpus = tables.corpus()
    first_run_df = models.refine_themes(
        corpus, tables.themes(corpus), str(tmp_path / "first")
    )

    saved_themes = models.load_themes(spark, str(tmp_path / "first"))
    second_run_df = models.refine_themes(corpus, saved_themes, str(tmp_path / "second"))

    assert_same_rows(rows(second_run_df), [(*row[:3], 1) for row in rows(first_run_df)])


def test_more_topics_reduce_inertia_and_comparison_is_saved(spark, folder, tmp_path):
    corpus = dense.dense_corpus(folder)
    output_path = str(tmp_path / "comparison")

    actual = rows(
        models.compare_topic_counts(ReviewTables(spark, folder).corpus(), output_path)
    )

    expected = {}
    for k in models.TOPIC_COUNTS:
        _, seqs, clusters, inertias = zip(*(row for row in actual if row[0] == k))
        inertia, stable_fraction = dense.evaluate_clustering(corpus.weights, clusters)
        cluster_sizes = np.bincount(clusters)
        assert (
            list(seqs) == corpus.seqs
            and len(cluster_sizes) == k
            and stable_fraction >= 0.98
        )
        assert list(set(inertias)) == [pytest.approx(inertia)]
        expected[k] = (k, float(inertia), cluster_sizes.min(), cluster_sizes.max())
    single_cluster_inertia = dense.evaluate_clustering(
        corpus.weights, [0] * len(corpus.seqs)
    )[0]
    assert expected[20][1] < expected[5][1] < single_cluster_inertia
    assert_same_rows(rows(spark.read.parquet(output_path)), expected.values())


def perplexity_ratio(counts: np.ndarray, topic_term_matrix: np.ndarray) -> float:
    """Return perplexity under each review's best-fit topic mixture divided by unigram perplexity."""
    counts = counts[counts.any(axis=1)]
    mixtures = np.ones((len(counts), len(topic_term_matrix)))
    for _ in range(30):
        mixtures *= (counts / (mixtures @ topic_term_matrix)) @ topic_term_matrix.T
        mixtures /= mixtures.sum(axis=1, keepdims=True)
    log_ratio = np.log(mixtures @ topic_term_matrix) - np.log(
        counts.sum(axis=0) / counts.sum()
    )
    return np.exp(-(counts * log_ratio).sum() / counts.sum())


def to_distributions(terms_df, corpus: dense.DenseCorpus) -> np.ndarray:
    actual = rows(terms_df)
    assert [row[:2] for row in actual] == [
        (n, term) for n in range(10) for term in corpus.terms
    ]
    by_probability = sorted(actual, key=lambda row: (row[0], -row[2], row[1]))
    assert [row[3] for row in by_probability] == [*range(1, len(corpus.terms) + 1)] * 10
    distributions = np.array([row[2] for row in actual]).reshape(10, -1)
    assert (distributions > 0).all()
    np.testing.assert_allclose(distributions.sum(axis=1), 1.0)
    return distributions


@pytest.mark.parametrize("tables", ["sample_tables", "larger_tables"])
def test_topic_mixtures_outperform_unigram_baseline(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    corpus = dense.dense_corpus(folder)

    terms_df = models.fit_topic_mixtures(
        ReviewTables(spark, folder).corpus(), str(tmp_path)
    )

    assert perplexity_ratio(corpus.counts, to_distributions(terms_df, corpus)) <= 0.7
    keywords = rows(spark.read.parquet(str(tmp_path / "keywords")))
    assert len({frozenset(words) for _, words in keywords if len(words) == 10}) == 10
    mixtures = rows(spark.read.parquet(str(tmp_path / "mixtures")))
    assert [row[0] for row in mixtures] == corpus.seqs
    for (_, mixture, dominant_topic), counts in zip(mixtures, corpus.counts):
        assert dominant_topic == (np.argmax(mixture) if counts.any() else None)


def test_keywords_json_preserves_non_latin_text_and_null_theme(spark, awkward_tables):
    run = ReviewTables(spark, awkward_tables).new_run().run(until="topics")

    with open(f"{run.location}/topic_keywords.json", encoding="utf-8") as file:
        text = file.read()

    document = json.loads(text)
    assert document["parameters"] == {
        "K_clusters": 10,
        "TFIDF_max_df": 0.85,
        "TFIDF_min_df": 5,
        "TFIDF_ngram_range": "(1, 2)",
    }
    labels = {
        f"{name}: {' | '.join(t['keywords'])}" for name, t in document["topics"].items()
    }
    assert labels == {label for (label,) in rows(run.saved("topics"), "topic_label")}
    assert all(topic["inferred_theme"] is None for topic in document["topics"].values())
    assert "تطبيق" in text
