import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.operators.lookup import MAX_INLINE_WORDS
from reviewlytics.operators.terms import Tokenizer, all_terms, term_counts
from reviewlytics.operators.vocabulary import MAX_BROADCAST_BYTES, Vocabulary
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.queries.terms_sql import TERM_WEIGHTS
from tests.awkward_rows import LEMMAS, STOP_WORDS
from tests.dense import dense_corpus
from tests.support import assert_matches_sql, rows, table


@pytest.mark.parametrize(
    "max_inline_words", [MAX_INLINE_WORDS, 0], ids=["inline", "join"]
)
def test_tokenizer_produces_expected_tokens_and_terms(spark, max_inline_words):
    stop_words_df = table(spark, schemas.STOP_WORDS, STOP_WORDS)
    tokenizer = Tokenizer(
        stop_words_df, table(spark, schemas.LEMMAS, LEMMAS), max_inline_words
    )
    texts = ["the apps ok xes fees", "the app", ""]

    documents_df = tokenizer.documents(
        table(spark, "seq bigint, review string", enumerate(texts))
    )

    assert rows(documents_df, "seq", "review_processed", "token_count") == [
        (0, "app x fee", 3)
    ]
    assert rows(term_counts(documents_df), "term", "ngram") == [
        ("app", 1),
        ("app fee", 2),
        ("fee", 1),
    ]


def test_document_frequency_bounds_are_inclusive(spark):
    doc_freqs = {"four": 4, "five": 5, "seventeen": 17, "eighteen": 18}
    texts = [
        " ".join(word for word, count in doc_freqs.items() if n < count)
        for n in range(20)
    ]
    documents_df = table(spark, "seq bigint, review_processed string", enumerate(texts))

    unigrams_df = Vocabulary.build(documents_df).terms.filter(
        ~F.col("term").contains(" ")
    )

    assert rows(unigrams_df, "term", "doc_freq") == [("five", 5), ("seventeen", 17)]


@pytest.fixture(scope="module")
def corpus(spark, awkward_tables):
    return ReviewTables(spark, awkward_tables).corpus()


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 1500, 0], ids=["all", "some", "none"]
)
def test_weights_are_independent_of_broadcast_limit(awkward_tables, corpus, max_bytes):
    vocabulary = Vocabulary(corpus.vocabulary.table, max_bytes)
    documents_df = corpus.documents
    expected = dense_corpus(awkward_tables)

    def to_dense_matrix(vectors_df) -> np.ndarray:
        matrix = np.zeros_like(expected.weights)
        for row, (_, features, weights) in zip(matrix, rows(vectors_df), strict=True):
            assert features == sorted(features)
            row[features] = weights
        return matrix

    assert vocabulary.is_small == (max_bytes == MAX_BROADCAST_BYTES)
    assert_matches_sql(vocabulary.weights(documents_df), TERM_WEIGHTS, awkward_tables)
    np.testing.assert_allclose(
        to_dense_matrix(vocabulary.vectors(documents_df)), expected.weights
    )
    counts_df = vocabulary.count_vectors(documents_df, all_terms())
    np.testing.assert_array_equal(to_dense_matrix(counts_df), expected.counts)


def test_vectorization_task_avoids_vocabulary_sized_allocations(spark, monkeypatch):
    vocab_size = 100_000
    terms_df = spark.range(vocab_size).selectExpr(
        "concat('term', id) AS term",
        "int(id) AS term_index",
        "5L AS doc_freq",
        "1D AS idf",
    )
    batch = pa.array([["term7", "unknown", "term3", "term7"], []])
    monkeypatch.setattr(F, "arrow_udf", lambda _schema: lambda func: func)
    vocabulary = Vocabulary(terms_df)
    # Warm up: a worker's first task also loads the broadcast, which later tasks reuse.
    warmup_task, task = (
        vocabulary._vector_in_tasks(iter([batch]), tf_idf=False) for _ in range(2)
    )
    list(warmup_task)

    tracemalloc.start()
    try:
        (vectors,) = task
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert vectors.to_pylist() == [
        {"features": [3, 7], "weights": [1.0, 2.0]},
        {"features": [], "weights": []},
    ]
    assert peak_bytes < 8 * vocab_size
