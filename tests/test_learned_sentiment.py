"""Tests for models trained on star ratings, using held-out accuracy and the exact optimum."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from reviewlytics.operators import polarity, word_weights
from reviewlytics.operators.frames import join_skewed
from reviewlytics.operators.word_weights import learn_word_weights
from reviewlytics.plans.models import train_polarity_model
from reviewlytics.queries import sentiment
from reviewlytics.queries.sentiment_sql import RATED_TEXTS
from tests.support import max_rows_per_task, rows, run_sql, table

REVIEWS_SCHEMA = "seq bigint, rating int, review string"


def read_rated_reviews(input_dir: str) -> list[tuple]:
    return sorted(run_sql(RATED_TEXTS, input_dir).fetchall())


@pytest.mark.parametrize("tables", ["sample_tables", "larger_tables"])
def test_polarity_beats_majority_baseline_on_held_out_reviews(spark, request, tables):
    input_dir = request.getfixturevalue(tables)

    predictions = rows(sentiment.predict_review_polarity(spark, input_dir))

    assert [row[:2] for row in predictions] == [
        (seq, "POSITIVE" if rating > 3 else "NEGATIVE")
        for seq, rating, _ in read_rated_reviews(input_dir)
        if seq % 5 == 0 and rating != 3
    ]
    assert all(
        0 <= p <= 1 and (p >= 0.5) == (label == "POSITIVE")
        for *_, p, label in predictions
    )
    accuracy = np.mean([actual == predicted for _, actual, _, predicted in predictions])
    assert (
        accuracy
        >= max(Counter(row[1] for row in predictions).values()) / len(predictions) + 0.1
    )
    assert accuracy >= 0.85 or len(predictions) < 1000


def test_saved_model_is_not_trained_on_held_out_reviews(spark, tmp_path):
    # Only the held-out reviews, which are the majority here, give "lit" a low rating.
    training_rows = [(1, 5, "lit"), (2, 1, "meh"), (3, 4, "lit app"), (4, 2, "meh app")]
    held_out_rows = [(5 * n, 1, "lit") for n in range(10)]
    train_polarity_model(
        table(spark, REVIEWS_SCHEMA, training_rows + held_out_rows), str(tmp_path)
    )

    model = PipelineModel.load(str(tmp_path / "model"))
    new_reviews_df = table(
        spark, "review string", [("lit",), ("meh",), ("unheard of",)]
    )
    (_, lit_prob, _), (_, meh_prob, _), (_, unknown_prob, _) = rows(
        polarity.predict(model, new_reviews_df)
    )

    assert meh_prob < unknown_prob == pytest.approx(0.5) and lit_prob > 0.5


def assert_ridge_solution(weight_rows: list[tuple], reviews: list[tuple]) -> None:
    doc_frequencies = Counter(
        word for *_, text in reviews for word in set(text.split(" "))
    )
    words, counts, weights, intercepts = zip(*weight_rows)
    assert dict(zip(words, counts)) == {
        word: n for word, n in doc_frequencies.items() if n >= 5
    }
    (intercept,) = set(intercepts)

    token_sets = [set(text.split(" ")) for *_, text in reviews]
    design_matrix = np.array(
        [[1.0, *(word in tokens for word in words)] for tokens in token_sets]
    )
    ratings = np.array([rating for _, rating, _ in reviews])
    penalty = np.diag([0.0] + [10.0] * len(words))

    def compute_loss(coefficients: np.ndarray) -> float:
        return (
            (design_matrix @ coefficients - ratings) ** 2
        ).sum() + coefficients @ penalty @ coefficients

    exact_solution = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ ratings
    )
    assert (
        compute_loss(np.array([intercept, *weights]))
        <= 1.001 * compute_loss(exact_solution) + 1e-12
    )


@pytest.mark.parametrize("tables", ["larger_tables", "awkward_tables"])
def test_word_weights_minimize_ridge_loss(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_ridge_solution(
        rows(sentiment.learn_word_valences(spark, input_dir)),
        read_rated_reviews(input_dir),
    )


def test_word_weights_minimize_ridge_loss_without_broadcast(spark):
    ratings_by_text = {"good app": 5, "bad app app": 1, "good": 4, "good bad": 3}
    reviews = [
        (n, rating, text)
        for n, (text, rating) in enumerate([*ratings_by_text.items()] * 6)
    ]
    reviews.append((99, 2, "rare"))

    weights_df = learn_word_weights(
        table(spark, REVIEWS_SCHEMA, reviews), max_broadcast_words=0
    )

    assert_ridge_solution(rows(weights_df), reviews)


@pytest.mark.parametrize("max_broadcast_words", [100, 0], ids=["broadcast", "join"])
def test_word_in_every_review_does_not_skew_join(
    spark, monkeypatch, max_broadcast_words
):
    reviews = [
        (n, 1 + n % 3 + (n % 7 == 0), f"app {'abc'[n % 3]}") for n in range(4000)
    ]
    max_task_sizes = []

    def spy_join_skewed(*args, **kwargs):
        max_task_sizes.append(
            max_rows_per_task(joined_df := join_skewed(*args, **kwargs))
        )
        return joined_df

    monkeypatch.setattr(
        "reviewlytics.operators.word_weights.join_skewed", spy_join_skewed
    )
    weights_df = learn_word_weights(
        table(spark, REVIEWS_SCHEMA, reviews), max_broadcast_words=max_broadcast_words
    )

    assert_ridge_solution(rows(weights_df), reviews)
    assert bool(max_task_sizes) != bool(max_broadcast_words) and all(
        size < 2000 for size in max_task_sizes
    )


def test_correlated_words_converge_in_few_iterations(spark, monkeypatch):
    # The synthetic reviews are overlapping sequences of numbered words.
    rng = np.random.default_rng(0)
    offsets = rng.integers(80, size=12_000).tolist()
    reviews = [
        (
            n,
            1 + offset * offset % 13 % 5,
            " ".join(["app", *(f"w{offset + i}" for i in range(6))]),
        )
        for n, offset in enumerate(offsets)
    ]
    original_shifts = word_weights._shifts
    iteration_results = []

    def spy_shifts(*args):
        iteration_results.append(original_shifts(*args))
        return iteration_results[-1]

    monkeypatch.setattr(word_weights, "_shifts", spy_shifts)
    weights_df = learn_word_weights(table(spark, REVIEWS_SCHEMA, reviews))

    assert_ridge_solution(rows(weights_df), reviews)
    assert len(iteration_results) <= 3


def test_constant_ratings_produce_zero_word_weights(spark):
    reviews_df = table(spark, REVIEWS_SCHEMA, [(n, 4, "fine") for n in range(6)])
    assert rows(learn_word_weights(reviews_df)) == [("fine", 6, 0.0, 4.0)]


@pytest.mark.parametrize(
    "query", [sentiment.predict_review_polarity, sentiment.learn_word_valences]
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
