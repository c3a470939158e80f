import duckdb
import numpy as np
import pytest

from reviewlytics.llm import queries, queries_sql
from reviewlytics.llm.documents import read_table
from reviewlytics.llm.quality_model import FEATURES, QualityModel, measure
from reviewlytics.llm.quality_rules import QualityRule, apply_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    get_physical_plan,
    random_text,
    write_corpus,
    write_texts,
)
from tests.support import rows, table

STATISTICS_SCHEMA = "doc_id long, statistics array<double>"
LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_numpy_discriminant_analysis(spark):
    rng = np.random.default_rng(1)
    labels = (np.arange(300) % 4 > 0).astype(int)
    features = rng.normal(size=(300, len(FEATURES))) @ rng.normal(
        size=(len(FEATURES),) * 2
    )
    features[labels == 0] = features[labels == 0] * 1.3 + 0.2
    features_df = table(spark, STATISTICS_SCHEMA, enumerate(features.tolist()))

    model = QualityModel.fit(
        features_df, table(spark, LABELS_SCHEMA, enumerate(labels.tolist())), 0.2, 0.1
    )

    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([0.25, 0.75]):
        shrunk_cov = 0.8 * covariances[label] + 0.2 * (
            0.25 * covariances[0] + 0.75 * covariances[1]
        )
        covariance = 0.9 * shrunk_cov + np.diag(0.1 * np.diag(shrunk_cov) + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    expected = densities[1] / sum(densities)
    _, scores, predicted = zip(*rows(model.score(features_df).drop("statistics")))
    np.testing.assert_allclose(scores, expected, atol=1e-9)
    assert list(predicted) == (expected >= 0.7).astype(int).tolist()


def test_predicts_held_out_labels_without_leakage(spark, larger_tables, tmp_path):
    labels_df = read_table(spark, larger_tables, "labels")
    scores_df = queries.quality_scores(spark, larger_tables)
    predictions = scores_df.join(labels_df, "doc_id").collect()
    flipped_labels = [(row.doc_id, row.quality ^ row.held_out) for row in predictions]
    texts = rows(read_table(spark, larger_tables, "documents"), "doc_id", "text")
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]

    rescored_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=records, labels=flipped_labels)
    )

    for label in (0, 1):
        held_out = [
            row.predicted
            for row in predictions
            if row.held_out and row.quality == label
        ]
        assert held_out.count(label) >= 0.9 * len(held_out) > 0
    np.testing.assert_allclose(
        column(rescored_df, "score"), column(scores_df, "score"), atol=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 0), (3, 7)], 1.0),
        ([(4, 0)], 0.0),
    ],
    ids=["none", "only good ones usable", "only bad"],
)
def test_score_is_constant_with_insufficient_labels(spark, labels, score):
    features_df = measure(documents(spark, EDGE_CASE_TEXTS))

    model = QualityModel.fit(features_df, table(spark, LABELS_SCHEMA, labels))

    assert column(model.score(features_df), "score") == [score] * len(EDGE_CASE_TEXTS)


def test_scores_edge_cases_with_one_example_per_class(spark):
    features_df = measure(
        documents(spark, [random_text(100), *EDGE_CASE_TEXTS, random_text(60_000)])
    )

    model = QualityModel.fit(features_df, table(spark, LABELS_SCHEMA, [(0, 1), (1, 0)]))

    scores = column(model.score(features_df), "score")
    assert scores[:3] == [1.0, 0.0, 0.0] and all(0 <= score <= 1 for score in scores)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c a b c d",
        "a a a a",
        "a b",
        "é🙂 #<|\n\n \né🙂 #<|\né🙂 #<|\r\n \n",
        None,
    ]

    result_df = apply_rules(documents(spark, texts))

    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert rows(result_df, *columns) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 2, 2, 0, 0, 0),
        (3, 6, 15, 9, 1, 6),
        (4, 0, 0, 0, 0, 0),
    ]
    assert column(result_df, "failed_rules")[4] == ["length"]


def test_rule_bounds_are_inclusive(spark):
    rules = [
        QualityRule("few", "n_words", None, 4, None),
        QualityRule("odd", "n_symbols", "n_words", None, 0.25),
    ]

    result_df = apply_rules(
        documents(spark, ["a b c #", "a b #", "a b # #", ""]), rules
    )

    assert column(result_df, "failed_rules") == [[], ["few", "odd"], ["odd"], ["few"]]
    assert column(result_df, "kept") == [True, False, False, False]


def test_quality_verdicts_match_reference_sql(spark, tmp_path, sample_texts):
    lines = [
        f"{prefix}the {random_text(9, n)}{suffix}"
        for prefix, suffix in (("• ", ""), ("", "... "))
        for n in range(9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        "\n".join(lines[:9]),
        "\n".join(lines[9:]),
        random_text(30_000) * 2,
    ]
    data_dir = write_texts(tmp_path, texts)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")

    result_df = queries.quality_verdicts(spark, data_dir)

    expected = connection.sql(queries_sql.QUALITY_VERDICTS)
    assert result_df.columns == expected.columns
    assert rows(result_df) == sorted(expected.fetchall())


def test_rules_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    plan = get_physical_plan(
        apply_rules(read_table(spark, sample_tables, "documents")).filter("kept")
    )

    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(") <= 1
