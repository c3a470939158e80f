import math

import pyarrow as pa
import pytest

from reviewlytics.llm import queries
from reviewlytics.llm.documents import read_table
from reviewlytics.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_text,
    write_corpus,
)
from tests.support import rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"

FEATURE_SHARES = [
    ("xx", 0, "abc", 0.5),
    ("yy", 3, "abc", 0.5),
    ("xx", 2, "ab", 0.25),
    ("xx", 2, "b ", 0.04),
    ("yy", 1, "a", 0.2),
]
MODEL = LanguageModel(
    ["yy", "xx"],
    pa.table(
        list(map(list, zip(*FEATURE_SHARES))), ["lang", "size", "feature", "share"]
    ),
    0.01,
)


def identify(model: LanguageModel, text: str) -> tuple[str, float]:
    """Predict (language, score) for a text batched between two others that must not affect it."""
    return tuple(
        model.identify(pa.array([b"abc", text.encode(), b"a"]))[1].as_py().values()
    )


@pytest.mark.parametrize(
    ("text", "language", "odds"),
    [
        ("ABC!", "xx", 0.5 / 0.01),
        ("abcd", "yy", 0.5 / 0.01),
        ("ab", "xx", math.sqrt(0.25 * 0.04) / 0.01),
        ("za", "yy", 0.2 / 0.01),
        ("abc za", "xx", (50 / 20) ** (1 / math.sqrt(2))),
        ("ωω", "yy", 1.0),
    ],
    ids=["word", "trigram", "bigrams", "letter", "two words", "tie"],
)
def test_prediction_uses_longest_known_feature(text, language, odds):
    assert identify(MODEL, text) == (language, pytest.approx(odds / (odds + 1)))


def test_texts_without_letters_are_undetermined_and_filtered_out(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS[:5], "abc " * 60_000])

    assert column(identify_languages(docs, MODEL), "lang_pred") == [
        *["und"] * 3,
        "yy",
        "und",
        "xx",
    ]
    assert column(filter_by_language(docs, MODEL), "doc_id") == [3, 5]
    assert column(filter_by_language(docs, MODEL, min_score=0.99), "doc_id") == [5]
    assert column(filter_by_language(docs, MODEL, languages=["yy"]), "doc_id") == [3]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = table(spark, LABELLED_SCHEMA, [(0, "some words", None), (1, "123", None)])

    model = fit_language_model(docs)

    assert (
        rows(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert column(filter_by_language(docs, model), "doc_id") == [0]


def test_capped_training_sample_includes_rare_language(spark):
    common_records = [(i, random_text(5, i, "abcdef"), "common") for i in range(2000)]
    docs = table(
        spark,
        LABELLED_SCHEMA,
        [
            *common_records,
            (2000, random_text(5, 0, "uvwxyz"), "rare"),
            (None, None, "rare"),
        ],
    )

    model = fit_language_model(docs, max_documents=20)

    assert [identify(model, text)[0] for text in ("faded", "wuzzy")] == [
        "common",
        "rare",
    ]


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, larger_tables, tmp_path
):
    docs = rows(read_table(spark, larger_tables, "documents"))
    predictions = rows(queries.predicted_languages(spark, larger_tables))
    masked_docs = [
        (*doc[:2], "zz" if row[1] else doc[2], None, None)
        for doc, row in zip(docs, predictions)
    ]

    masked_predictions_df = queries.predicted_languages(
        spark, write_corpus(tmp_path, documents=masked_docs)
    )

    is_correct = [row[2] == doc[2] for doc, row in zip(docs, predictions) if row[1]]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 100
    assert rows(masked_predictions_df) == predictions
