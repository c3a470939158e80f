"""End-to-end pipeline tests on synthetic documents. The password is a dummy test value."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlytics.llm.documents import TABLES, read_table
from reviewlytics.llm.queries import WORD_TOKENIZER
from reviewlytics.sources.scratch import materialize
from tests.llm.corpus import random_text, write_corpus
from tests.llm.test_any_table import EXTRA_COLUMN_NAMES
from tests.llm.test_tokenizers import reference_round_trip
from tests.support import rows

ITEM = random_text(20, 1)
LONG = random_text(30_000, 2)
TEXTS = [
    (1, LONG),
    (2, LONG + " and a postscript"),
    (3, random_text(80, 3)),
    (3, random_text(80, 3)),
    (4, None),
    (5, ""),
    (6, "12 + 34"),
    (7, f"{random_text(80, 4)} {ITEM}"),
    (8, f"{random_text(80, 5)} password=made-up-for-this-test"),
    (None, random_text(80, 6)),
]
MASKED_TEXT = f"{random_text(80, 5)} [SECRET]"


@pytest.fixture
def folder(tmp_path) -> str:
    docs = [
        (n, text, "en" if n else None, None, text and len(text) or None)
        for n, text in TEXTS
    ]
    return write_corpus(tmp_path, documents=docs, benchmark=[(0, ITEM)])


def test_each_stage_processes_previous_stage_output(spark, folder):
    extra_columns = sorted({name.lower() for name in EXTRA_COLUMN_NAMES})
    docs = read_table(spark, folder, "documents").select(
        "*", *(F.lit(0).alias(n) for n in extra_columns)
    )
    doc_ids_by_stage = []

    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == [*TABLES["documents"].names, *extra_columns]
        stage_input_df, docs = docs, materialize(stage(spark, docs, folder))
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])

    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 3, 7, 8],
        [None, 1, 3, 7, 8],
        *[[None, 1, 3, 8]] * 3,
    ]
    assert rows(stage_input_df.filter("doc_id = 8"), "text", "n_chars") == [
        (MASKED_TEXT, len(MASKED_TEXT))
    ]


def test_run_returns_token_ids_of_cleaned_texts(spark, folder):
    actual = rows(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")

    texts = [
        (None, random_text(80, 6)),
        (1, LONG),
        (3, random_text(80, 3)),
        (8, MASKED_TEXT),
    ]
    assert actual == [
        (n, reference_round_trip(WORD_TOKENIZER, text)["token_ids"])
        for n, text in texts
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
