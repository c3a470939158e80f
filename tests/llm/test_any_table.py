"""Contract tests for all operators: empty tables, nulls, duplicate rows and extra columns."""

import pytest
from pyspark.sql import functions as F

from reviewlytics.errors import SchemaError
from reviewlytics.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    quality_model,
    quality_rules,
    repeats,
    secret_scans,
    simhash,
    token_counts,
)
from reviewlytics.llm.documents import TABLES, Documents
from reviewlytics.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from reviewlytics.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import random_text
from tests.support import rows, spark_settings, table

RECORDS = [
    (1, random_text(60), "en", "web", 1),
    (1, random_text(60), "en", "web", 1),
    (1, random_text(60, 1), "de", None, None),
    (2, "", None, "web", 0),
    (None, random_text(60, 2), "en", "web", 1),
    (None, None, None, None, None),
]

# Names that collide with output or intermediate columns, and names that need quoting in Spark.
EXTRA_COLUMN_NAMES = """
    result count score SCORE statistics kept n_words n_tokens token_ids fingerprint root first end
    id_hash text_hash blob holder findings secrets spans firsts ends removed seed position item_id
    matched_words lang_pred given_0 given_1 _salt _hot_key a.b `c` twin twin
""".split()


def score_quality(docs):
    features_df = quality_model.measure(docs)
    labels_df = table(docs.sparkSession, TABLES["labels"], [(1, 1), (2, 0)])
    return quality_model.QualityModel.fit(features_df, labels_df).score(features_df)


def mark_contaminated(docs):
    benchmark_df = table(docs.sparkSession, TABLES["benchmark"], [(1, random_text(20))])
    return decontamination.mark_contaminated(
        docs, benchmark_df.withColumn("seed", F.lit(0))
    )


OPERATORS = {
    "licences": licenses.scan_licenses,
    "quality model": score_quality,
    "quality rules": quality_rules.apply_rules,
    "token counts": lambda docs: token_counts.count_tokens(
        docs, tokenizer_path(PIECE_MODEL)
    ),
    "bpe": lambda docs: bpe.encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER)),
    "language": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "decontamination": mark_contaminated,
    "simhash": simhash.near_duplicates,
    "secrets": secret_scans.scan_secrets,
    "repeats": repeats.remove_repeats,
}

parametrize_operators = pytest.mark.parametrize("name", OPERATORS)


@parametrize_operators
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](table(spark, TABLES["documents"], [])).collect() == []


@parametrize_operators
def test_returns_one_result_per_row_regardless_of_extra_columns(spark, name):
    base_df = table(spark, TABLES["documents"], RECORDS).coalesce(2)
    wide_df = base_df.select(
        *(F.lit("mine").alias(col_name) for col_name in EXTRA_COLUMN_NAMES), "*"
    )

    expected_df = OPERATORS[name](base_df)
    actual_df = OPERATORS[name](wide_df)

    assert len(expected_rows := rows(expected_df)) == len(RECORDS)
    assert rows(actual_df, *expected_df.columns) == expected_rows
    if name != "simhash":
        passthrough_cols = [
            col_name
            for col_name in EXTRA_COLUMN_NAMES
            if col_name.lower() not in expected_df.columns
        ]
        assert actual_df.columns == [*passthrough_cols, *expected_df.columns]


@parametrize_operators
def test_missing_text_column_raises_schema_error(spark, name):
    with pytest.raises(SchemaError, match="text"):
        OPERATORS[name](table(spark, TABLES["documents"], []).drop("text"))


def test_small_corpus_writes_fewer_files_than_shuffle_partitions(spark):
    docs = spark.range(1000).toDF("doc_id")
    spark_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }

    with spark_settings(spark, spark_conf):
        saved_df = Documents(docs).save(docs.groupBy(F.col("doc_id") % 500).count())

    assert len(saved_df.inputFiles()) == 4 and saved_df.count() == 500
