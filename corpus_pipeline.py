"""Convert raw documents to training token ids in five stages, each materialized to Parquet.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns.
Empty input produces empty output. Nulls outside ``text`` never determine whether a row is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.llm import bpe, decontamination, language, secret_scans, simhash
from reviewlytics.llm.documents import read_documents, read_table
from reviewlytics.llm.queries import WORD_TOKENIZER
from reviewlytics.llm.tokenizer_files import tokenizer_path
from reviewlytics.sources.scratch import drop_materialized, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and keep confidently classified documents.

    Filtering uses only the text. Null texts and texts without letters are dropped. If no document
    has a ``lang``, there are no known languages and all remaining documents are kept.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and one copy of any duplicate row."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, max_distance=4)
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return secret_scans.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids (empty for null) and a hash of the decoded text."""
    encoded_df = bpe.encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER))
    return encoded_df.select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the token ids, materialized in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        drop_materialized(previous_docs)
    return docs
