"""Queries that run each operator on a folder of corpus tables and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from reviewlytics.llm.documents import in_fold, read_documents, read_table
from reviewlytics.llm.tokenizer_files import tokenizer_path
from reviewlytics.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence names (the baseline) and notices, to determine which documents may be used."""
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 25% for evaluation."""
    features_df = quality_model.measure(read_documents(spark, folder))
    features_df = materialize(
        features_df.select("doc_id", in_fold(4, 2).alias("held_out"), "statistics")
    )
    labels = read_table(spark, folder, "labels")
    model = quality_model.QualityModel.fit(features_df.filter("NOT held_out"), labels)
    return model.score(features_df).drop("statistics")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which quality rules each document fails; the base rules are those on length and repeats."""
    results_df = quality_rules.apply_rules(read_documents(spark, folder))
    return results_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(["length", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 4,096-token context limit."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, folder), tokenizer_path(PIECE_MODEL)
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each document's token ids and decoded text, to compare tokenisations."""
    tokenized_df = bpe.encode_and_decode(
        read_documents(spark, folder), tokenizer_path(WORD_TOKENIZER)
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text, holding out 20% for evaluation."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(5, 0))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark passages, with matched word counts and item ids."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.mark_contaminated(
        read_documents(spark, folder), benchmark
    ).select(
        "doc_id",
        "contaminated",
        F.size("matched_words").cast("long").alias("n_matched_words"),
        F.concat_ws(",", F.col("item_ids").cast("array<string>")).alias("items"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    clusters_df = simhash.near_duplicates(read_documents(spark, folder))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Locate secrets in each document, with counts and a digest for the three generic kinds."""
    generic_kinds = ("assign", "access", "hex")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scans.scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's duplicate spans of 200+ bytes and hash the remaining bytes."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return repeats.remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
