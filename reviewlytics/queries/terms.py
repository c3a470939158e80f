"""Queries for review tokens, n-grams and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.operators import sketches, stop_words, terms
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.sources.outputs import save
from reviewlytics.sources.scratch import materialize, new_output_folder


def derive_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Derive stop words from bank codes and names, save them, and count the reviews using each.

    Reviews that name their bank would otherwise cluster by bank instead of by complaint. A high
    ``review_count`` for a 'name' entry suggests a common word that topic modelling should retain.
    """
    tables = ReviewTables(spark, folder)
    domain_words = materialize(stop_words.domain_words(tables["apps"]))
    save(stop_words.as_stop_words(domain_words), new_output_folder(spark, "stop-words"))
    return stop_words.with_review_counts(domain_words, tables.clean())


def topic_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize and lemmatize each clean review for topic modelling.

    Stop words and tokens shorter than three characters carry no topic information and are dropped,
    as are reviews with no remaining tokens.
    """
    return (
        ReviewTables(spark, folder)
        .documents()
        .select("seq", "review_processed", "token_count")
    )


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigrams and bigrams in each review.

    This is the training input for the topic models: one row per review and term, before vocabulary
    pruning. Bigrams are formed from adjacent tokens after filtering.
    """
    return terms.term_counts(ReviewTables(spark, folder).documents())


def term_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Filter terms by document frequency and return each term's index and IDF.

    A term must appear in at least 5 reviews and at most 85% of them to distinguish topics. Indexes
    start at 0 and follow code-point order. The vocabulary size is not capped.
    """
    return ReviewTables(spark, folder).corpus().vocabulary.terms


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each review's vocabulary terms.

    Normalization makes long and short reviews comparable. Returns one row per review and term.
    """
    corpus = ReviewTables(spark, folder).corpus()
    return corpus.vocabulary.weights(corpus.documents)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct unigram and bigram counts per bank and overall, for model sizing.

    Occurrences are exact; the distinct counts come from sketches with a standard error of 0.8%.
    """
    return sketches.vocabulary_size(ReviewTables(spark, folder).documents())


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter phrases (at least 0.1% of occurrences) without counting the long tail.

    There are no false negatives, and the error in each count is at most 0.01% of ``total_count``.
    """
    return sketches.frequent_phrases(ReviewTables(spark, folder).documents())
