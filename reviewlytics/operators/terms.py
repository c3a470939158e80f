"""Tokenise normalised text and extract unigrams and bigrams for topic modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import value_counts
from reviewlytics.functions.text import bigrams, split_tokens, unigrams_and_bigrams
from reviewlytics.operators.frames import evaluate_once
from reviewlytics.operators.lookup import MAX_INLINE_WORDS, WordLookup

# Minimum lengths in code points: for a word's surface form, and for its lemma when used in a term.
MIN_WORD_LENGTH = 3
MIN_TOKEN_LENGTH = 2


class Tokenizer:
    """Tokenises text, removes stop words and short words, and lemmatises nouns."""

    def __init__(
        self,
        stop_words: DataFrame,
        lemmas: DataFrame,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        rules = stop_words.select("word", F.lit(True).alias("stop")).unionByName(
            lemmas.select(F.col("surface").alias("word"), "lemma"),
            allowMissingColumns=True,
        )
        entry = F.struct(F.when(F.count("stop") == 0, F.max("lemma")).alias("token"))
        self._words = WordLookup(
            rules.groupBy("word").agg(entry.alias("entry")), max_inline_words
        )

    def attach(
        self, reviews: DataFrame, text: str = "review", key: str = "seq"
    ) -> DataFrame:
        """Add ``review_processed``: the space-separated tokens, or an empty string if none remain.

        The stop-word and length filters apply to the surface form only, not to the lemma.
        """

        def token_or_null(word: Column, entry: Column) -> Column:
            token = F.coalesce(entry, F.struct(word.alias("token")))["token"]
            return F.when(F.length(word) >= MIN_WORD_LENGTH, token)

        tokenized = self._words.map_words(
            reviews, "_tokens", token_or_null, text=text, key=key
        )
        processed = evaluate_once(
            tokenized, "review_processed", F.array_join("_tokens", " ")
        )
        return processed.drop("_tokens")

    def documents(
        self, reviews: DataFrame, text: str = "review", key: str = "seq"
    ) -> DataFrame:
        """Apply ``attach``, drop reviews with no tokens, and add ``token_count``."""
        processed = F.col("review_processed")
        with_tokens = self.attach(reviews, text, key).filter(processed != "")
        return with_tokens.withColumn("token_count", F.size(split_tokens(processed)))


def unigrams() -> Column:
    """Return a document's unigrams, in order."""
    tokens = split_tokens(F.col("review_processed"))
    return F.filter(tokens, lambda token: F.length(token) >= MIN_TOKEN_LENGTH)


def pair_terms() -> Column:
    """Return a document's bigrams. They are built after filtering, so can span removed words."""
    return bigrams(unigrams())


def all_terms() -> Column:
    """Return a document's unigrams and bigrams, including duplicates."""
    return unigrams_and_bigrams(unigrams())


def ngram_length(term: Column) -> Column:
    """Return the number of words in a term."""
    return F.when(term.contains(" "), 2).otherwise(1)


def count_terms(
    documents: DataFrame, keep: Sequence[str] = ("seq",), terms: Column | None = None
) -> DataFrame:
    """Return the ``term_count`` per document and distinct ``term``, without a shuffle.

    ``terms`` is an array column and defaults to ``all_terms``. A document with no terms produces
    one row with a null ``term`` and ``term_count``.
    """
    counts = value_counts(all_terms() if terms is None else terms)
    return documents.select(*keep, F.inline_outer(counts).alias("term", "term_count"))


def term_counts(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each review."""
    counts = count_terms(documents).dropna(subset="term")
    return counts.select(
        "seq", "term", ngram_length(F.col("term")).alias("ngram"), "term_count"
    )
