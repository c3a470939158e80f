"""The stages of the raw reviews, and other starting points that many queries share."""

from pyspark.sql import DataFrame

from reviewlytics.operators import cleaning
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.operators.topics import Corpus, Themes
from reviewlytics.plans.full_run import FullRun, RunInputs
from reviewlytics.sources.scratch import new_output_folder
from reviewlytics.sources.tables import Tables
from reviewlytics.sources.warehouse import Warehouse


class ReviewTables(Tables):
    """Input tables with helpers for building common derived datasets and components."""

    def typed(self) -> DataFrame:
        """Return all raw reviews parsed into typed columns."""
        return cleaning.parse_reviews(self["raw_reviews"])

    def clean(self) -> DataFrame:
        """Return the clean reviews, including those with empty text."""
        return cleaning.clean(self["raw_reviews"])

    def scorer(self) -> SentimentScorer:
        """Build a sentiment scorer from the input lexicon."""
        return SentimentScorer(self["sentiment_lexicon"])

    def scored(self) -> DataFrame:
        """Return the non-empty clean reviews with sentiment scores."""
        return self.scorer().score(cleaning.filter_nonempty_reviews(self.clean()))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer from the input stop words and lemmas."""
        return Tokenizer(self["stop_words"], self["lemmas"])

    def documents(self) -> DataFrame:
        """Tokenize the clean reviews, dropping those with no tokens."""
        return self.tokenizer().documents(self.clean())

    def corpus(self, *passthrough_cols: str) -> Corpus:
        """Materialize the tokenized reviews with ``passthrough_cols`` and build the vocabulary."""
        return Corpus.build(self.clean(), self.tokenizer(), *passthrough_cols)

    def themes(self, corpus: Corpus) -> Themes:
        """Return the initial centroids mapped to the corpus vocabulary."""
        return Themes.from_terms(corpus.vocabulary, self["starting_centroids"])

    def warehouse(self, banks: bool = True, reviews: bool = True) -> Warehouse:
        """Create a warehouse seeded with the input bank table, review table, or both."""
        return Warehouse(
            self.spark, new_output_folder(self.spark, "warehouse")
        ).start_from(
            banks=self.path("banks") if banks else None,
            reviews=self.path("stored_reviews") if reviews else None,
        )

    def new_run(self, raw_path: str | None = None) -> FullRun:
        """Create an unstarted run in a new folder. ``raw_path`` overrides the raw reviews input."""
        inputs = RunInputs(
            raw_reviews=raw_path or self.path("raw_reviews"),
            sentiment_lexicon=self.path("sentiment_lexicon"),
            stop_words=self.path("stop_words"),
            lemmas=self.path("lemmas"),
            apps=self.path("apps"),
        )
        return FullRun(self.spark, inputs, new_output_folder(self.spark, "run"))
