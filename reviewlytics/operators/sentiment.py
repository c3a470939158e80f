"""Lexicon- and rule-based sentiment scoring, following VADER (Hutto and Gilbert, ICWSM 2014).

Only the word-level rules apply, since cleaned text has no capitals, punctuation or emoticons.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import array_sum, bind
from reviewlytics.functions.numbers import is_finite
from reviewlytics.functions.text import split_tokens
from reviewlytics.operators.frames import evaluate_once
from reviewlytics.operators.lookup import MAX_INLINE_WORDS, WordLookup
from reviewlytics.schemas import NEGATIVE, NEUTRAL, POSITIVE


@dataclass(frozen=True)
class SentimentRules:
    """Parameters for the sentiment scoring rules.

    Attributes:
        boost_reach: Decay factors for a booster word at distances 1, 2 and 3. The tuple's
            length also sets the size of the negation window.
        negation: Multiplier for a word preceded by a negation.
        contrast_word: Conjunction that shifts weight from the words before it to those after it.
        before_contrast: Multiplier for words before the first ``contrast_word``.
        after_contrast: Multiplier for words after the first ``contrast_word``.
        smoothing: Normalises a valence sum s to the compound score s / sqrt(s * s + smoothing).
        neutral_band: Compound scores with an absolute value below this threshold are neutral.
    """

    boost_reach: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    smoothing: float = 15.0
    neutral_band: float = 0.05


class SentimentScorer:
    """Scores normalised text with a ``(token, valence, boost, negates)`` lexicon."""

    def __init__(
        self,
        lexicon: DataFrame,
        rules: SentimentRules = SentimentRules(),
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        def finite_or_zero(name: str) -> Column:
            return (
                F.when(is_finite(F.col(name)), F.col(name)).otherwise(0.0).alias(name)
            )

        entry = F.struct(
            "token", finite_or_zero("valence"), finite_or_zero("boost"), "negates"
        )
        lookup_table = lexicon.select(
            F.col("token").alias("word"), entry.alias("entry")
        )
        self._lexicon = WordLookup(lookup_table, max_inline_words)
        self.rules = rules

    def score(
        self, reviews: DataFrame, text: str = "review", key: str = "seq"
    ) -> DataFrame:
        """Add the label, compound score, three polarity proportions and numeric label (1, 0, -1).

        ``scored_words`` counts the words with a non-zero lexicon valence. Empty text is neutral.
        """
        with_entries = self._with_entries(reviews, text, key)
        sums_expr = bind(self._review(text), self._add_up)
        scored = evaluate_once(with_entries, "_sums", sums_expr)
        sums = F.col("_sums")
        compound = sums["all"] / F.sqrt(
            sums["all"] * sums["all"] + self.rules.smoothing
        )
        scored = scored.withColumn("_compound", F.round(compound, 4))

        threshold = self.rules.neutral_band
        is_positive = F.col("_compound") >= threshold
        is_negative = F.col("_compound") <= -threshold
        label = (
            F.when(is_positive, POSITIVE).when(is_negative, NEGATIVE).otherwise(NEUTRAL)
        )
        total_weight = sums["positive"] + sums["negative"] + sums["neutral"]
        return scored.select(
            *reviews.columns,
            label.alias("sentiment_label"),
            F.col("_compound").alias("compound_score"),
            F.try_divide(sums["positive"], total_weight).alias("positive_score"),
            F.try_divide(sums["negative"], total_weight).alias("negative_score"),
            F.try_divide(sums["neutral"], total_weight).alias("neutral_score"),
            F.when(is_positive, 1)
            .when(is_negative, -1)
            .otherwise(0)
            .alias("sentiment_numeric"),
            sums["scored_words"].alias("scored_words"),
        )

    def explain(
        self, reviews: DataFrame, text: str = "review", key: str = "seq"
    ) -> DataFrame:
        """Return one row per scored word with its base and adjusted valence, dropping ``text``."""

        def explain_word(review: Column, index: Column) -> Column:
            return F.struct(
                (index + 1).alias("word_no"),
                review["entries"][index]["token"].alias("word"),
                review["entries"][index]["valence"].alias("base_valence"),
                self._is_negated(review, index).alias("negated"),
                self._valence(review, index).alias("valence"),
            )

        word_details = bind(
            self._review(text), lambda review: _map_scored_words(review, explain_word)
        )
        other_cols = [name for name in reviews.columns if name != text]
        # inline_outer stops Spark from recomputing the array in an inferred non-empty filter.
        exploded = self._with_entries(reviews, text, key).select(
            *other_cols, F.inline_outer(word_details)
        )
        return exploded.filter(F.col("word_no").isNotNull())

    def _with_entries(self, reviews: DataFrame, text: str, key: str) -> DataFrame:
        return self._lexicon.map_words(
            reviews, "_entries", lambda _, e: e, text=text, key=key
        )

    def _review(self, text: str) -> Column:
        """Build a struct of each word's lexicon entry and the contrast word index (-1 if none)."""
        contrast_word = self.rules.contrast_word
        position = F.array_position(split_tokens(F.col(text)), contrast_word)
        contrast_index = F.when(
            F.col(text).contains(contrast_word), position - 1
        ).otherwise(-1)
        return F.struct(
            F.col("_entries").alias("entries"), contrast_index.alias("contrast")
        )

    def _valence(self, review: Column, index: Column) -> Column:
        """Return the valence of the word at ``index`` after boosts, negation and contrast."""
        rules = self.rules
        entries = review["entries"]
        contrast_index = review["contrast"]
        valence = entries[index]["valence"]
        sign, zero = F.signum(valence), F.lit(0.0)
        for distance, decay in enumerate(rules.boost_reach, start=1):
            boost = F.coalesce(F.get(entries, index - distance)["boost"], zero)
            valence += sign * boost * decay
        negation_factor = F.when(
            self._is_negated(review, index), rules.negation
        ).otherwise(1.0)
        contrast_factor = (
            F.when((contrast_index < 0) | (index == contrast_index), 1.0)
            .when(index < contrast_index, rules.before_contrast)
            .otherwise(rules.after_contrast)
        )
        return valence * negation_factor * contrast_factor

    def _is_negated(self, review: Column, index: Column) -> Column:
        window_size = F.least(index, F.lit(len(self.rules.boost_reach)))
        preceding = F.slice(review["entries"], index - window_size + 1, window_size)
        return F.array_contains(preceding["negates"], True).eqNullSafe(True)

    def _add_up(self, review: Column) -> Column:
        """Compute a review's valence sum and its positive, negative and neutral weights.

        A word with non-zero valence adds ``abs(valence) + 1`` to the weight of its polarity.
        Any other word adds 1 to the neutral weight.
        """

        def sum_valences(valences: Column) -> Column:
            nonzero_count = F.size(F.filter(valences, lambda v: v != 0))
            return F.struct(
                array_sum(valences).alias("all"),
                array_sum(
                    valences, lambda v: F.when(v > 0, v + 1).otherwise(0.0)
                ).alias("positive"),
                array_sum(
                    valences, lambda v: F.when(v < 0, 1 - v).otherwise(0.0)
                ).alias("negative"),
                (F.size(review["entries"]) - nonzero_count).alias("neutral"),
                F.size(valences).alias("scored_words"),
            )

        return bind(_map_scored_words(review, self._valence), sum_valences)


def _map_scored_words(
    review: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(review, index)`` to each word with a non-zero lexicon valence."""
    mapped = F.transform(
        review["entries"],
        lambda entry, index: F.when(entry["valence"] != 0, func(review, index)),
    )
    return F.array_compact(mapped)
