import math

import pytest

from reviewlytics import schemas
from reviewlytics.errors import MissingInputError
from reviewlytics.operators.lookup import MAX_INLINE_WORDS, WordLookup
from reviewlytics.operators.sentiment import SentimentRules, SentimentScorer
from reviewlytics.plans.stages import run_sentiment
from tests.awkward_rows import LEXICON
from tests.support import assert_same_rows, rows, table, write_parquet


@pytest.fixture(scope="module", params=[MAX_INLINE_WORDS, 0], ids=["inline", "join"])
def scorer(spark, request) -> SentimentScorer:
    lexicon_df = table(spark, schemas.SENTIMENT_LEXICON, LEXICON)
    return SentimentScorer(lexicon_df, max_inline_words=request.param)


def reviews(spark, *texts: str):
    return table(spark, "seq bigint, review string", enumerate(texts))


def test_context_rules_match_hand_computed_values(spark, scorer):
    reviews_df = reviews(
        spark,
        "very barely very bad",
        "not x y z good",
        "not not good",
        "no good",
        "good but bad butter",
        "login good",
        "",
    )
    assert_same_rows(
        rows(scorer.explain(reviews_df)),
        [
            (0, 4, "bad", -2.5, False, -2.5 - 0.293 * (1 - 0.95 + 0.9)),
            (1, 5, "good", 1.9, False, 1.9),
            (2, 3, "good", 1.9, True, 1.9 * -0.74),
            (3, 1, "no", -1.2, False, -1.2),
            (3, 2, "good", 1.9, True, 1.9 * -0.74),
            (4, 1, "good", 1.9, False, 1.9 * 0.5),
            (4, 2, "but", 0.4, False, 0.4),
            (4, 3, "bad", -2.5, False, -2.5 * 1.5),
            (5, 2, "good", 1.9, False, 1.9),
        ],
    )


def test_scores_and_proportions_match_hand_computed_values(spark, scorer):
    scored_df = scorer.score(reviews(spark, "good x bad", "barely faint", "")).drop(
        "review"
    )

    compound = round(-0.6 / math.sqrt(0.36 + 15), 4)
    assert_same_rows(
        rows(scored_df),
        [
            (0, "NEGATIVE", compound, 2.9 / 7.4, 3.5 / 7.4, 1 / 7.4, -1, 2),
            (1, "NEUTRAL", 0.0, 0.0, 0.0, 1.0, 0, 1),
            (2, "NEUTRAL", 0.0, 0.0, 0.0, 1.0, 0, 0),
        ],
    )


def test_long_review_is_scored_without_truncation(spark, scorer):
    scored_df = scorer.score(reviews(spark, "word " * 200_000 + "bad"))
    assert rows(scored_df, "sentiment_label") == [("NEGATIVE",)]


def test_neutral_band_is_configurable(spark):
    lexicon_df = table(spark, schemas.SENTIMENT_LEXICON, LEXICON)
    wide_band_scorer = SentimentScorer(lexicon_df, SentimentRules(neutral_band=0.5))
    assert rows(wide_band_scorer.score(reviews(spark, "good")), "sentiment_label") == [
        ("NEUTRAL",)
    ]


def test_lookup_with_oversized_entry_is_not_inlined(spark):
    schema = "word string, entry struct<note string>"
    assert WordLookup(table(spark, schema, [("a", {"note": "short"})])).is_inline
    assert not WordLookup(
        table(spark, schema, [("a", {"note": "long" * 100})])
    ).is_inline


def test_sentiment_stage_raises_on_missing_lexicon(spark, tmp_path):
    clean_path = write_parquet(tmp_path / "clean.parquet", schemas.CLEAN_REVIEWS, [])
    with pytest.raises(MissingInputError, match="the sentiment lexicon"):
        run_sentiment(
            spark, clean_path, str(tmp_path / "lexicon"), str(tmp_path / "scored")
        )
