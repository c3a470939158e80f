"""Test queries on small synthetic inputs against hand-computed expected values."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from reviewlytics.operators.sentiment_insights import threshold_sweep
from reviewlytics.queries import ingest, runs, terms
from tests.support import assert_same_rows, rows, table, write_tables

BANKS = [(1, "Alder", None), (2, "Birch", None)]
APPS = [("A", "app.a", "Alder")]
LEXICON = [("good", 2.0, None, False), ("bad", -2.0, None, False)]
NOON = datetime(2024, 3, 15, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects its rows."""

    def run_query(query, **tables) -> list[tuple]:
        input_tables = {
            "banks": BANKS,
            "apps": APPS,
            "sentiment_lexicon": LEXICON,
            **tables,
        }
        return rows(query(spark, write_tables(tmp_path, **input_tables)))

    return run_query


def make_stored_reviews(*specs: dict) -> list[dict]:
    """Build ``times`` reviews per spec, defaulting to one negative one-star review of bank 1."""
    defaults = {
        "bank_id": 1,
        "review_text": "text",
        "rating": 1,
        "sentiment_label": "NEGATIVE",
    }
    expanded_specs = [spec for spec in specs for _ in range(spec.get("times", 1))]
    return [
        {"review_id": review_id, **defaults, **spec}
        for review_id, spec in enumerate(expanded_specs)
    ]


def review_on_date(month: int, day: int = 1, **overrides) -> dict:
    return {"review_date": date(2024, month, day), **overrides}


def make_raw_reviews(*texts_and_timestamps: tuple[str, datetime]) -> list[tuple]:
    """Build raw reviews, appending an index so identical texts are not deduplicated.

    The index is too short to count as a topic term.
    """
    return [
        (n, f"{text} {n}", "3", str(timestamp), "A", "x")
        for n, (text, timestamp) in enumerate(texts_and_timestamps)
    ]


def make_store_record(
    store_id: str, score, posted_at, day: int = 1, text: str = "text"
) -> tuple:
    return store_id, "app.a", "en", "et", text, score, posted_at, datetime(2024, 6, day)


def test_edit_outcomes_compare_first_and_last_rating(run):
    rating_histories = {
        "up": [1, 5, 4],
        "down": [0, 5, 4],
        "back": [3, 1, 3],
        "unrated": [None],
    }
    records = [
        make_store_record(store_id, rating, None, day)
        for store_id, ratings in rating_histories.items()
        for day, rating in enumerate(ratings, 1)
    ]

    assert run(ingest.review_edit_outcomes, store_reviews=records) == [
        ("app.a", 3, 1, 1, 1.0)
    ]


def test_store_to_report_deduplicates_records(run):
    reviews = [
        ("good", 5, NOON),
        ("good", 5, None),
        ("Good!", 5, NOON),
        ("bad", 1, NOON),
        ("ok", 1, NOON),
    ]
    records = [
        make_store_record(str(n), score, posted_at, text=text)
        for n, (text, score, posted_at) in enumerate(reviews)
    ]

    actual = run(runs.store_to_report, store_reviews=records)

    assert_same_rows(actual, [("Alder", 1, 3, Decimal("3.67"), 2, 0, 1, 100 / 3)])


def test_neutral_band_excludes_bounds_and_ties_select_smallest_threshold(spark):
    scored_df = table(
        spark,
        "rating int, compound_score double",
        [(5, 0.2), (3, -0.05), (1, -0.5), (0, 0.9)],
    )

    actual = rows(
        threshold_sweep(
            scored_df, tuple(map(Decimal, ("0.05", "0.10", "0.20", "0.30")))
        )
    )

    assert_same_rows(
        [row[1:] for row in actual],
        [
            (1, 0, 2, 2, 2 / 3, False),
            (1, 1, 1, 3, 1.0, True),
            (1, 1, 1, 3, 1.0, False),
            (0, 2, 1, 2, 2 / 3, False),
        ],
    )
    assert [row[0] for row in actual if row[-1]] == [Decimal("0.10")]


def test_stop_words_exclude_words_shared_by_bank_names(run):
    apps = [
        ("OAK", "a", "Oak Savings Bank"),
        ("O2", "b", "OAK savings bank!"),
        ("E-LM", "c", "Élan Savings"),
    ]

    actual = run(
        terms.derive_stop_words,
        apps=apps,
        raw_reviews=make_raw_reviews(("Oak, oak app", NOON), ("oaks", NOON)),
    )

    assert actual == [
        ("app", "generic", 1),
        ("bank", "generic", 0),
        ("elm", "code", 0),
        ("mobile", "generic", 0),
        ("next", "generic", 0),
        ("oak", "code", 1),
        ("élan", "name", 0),
    ]


# Three orthogonal unit vectors: two are assigned to topic 0 (10 and 5 reviews), the third to topic 1.
THEME_TABLES = {
    "raw_reviews": make_raw_reviews(
        *[("slow", NOON)] * 10, *[("crash", NOON)] * 5, *[("fee", NOON)] * 5
    ),
    "starting_centroids": [(0, "slow", 0.5), (0, "crash", 0.5), (1, "fee", 1.0)],
}
