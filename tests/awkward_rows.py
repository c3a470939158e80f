"""Small input tables that cover many edge cases.

All banks, apps and reviews are synthetic, and the malformed values are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN, INFINITY = float("nan"), float("inf")

APPS = [
    ("A", "example.a", "Alder Bank"),
    ("A2", "example.a", "Alder Bank"),
    ("B", "example.b", "Birch | Söhne, Ltd"),
    ("b", "example.c", "alder bank"),
    ("D", "example.d", None),
    ("E", "example.silent", "Alder Bank "),
    ("NA", "example.na", "Narra Bank"),
]
BANKS = [
    (3, "Alder Bank", "OLD"),
    (7, "Birch | Söhne, Ltd", None),
    (8, "Retired Bank", "R"),
    (9, "𝔘nreviewed Bank", "x" * 256),
]
LEXICON = [
    ("good", 1.9, None, False),
    ("bad", -2.5, None, False),
    ("slow", -0.2, None, False),
    ("faint", 0.293, None, False),
    ("ጥሩ", 2.0, None, False),
    ("nan", -1.0, None, False),
    ("null", 1.0, None, False),
    ("no", -1.2, None, True),
    ("not", None, None, True),
    ("very", None, 0.293, False),
    ("barely", 0.0, -0.293, False),
    ("super", 2.9, 0.293, False),
    ("login", NAN, INFINITY, False),
    ("but", 0.4, None, False),
    ("", 3.0, None, False),
    ('it\'s \\ "odd"', 1.0, None, False),
]
STOP_WORDS = [
    ("the", "english"),
    ("but", "english"),
    ("very", "english"),
    ("app", "domain"),
]
LEMMAS = [
    ("transfers", "transfer"),
    ("apps", "app"),
    ("xes", "x"),
    ("fees", "fee"),
    ("fee", "charge"),
    ("the", "thee"),
]
CENTROIDS = [
    (0, "login", 0.4),
    (0, "slow login", 0.3),
    (2, "transfer", 0.5),
    (2, "good", NAN),
    (5, "transfer", 0.5),
    (7, "never written", 0.9),
    (9, "bad", 0.6),
    (9, "good", -0.2),
]

_WORDS = (
    """good bad slow faint ጥሩ no not very barely super login but the app apps transfer
    transfers xes fees fee ok تطبيق café 42""".split()
)
_TEXTS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "nan",
        "NAN!",
        "null.",
        "none",
        "👍👍",
        "@only #tags",
        "123",
        "xes",
    ),
    *("good", "Good", "good ", "barely faint", "not not good", "good but bad but good"),
    "Awww!! It's @x OK http://example.invalid/a?b=1",
    'she said "no",\r\nthen\nleft \\',
    "very\u00a0very\x1cgood\u2028İ e\u0301 ²½",
    "ab ጥሩ",
    "very slow login, transfers not good. " * 700,
]
_RATINGS = [
    *"1234551245",
    "4.0",
    " 2 ",
    "+5",
    "-3",
    "0",
    "10",
    "4.5",
    "five",
    "٣",
    "NULL",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-01",
    "2024/03/01 10:00:00",
    "soon",
]
_BANK_CODES = [*"AAAAABBB", "A2", "b", "D", "E", " A", "ZZ", "NA", None]
_LABELS = [
    *["NEGATIVE"] * 4,
    "POSITIVE",
    "NEUTRAL",
    "negative",
    "NEGATIVE ",
    "MIXED",
    None,
]
_TOPICS = [None, "", "None", *(f"Topic {n}: word{n} | other" for n in range(1, 8))]

# 02:30 on this date falls in the daylight saving gap of the session time zone.
_START_TIME = datetime(2024, 3, 10, 2, 30)

_RNG = random.Random(7)
_choice = _RNG.choice


def _random_text() -> str | None:
    if _RNG.random() < 0.4:
        return _choice(_TEXTS)
    return " ".join(_RNG.choices(_WORDS, k=_RNG.randint(1, 7)))


def _random_timestamp() -> datetime:
    days = _choice([-14, -1, 0, 0, 0, 1, 14, 28, 29, 100, 300])
    return _START_TIME + timedelta(days=days, minutes=_choice([-1, 0, 0, 210]))


def _random_timestamp_string() -> str | None:
    return (
        _choice(_INVALID_TIMESTAMPS)
        if _RNG.random() < 0.15
        else str(_random_timestamp())
    )


def _random_store_record() -> tuple:
    return (
        f"review-{_RNG.randrange(60)}",
        _choice(
            ["example.a", "example.a", "example.b", "example.d", "example.unlisted"]
        ),
        _choice(["en", "en", "en", "EN"]),
        _choice(["et", "et", "et", "us"]),
        _random_text(),
        _choice([1, 1, 1, 2, 3, 5, 0, None]),
        _choice([_random_timestamp(), _random_timestamp(), _random_timestamp(), None]),
        _START_TIME + timedelta(days=_RNG.randrange(3)),
    )


def _random_analyzed_review(batch_id: int, **overrides) -> dict:
    return {
        "batch_id": batch_id,
        "bank": _choice(_BANK_CODES),
        "date": _random_timestamp_string(),
        "rating": _choice([1, 5, 5, 10, None]),
        "review": _choice(["good", "good", "ጥሩ 𝔘", "long " * 9000, "", "nan", None]),
        "sentiment_label": _choice([*_LABELS, "𝔘" * 50, "N/A"]),
        "compound_score": _choice([0.12345, -0.00005, 0.5, 9.99994, NAN, None]),
        "topic_cluster": _choice([0, 9, None]),
        "topic_label": _choice([*_TOPICS, "t" * 255]),
        **overrides,
    }


def _random_stored_review() -> tuple:
    return (
        _choice([3, 3, 3, 7, 8, 10, 11, None]),
        _choice(["good", _random_text() or ""]),
        _choice([1, 2, 5, 5, 0, 10]),
        _choice(
            [
                _random_timestamp().date(),
                _random_timestamp().date(),
                date(2023, 12, 31),
                None,
            ]
        ),
        _choice([*_LABELS, "l" * 51]),
        _choice([Decimal("0.4404"), Decimal("-0.5"), Decimal(0), None]),
        _choice([0, None]),
        _choice(_TOPICS),
        _choice(["Google Play Store", None]),
    )


def _with_duplicates(records: list) -> list:
    return records + _RNG.choices(records[:10], k=30)


_VALID_REVIEW = {"bank": "A", "rating": 3, "review": "fine"}

TABLES = {
    "apps": APPS,
    "banks": BANKS,
    "sentiment_lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "lemmas": LEMMAS,
    "starting_centroids": CENTROIDS,
    "app_releases": [
        (5, "example.a", "1.0", _START_TIME),
        (2, "example.a", None, _START_TIME),
        (3, "example.a", "1.0", _START_TIME + timedelta(days=1)),
        (4, "example.a", "draft", None),
        (1, "example.b", "2.0", _START_TIME + timedelta(days=14)),
        (6, "example.silent", "1.0", _START_TIME),
        (7, "example.unlisted", "1.0", _START_TIME),
    ],
    "raw_reviews": [
        (
            seq,
            _random_text(),
            _choice(_RATINGS),
            _random_timestamp_string(),
            _choice(_BANK_CODES),
            _choice(["Store", "None", None]),
        )
        for seq in _RNG.sample(range(-50, 5000), 600)
    ],
    "store_reviews": _with_duplicates([_random_store_record() for _ in range(300)]),
    "analyzed_reviews": [
        *_with_duplicates([_random_analyzed_review(n % 7) for n in range(280)]),
        _random_analyzed_review(0, review=None, compound_score=12.0),
        _random_analyzed_review(3, **_VALID_REVIEW, sentiment_label="l" * 51),
        _random_analyzed_review(4, **_VALID_REVIEW, topic_label="t" * 256),
        _random_analyzed_review(5, **_VALID_REVIEW, compound_score=9.99995),
        _random_analyzed_review(6, **_VALID_REVIEW, compound_score=-INFINITY),
    ],
    "stored_reviews": [
        (1000 - 3 * n, *row)
        for n, row in enumerate(
            _with_duplicates([_random_stored_review() for _ in range(400)])
        )
    ],
}
