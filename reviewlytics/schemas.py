"""Explicit schemas for the inputs and every persisted stage. Types are never inferred."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reviewlytics.errors import SchemaError

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
SCORE = DecimalType(5, 4)
STRING = StringType()
TIME = TimestampNTZType()

POSITIVE, NEUTRAL, NEGATIVE = LABELS = ("POSITIVE", "NEUTRAL", "NEGATIVE")

# Maximum lengths, in code points, of the string columns in the bank and review tables.
BANK_WIDTHS = {"bank_name": 255, "app_name": 255}
REVIEW_WIDTHS = {"sentiment_label": 50, "topic_label": 255, "source": 100}


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by nullable ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base.fields if base else []), *new_fields])


def require_columns(
    actual: Iterable[str], required: Iterable[str], description: str
) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing from ``actual``."""
    if missing := sorted(set(required) - set(actual)):
        raise SchemaError(
            f"Required columns are missing from {description}: {', '.join(missing)}"
        )


STORE_REVIEWS = struct(
    store_id=STRING,
    app_id=STRING,
    lang=STRING,
    country=STRING,
    content=STRING,
    score=INT,
    posted_at=TIME,
    fetched_at=TIME,
)
REVIEW_EXPORTS = struct(file_id=LONG, file_name=STRING, body=STRING)
RAW_REVIEWS = struct(
    seq=LONG, review=STRING, rating=STRING, date=STRING, bank=STRING, source=STRING
)
TYPED_REVIEWS = struct(
    seq=LONG, review=STRING, rating=INT, date=TIME, bank=STRING, source=STRING
)
CLEAN_REVIEWS = struct(
    seq=LONG, bank=STRING, source=STRING, date=TIME, rating=INT, review=STRING
)
SCORED_REVIEWS = struct(
    CLEAN_REVIEWS,
    sentiment_label=STRING,
    compound_score=DOUBLE,
    positive_score=DOUBLE,
    negative_score=DOUBLE,
    neutral_score=DOUBLE,
    sentiment_numeric=INT,
)
THEMED_REVIEWS = struct(SCORED_REVIEWS, topic_cluster=INT, topic_label=STRING)
ANALYZED_REVIEWS = struct(
    batch_id=LONG,
    bank=STRING,
    source=STRING,
    date=STRING,
    rating=INT,
    review=STRING,
    sentiment_label=STRING,
    compound_score=DOUBLE,
    topic_cluster=LONG,
    topic_label=STRING,
)
REJECTED_REVIEWS = struct(ANALYZED_REVIEWS, reason=STRING)
STORED_REVIEWS = struct(
    review_id=LONG,
    bank_id=LONG,
    review_text=STRING,
    rating=INT,
    review_date=DATE,
    sentiment_label=STRING,
    sentiment_score=SCORE,
    topic_cluster=LONG,
    topic_label=STRING,
    source=STRING,
)
BANKS = struct(bank_id=LONG, bank_name=STRING, app_name=STRING)
APPS = struct(bank=STRING, app_id=STRING, bank_name=STRING)
APP_RELEASES = struct(
    release_id=LONG, app_id=STRING, version_name=STRING, released_at=TIME
)
SENTIMENT_LEXICON = struct(token=STRING, valence=DOUBLE, boost=DOUBLE, negates=BOOLEAN)
STOP_WORDS = struct(word=STRING, origin=STRING)
LEMMAS = struct(surface=STRING, lemma=STRING)
CENTROIDS = struct(topic_cluster=INT, term=STRING, weight=DOUBLE)

INPUT_TABLES = {
    "store_reviews": STORE_REVIEWS,
    "review_exports": REVIEW_EXPORTS,
    "raw_reviews": RAW_REVIEWS,
    "analyzed_reviews": ANALYZED_REVIEWS,
    "stored_reviews": STORED_REVIEWS,
    "banks": BANKS,
    "apps": APPS,
    "app_releases": APP_RELEASES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
    "lemmas": LEMMAS,
    "starting_centroids": CENTROIDS,
}
