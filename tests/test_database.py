"""Tests for relational database loading, using an in-memory database in the test JVM."""

import json

import pytest

from reviewlytics import schemas
from reviewlytics.errors import ConfigurationError, EmptyTableError, MissingInputError
from reviewlytics.plans.report import Report
from reviewlytics.sources.database import Database, embedded_database
from tests.support import rows, table

TEXTS = {1: ["one", "one", "ጥሩ " * 20_000], 2: ["two", "refused"]}


@pytest.fixture
def database(spark):
    with embedded_database(spark) as empty_database:
        yield empty_database


def read_stored_texts(database: Database) -> list[str]:
    return [text for (text,) in rows(database.read_reviews(), "review_text")]


def execute(database: Database, sql: str) -> None:
    with database.transaction() as transaction:
        transaction.execute(sql)


def test_loads_settings_from_file_and_hides_them_in_repr(spark, tmp_path):
    # The URL and password are dummy test values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://example.invalid/reviews",
        "password": "made-up",
    }
    (tmp_path / "database.json").write_text(json.dumps(settings))

    database = Database.from_file(spark, str(tmp_path / "database.json"))

    assert (
        database.properties == {"password": "made-up"}
        and database.dialect.long_text == "TEXT"
    )
    assert "made-up" not in repr(database) and "example" not in repr(database)
    with pytest.raises(ConfigurationError, match="postgresql"):
        Database(spark, "jdbc:unknown:").create_tables()


def test_report_raises_on_unreachable_or_empty_database(spark, database, tmp_path):
    # The password is a dummy test value.
    with pytest.raises(MissingInputError, match="Cannot reach") as exc_info:
        Report.from_database(Database(spark, "jdbc:unknown:reviews;password=made-up"))
    assert "made-up" not in str(exc_info.value)
    with pytest.raises(MissingInputError, match="no table banks or reviews"):
        Report.from_database(database)
    database.create_tables()
    with pytest.raises(EmptyTableError):
        Report.from_database(database).publish(str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_generates_postgresql_ddl(spark):
    definitions = Database(spark, "jdbc:postgresql:reviews").table_definitions()

    banks_ddl, reviews_ddl, _ = (
        " ".join(definition.split()) for definition in definitions.values()
    )

    assert banks_ddl == (
        "CREATE TABLE banks ( bank_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, "
        "bank_name VARCHAR(255) NOT NULL, app_name VARCHAR(255), UNIQUE (bank_name))"
    )
    assert reviews_ddl == (
        "CREATE TABLE reviews ( review_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, "
        "bank_id BIGINT REFERENCES banks (bank_id) ON DELETE CASCADE, review_text TEXT NOT NULL, "
        "rating INTEGER NOT NULL, review_date DATE, sentiment_label VARCHAR(50), "
        "sentiment_score NUMERIC(5, 4), topic_cluster BIGINT, topic_label VARCHAR(255), "
        "source VARCHAR(100))"
    )
