"""JDBC access to a relational database and its bank and review tables."""

import json
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlytics import schemas
from reviewlytics.errors import ConfigurationError, MissingInputError
from reviewlytics.schemas import BANK_WIDTHS, LONG, REVIEW_WIDTHS, STRING
from reviewlytics.session import is_local
from reviewlytics.sources import files

# Spark config key for the path of the settings file read by ``Database.from_file``.
DATABASE_CONFIG_KEY = "spark.reviewlytics.database"

_DERBY_DROPPED_SQLSTATE = "08006"

# Group by length too, so the database does not merge labels that differ only in trailing spaces.
_TOTALS_SUBQUERY = """(
    SELECT bank_id, sentiment_label, topic_label,
           SUM(CAST(1 AS BIGINT)) AS review_count, SUM(CAST(rating AS BIGINT)) AS rating_sum
    FROM reviews
    GROUP BY bank_id, sentiment_label, LENGTH(sentiment_label), topic_label, LENGTH(topic_label)
) tallies"""
_TOTALS_SCHEMA = schemas.struct(
    bank_id=LONG,
    sentiment_label=STRING,
    topic_label=STRING,
    review_count=LONG,
    rating_sum=LONG,
)


@dataclass(frozen=True)
class Dialect:
    """SQL differences between the supported databases.

    Attributes:
        long_text: SQL type for unbounded text.
        units_per_character: Maximum number of VARCHAR length units per code point.
        unique_name: DDL fragment that makes ``bank_name`` unique under exact comparison.
    """

    long_text: str
    units_per_character: int
    unique_name: str

    def varchar(self, column: str) -> str:
        """Return the VARCHAR type for a length-limited text column."""
        return f"VARCHAR({(BANK_WIDTHS | REVIEW_WIDTHS)[column] * self.units_per_character})"


# Derby measures text in UTF-16 code units and ignores trailing spaces in comparisons.
DIALECTS = {
    "postgresql": Dialect("TEXT", 1, "UNIQUE (bank_name)"),
    "derby": Dialect(
        "CLOB",
        2,
        "name_length GENERATED ALWAYS AS (LENGTH(bank_name)), UNIQUE (bank_name, name_length)",
    ),
}


class Transaction:
    """Runs DDL and bookkeeping statements on one connection. Bulk data goes through Spark."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters: int | str) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepare(sql, parameters) as statement:
            return statement.executeLargeUpdate()

    def numbers(self, sql: str, *parameters: int | str) -> list[int]:
        """Return the first column of a small query result as integers, reading NULL as 0."""
        with self._prepare(sql, parameters) as statement:
            result_set, values = statement.executeQuery(), []
            while result_set.next():
                values.append(result_set.getLong(1))
            return values

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the current schema."""
        metadata = self._connection.getMetaData()
        identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        result_set = metadata.getTables(
            None, self._connection.getSchema(), identifier, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    @contextmanager
    def _prepare(self, sql: str, parameters: tuple):
        statement = self._connection.prepareStatement(sql)
        try:
            for position, value in enumerate(parameters, start=1):
                statement.setObject(position, value)
            yield statement
        finally:
            statement.close()


@dataclass(frozen=True)
class Database:
    """JDBC database client. Connection settings may contain credentials and are never printed.

    The JDBC driver jar must be on the classpath of both the Spark driver and the executors.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Database":
        """Load the JDBC ``url`` and connection properties such as ``user`` from a JSON file."""
        files.require(spark, path, "the database settings")
        settings = json.loads(files.read_text(spark, path))
        if "url" not in settings:
            raise ConfigurationError(f"The database settings at {path} name no url")
        url = settings.pop("url")
        return cls(spark, url, {name: str(value) for name, value in settings.items()})

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        for name, dialect in DIALECTS.items():
            if self.url.startswith(f"jdbc:{name}:"):
                return dialect
        raise ConfigurationError(
            f"The JDBC URL must be for one of: {', '.join(DIALECTS)}"
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            connection = java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            # Suppress the original message, which may include a URL containing a password.
            sql_state = error.java_exception.getSQLState()
            raise MissingInputError(
                f"Cannot reach the database (SQL state {sql_state})"
            ) from None
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def table_definitions(self) -> dict[str, str]:
        """Return the DDL for ``banks``, ``reviews`` and the ``loaded_batches`` control table."""
        text_type = self.dialect.long_text
        varchar = self.dialect.varchar
        tables = {
            "banks": f"""
                bank_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,
                bank_name {varchar("bank_name")} NOT NULL,
                app_name {varchar("app_name")},
                {self.dialect.unique_name}""",
            "reviews": f"""
                review_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,
                bank_id BIGINT REFERENCES banks (bank_id) ON DELETE CASCADE,
                review_text {text_type} NOT NULL,
                rating INTEGER NOT NULL,
                review_date DATE,
                sentiment_label {varchar("sentiment_label")},
                sentiment_score NUMERIC(5, 4),
                topic_cluster BIGINT,
                topic_label {varchar("topic_label")},
                source {varchar("source")}""",
            "loaded_batches": """
                load_id VARCHAR(200) NOT NULL,
                batch_id BIGINT NOT NULL,
                PRIMARY KEY (load_id, batch_id)""",
        }
        return {
            name: f"CREATE TABLE {name} ({columns})" for name, columns in tables.items()
        }

    def create_tables(self) -> None:
        """Create any tables that do not already exist."""
        definitions = self.table_definitions()
        with self.transaction() as transaction:
            for name, ddl in definitions.items():
                if not transaction.has_table(name):
                    transaction.execute(ddl)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in parallel. Task retries may insert duplicates."""
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def read_banks(self) -> DataFrame:
        """Read the ``banks`` table."""
        return self._read("banks", schemas.BANKS)

    def read_tallies(self) -> DataFrame:
        """Aggregate review counts and rating sums by bank, sentiment and topic in the database."""
        with self.transaction() as transaction:
            if missing := [
                name for name in ("banks", "reviews") if not transaction.has_table(name)
            ]:
                raise MissingInputError(
                    f"The database has no table {' or '.join(missing)}"
                )
        return self._read(_TOTALS_SUBQUERY, _TOTALS_SCHEMA)

    def read_reviews(self) -> DataFrame:
        """Read the ``reviews`` table in parallel, range-partitioned by ``review_id``."""
        with self.transaction() as transaction:
            (min_id,) = transaction.numbers("SELECT MIN(review_id) FROM reviews")
            (max_id,) = transaction.numbers("SELECT MAX(review_id) FROM reviews")
        return self._read(
            "reviews",
            schemas.STORED_REVIEWS,
            column="review_id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self.max_connections,
        )

    def _read(self, table: str, schema: StructType, **partition_options) -> DataFrame:
        reader = self.spark.read.option("fetchsize", 10_000)
        df = reader.jdbc(
            self.url, table, properties=dict(self.properties), **partition_options
        )
        renamed_df = df.toDF(*map(str.lower, df.columns))
        return renamed_df.select(*(F.col(f.name).cast(f.dataType) for f in schema))


def configured_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Use the database set by ``DATABASE_CONFIG_KEY``, falling back to ``embedded_database``."""
    path = spark.conf.get(DATABASE_CONFIG_KEY, None)
    return (
        nullcontext(Database.from_file(spark, path))
        if path
        else embedded_database(spark)
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an empty in-memory Derby database and drop it on exit.

    It runs in the driver JVM, so tasks can only access it in local mode.
    """
    if not is_local(spark):
        raise ConfigurationError(
            f"Executors cannot reach an embedded database; set {DATABASE_CONFIG_KEY}"
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:reviewlytics-{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
