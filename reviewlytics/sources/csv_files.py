"""CSV I/O that round-trips arbitrary text using doubled quotes and multiline fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlytics.functions.parsing import TIME_FORMAT
from reviewlytics.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}

# Multiline CSV files are not splittable, so cap their size to preserve read parallelism.
_RECORDS_PER_FILE = 1_000_000


def is_csv(path: str) -> bool:
    """Return whether a file or directory path has a ``.csv`` extension."""
    return path.rstrip("/").lower().endswith(".csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls are written as empty fields."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files using ``schema``. The read fails if a file's header does not match it."""
    files.require(spark, path, "the CSV input")
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.schema(schema).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names from one of the files at ``path``, with '' for unnamed ones."""
    reader = spark.read.options(**{**_CSV_OPTIONS, "header": False}, multiLine=True)
    return [name or "" for name in reader.csv(path).first() or []]


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each ``.csv`` file as one ``REVIEW_EXPORTS`` row for auditing."""
    files.require(spark, path, "the exports")
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    file_path = F.col("_metadata.file_path")
    return files_df.select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("file_name"),
        F.col("value").alias("body"),
    )
