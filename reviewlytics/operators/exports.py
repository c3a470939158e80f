"""Audit and read CSV exports, each with its own header.

An export is one row with the whole file in ``body``. All work happens inside that row, so any
number of files is handled without a shuffle, and a corrupt file cannot affect another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions import csv_text
from reviewlytics.functions.parsing import (
    normalize_header_field,
    null_if_missing,
    parse_time,
    parse_whole_number,
)
from reviewlytics.operators.frames import evaluate_once

REQUIRED_COLUMNS = ("bank", "date", "rating", "review", "source")
STATUS_OK = "ok"


def audit_exports(exports_df: DataFrame) -> DataFrame:
    """Return each file's status: 'empty', 'corrupt', 'ambiguous', 'missing_columns' or 'ok'."""
    status = F.col("status")
    return _parse_exports(exports_df).select(
        "file_id",
        "file_name",
        status,
        F.when(
            status == "missing_columns", F.array_join(_missing_columns(), ",")
        ).alias("missing_names"),
        F.when(status == STATUS_OK, F.size("lines") - 1)
        .cast("bigint")
        .alias("record_count"),
    )


def read_records(exports_df: DataFrame) -> DataFrame:
    """Parse the valid files into typed records, numbered from 1 within each file."""
    valid_df = _parse_exports(exports_df).filter(F.col("status") == STATUS_OK)
    field_indices = [
        (F.array_position("header", name) - 1).alias(name) for name in REQUIRED_COLUMNS
    ]
    lines_df = valid_df.select("file_id", "lines", *field_indices).select(
        "file_id", *REQUIRED_COLUMNS, F.posexplode("lines").alias("record_no", "fields")
    )

    def get_field(name: str) -> Column:
        return csv_text.unquote(F.get("fields", F.col(name).cast("int")))

    return lines_df.filter(F.col("record_no") > 0).select(
        "file_id",
        "record_no",
        null_if_missing(get_field("review")).alias("review"),
        parse_whole_number(get_field("rating")).alias("rating"),
        parse_time(get_field("date")).alias("date"),
        null_if_missing(get_field("bank")).alias("bank"),
        null_if_missing(get_field("source")).alias("source"),
    )


def _parse_exports(exports_df: DataFrame) -> DataFrame:
    """Add ``lines`` (the fields of the header and of each record), ``header`` and ``status``."""
    body = F.coalesce("body", F.lit(""))
    parsed_df = evaluate_once(
        exports_df, "lines", F.transform(csv_text.split_records(body), csv_text.fields)
    )
    parsed_df = evaluate_once(
        parsed_df, "header", F.transform(F.get("lines", 0), normalize_header_field)
    )
    column_names = F.array_remove("header", "")
    status = (
        F.when(~csv_text.is_well_quoted(body), "corrupt")
        .when(F.size("lines") == 0, "empty")
        .when(
            F.exists("lines", lambda fields: F.size(fields) > F.size("header")),
            "corrupt",
        )
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names), "ambiguous"
        )
        .when(F.size(_missing_columns()) > 0, "missing_columns")
        .otherwise(STATUS_OK)
    )
    return evaluate_once(parsed_df, "status", status)


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
