"""Parse CSV fields into typed values. These functions never raise, even in ANSI mode."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlytics import schemas

# Null markers written by spreadsheets and dataframe tools, matched against the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGER_PATTERN = r"\A *([+-]?[0-9]{1,9})(?:\.0+)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_INVALID_NAME_CHARS = "[^a-zA-Z0-9_]"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null. Matching is case- and whitespace-sensitive."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer such as '4', ' +4' or '4.0'; return null for fractions or invalid input."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(schemas.INT)


def parse_time(text: Column) -> Column:
    """Parse a timestamp in exactly ``TIME_FORMAT``, with no time zone; return null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(schemas.TIME))


def normalize_name(name: str) -> str:
    """Lowercase a column name, keeping only ASCII letters, digits and underscores."""
    return re.sub(_INVALID_NAME_CHARS, "", name).lower()


def normalize_header_field(field: Column) -> Column:
    """Apply the ``normalize_name`` rules to header names stored as column values."""
    return F.lower(F.regexp_replace(field, _INVALID_NAME_CHARS, ""))
