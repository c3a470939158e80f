"""Parse an entire CSV document stored in a single column.

``from_csv`` parses only one record and tolerates malformed quoting, so documents are split with
regular expressions. All quantifiers are possessive, so matching takes linear time and constant
stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN_FIELD = r'(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})"
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def is_well_quoted(document: Column) -> Column:
    """Check that every quoted field is closed and followed by a comma or the end of a line."""
    return document.rlike(rf"\A{_BYTE_ORDER_MARK}{_RECORD}(?:\r?\n{_RECORD})*+\z")


def split_records(document: Column) -> Column:
    """Split a document into records, including the header, stopping at the first quoting error.

    Empty lines are skipped.
    """
    pattern = rf"\G{_BYTE_ORDER_MARK}({_RECORD}){_RECORD_END}"
    return F.array_remove(F.regexp_extract_all(document, F.lit(pattern), 1), "")


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
