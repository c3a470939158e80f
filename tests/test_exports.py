"""Test CSV export auditing and parsing against Python's strict CSV reader."""

import csv
import io
import random

import pytest

from reviewlytics import schemas
from reviewlytics.functions.parsing import normalize_name
from reviewlytics.operators import exports
from reviewlytics.operators.cleaning import parse_reviews
from reviewlytics.plans.ingest import import_exports
from reviewlytics.queries import ingest
from reviewlytics.sources.csv_files import read_exports
from tests.support import rows, run_sql, table, write_tables

HEADER = "review,rating,date,bank,source"

# Python's CSV reader treats a bare carriage return as a line ending, so mask it before parsing.
CR_PLACEHOLDER = "\ue000"


def parse_csv(body: str | None) -> list[list[str]]:
    text = (body or "").removeprefix("\ufeff")
    masked_text = "\r\n".join(
        segment.replace("\r", CR_PLACEHOLDER) for segment in text.split("\r\n")
    )
    lines = csv.reader(io.StringIO(masked_text, newline=""), strict=True)
    return [
        [field.replace(CR_PLACEHOLDER, "\r") for field in line]
        for line in lines
        if line
    ]


def inspect_export_body(body: str | None) -> tuple[str, str | None, list[dict] | None]:
    """Return the export's status, any missing column names and, if it is valid, its records."""
    try:
        lines = parse_csv(body)
    except csv.Error:
        return "corrupt", None, None
    if not lines:
        return "empty", None, None
    header = [normalize_name(name) for name in lines[0]]
    if any(len(line) > len(header) for line in lines):
        return "corrupt", None, None
    if any(name and header.count(name) > 1 for name in header):
        return "ambiguous", None, None
    if missing_columns := sorted(set(HEADER.split(",")) - set(header)):
        return "missing_columns", ",".join(missing_columns), None
    return "ok", None, [dict(zip(header, line)) for line in lines[1:]]


@pytest.fixture(scope="module")
def garbled_tables(tmp_path_factory) -> str:
    """Write input tables containing deliberately malformed CSV exports."""
    rng = random.Random(3)
    headers = [
        HEADER,
        f"\ufeff{HEADER}",
        f",{HEADER},",
        f'"Bank ",{HEADER}',
        "date;bank",
        "",
        "\n",
    ]
    fragments = [
        *'a,,"\n\r \\\ufeff',
        '""',
        "\r\n",
        '"x,\r\ny"',
        "4.0",
        "N/A",
        "2024-01-01 10:00:00",
    ]
    bodies = [
        None,
        "",
        "\ufeff",
        '""',
        f'{HEADER}\n"' + 'long "" text\n' * 9000 + '"',
    ] + [
        rng.choice(headers) + "\n" + "".join(rng.choices(fragments, k=n % 12))
        for n in range(3000)
    ]
    files = [(n, "same name.csv", body) for n, body in enumerate(bodies)]
    return write_tables(tmp_path_factory.mktemp("garbled"), review_exports=files)


@pytest.mark.parametrize("tables", ["larger_tables", "garbled_tables", "empty_tables"])
def test_audit_and_records_match_strict_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_audit = []
    record_keys = []
    raw_records = []
    for file_id, name, body in sorted(
        run_sql("FROM review_exports", data_dir).fetchall()
    ):
        status, missing_columns, records = inspect_export_body(body)
        expected_audit.append(
            (
                file_id,
                name,
                status,
                missing_columns,
                None if records is None else len(records),
            )
        )
        for record_number, record in enumerate(records or [], start=1):
            record_keys.append((file_id, record_number))
            raw_records.append({**record, "seq": len(raw_records)})
    parsed_rows = rows(parse_reviews(table(spark, schemas.RAW_REVIEWS, raw_records)))

    assert rows(ingest.audit_review_exports(spark, data_dir)) == expected_audit
    assert rows(ingest.read_review_exports(spark, data_dir)) == [
        (*key, *values[1:6]) for key, values in zip(record_keys, parsed_rows)
    ]


def test_imports_valid_files_and_reports_invalid_files(spark, tmp_path):
    (tmp_path / "in" / "bank").mkdir(parents=True)
    (tmp_path / "in" / "bank" / "fine.csv").write_text(f"{HEADER}\nfast,5\n")
    (tmp_path / "in" / "cut.csv").write_text(f'{HEADER}\n"never closed')
    exports_df = read_exports(spark, str(tmp_path / "in"))

    imported_df = import_exports(exports_df, str(tmp_path / "out"))

    assert rows(exports.audit_exports(exports_df), "status") == [("corrupt",), ("ok",)]
    assert rows(imported_df, "review", "rating", "bank") == [("fast", 5, None)]
    ((name, status),) = rows(
        spark.read.parquet(f"{tmp_path}/out/unusable"), "file_name", "status"
    )
    assert name.endswith("cut.csv") and status == "corrupt"
