"""Tests for the cleaning stage and its input files. All reviews are synthetic."""

import random
from datetime import datetime

import pytest

from reviewlytics import schemas
from reviewlytics.errors import MissingInputError, SchemaError
from reviewlytics.operators import cleaning
from reviewlytics.plans.stages import run_cleaning
from reviewlytics.sources.csv_files import read_csv, write_csv
from reviewlytics.sources.inputs import read_raw_reviews
from tests.support import rows, table

NOON = "2024-01-01 12:00:00"
HEADER = "review,rating,date,bank,source\n"


def test_deduplicates_before_dropping_incomplete_rows_and_normalizing(spark):
    raw_records = [
        (2, "lost", "4.0", NOON, "A", None),
        (1, "lost", "4", "bad date", "A", None),
        (3, "Good", "5", NOON, None, "first"),
        (4, "Good", "5", NOON, "N/A", "second"),
        (5, "good!", "5", NOON, None, None),
        (6, "👍", "10", NOON, "A", None),
    ]

    cleaned_df = cleaning.clean(table(spark, schemas.RAW_REVIEWS, raw_records))

    expected = [(3, "good", "first"), (5, "good", None), (6, "", None)]
    assert rows(cleaned_df, "seq", "review", "source") == expected
    assert rows(cleaning.filter_nonempty_reviews(cleaned_df), "seq") == [(3,), (5,)]
    assert rows(cleaning.filter_nonempty_reviews(cleaned_df, legacy=True), "review")[
        -1
    ] == ("nan",)


def test_csv_rows_without_seq_are_ordered_by_file_name_and_position(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "raw reviews.csv"
    input_dir.mkdir()
    header = "\ufeff,Bank, Source ,DATE,Rating!,review\r\n"
    (input_dir / "part-10.csv").write_bytes(
        f"{header}0,A,late,{NOON},5,same\r\n".encode()
    )
    (input_dir / "part-9.csv").write_bytes(
        f'{header}0,,,{NOON},1,"two\r\n""lines"""\r\n1,A,early,{NOON},5,same\r\n2,A,,,5,x'.encode()
    )

    result = run_cleaning(spark, str(input_dir), str(tmp_path / "clean"))

    actual = [row[1:] for row in rows(result.reviews, "seq", "review", "source")]
    assert actual == [("two lines", None), ("same", "early")]
    assert result.figures == {
        "raw": 4,
        "deduplicated": 3,
        "clean": 2,
        "missing_pct": 20.0,
    }
    assert "misses the target" in caplog.text


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("review,rating,bank\n", "date, source"),
        (f"Date,{HEADER}", "More than one"),
        ("", "review"),
    ],
)
def test_invalid_header_raises_schema_error(spark, tmp_path, header, complaint):
    (tmp_path / "raw.csv").write_text(header)
    with pytest.raises(SchemaError, match=complaint):
        run_cleaning(spark, str(tmp_path / "raw.csv"), str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="the raw reviews"):
        read_raw_reviews(spark, str(tmp_path / "raw.csv"))


def test_strict_parsing_rejects_fractional_rating(spark):
    raw_df = table(spark, schemas.RAW_REVIEWS, [(1, "fine", "4.5", NOON, "A", "Store")])
    with pytest.raises(Exception, match="not a whole number: 4.5"):
        cleaning.parse_reviews(raw_df, strict=True).collect()


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Adversarial input: quotes, delimiters, line endings and control characters.
    rng = random.Random(1)
    alphabet = "a ,\"\\\t\n\r\x00\x1a#;'\ufeff\u2028ጥ👍"

    def make_text() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(6))) or None

    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(1582, 10, 10),
    ]
    records = [
        (n, make_text(), [4, None][n % 2], timestamps[n % 4], make_text(), make_text())
        for n in range(4000)
    ]
    records.append((-1, 'long "text", ' * 100_000, -3, None, None, None))

    write_csv(table(spark, schemas.TYPED_REVIEWS, records), str(tmp_path / "typed"))

    assert rows(
        read_csv(spark, str(tmp_path / "typed"), schemas.TYPED_REVIEWS)
    ) == sorted(records)
