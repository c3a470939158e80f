"""Tests for ingesting and merging app store records, using synthetic data."""

import csv
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from reviewlytics import schemas
from reviewlytics.operators.ingest import Feed, get_current_reviews
from reviewlytics.plans.ingest import CurrentReviews, ingest_reviews
from tests import awkward_rows
from tests.support import rows, table, write_parquet

APPS = [("A", "app.a", "Alder"), ("B", "app.b", None), ("C", "app.c", "Cedar")]


def make_store_record(app_id: str, day: int, lang: str = "en") -> tuple:
    timestamp = datetime(2024, 1, day)
    return f"{app_id}-{day}", app_id, lang, "et", f"text {day}", 5, timestamp, timestamp


def corrupt_last_row_group(path) -> None:
    pq.write_table(pq.read_table(path), path, row_group_size=1)
    column_chunk = pq.ParquetFile(path).metadata.row_group(1).column(4)
    with open(path, "r+b") as file:
        file.seek(column_chunk.data_page_offset)
        file.write(b"\xff" * 16)


def test_skips_unreadable_sources_entirely_and_writes_newest_first(spark, tmp_path):
    landing_dir = tmp_path / "landed records"
    valid_records = [
        make_store_record("app.b", 1),
        make_store_record("app.a", 2),
        make_store_record("app.a", 9),
        make_store_record("app.a", 5, "am"),
    ]
    write_parquet(landing_dir / "sound.parquet", schemas.STORE_REVIEWS, valid_records)
    corrupt_file_records = [
        make_store_record("app.c", 1),
        make_store_record("app.c", 2),
    ]
    corrupt_last_row_group(
        write_parquet(
            landing_dir / "half.parquet", schemas.STORE_REVIEWS, corrupt_file_records
        )
    )
    (landing_dir / "junk.parquet").write_text("not a Parquet file")
    sources = [str(tmp_path / "absent"), str(landing_dir)]
    output_path = tmp_path / "raw.csv"

    result = ingest_reviews(
        spark, sources, table(spark, schemas.APPS, APPS), str(output_path)
    )

    skipped_names = [source.rpartition("/")[2] for source in result.skipped_sources]
    assert skipped_names == ["absent", "half.parquet", "junk.parquet"]
    assert result.per_bank == {"A": 2, "B": 1, "C": 0}
    written_rows = []
    for part_file in sorted(output_path.glob("*.csv")):
        header, *data_rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["review", "rating", "date", "bank", "source"]
        written_rows += data_rows
    assert written_rows == [
        ["text 9", "5", "2024-01-09 00:00:00", "A", "Google Play"],
        ["text 2", "5", "2024-01-02 00:00:00", "A", "Google Play"],
        ["text 1", "5", "2024-01-01 00:00:00", "B", "Google Play"],
    ]


@pytest.mark.parametrize("column", ["content", "score", "lang", "fetched_at"])
def test_skips_file_with_missing_column_but_accepts_null_values(
    spark, tmp_path, caplog, column
):
    record_with_nulls = (
        *make_store_record("app.a", 1)[:4],
        None,
        None,
        None,
        datetime(2024, 1, 1),
    )
    write_parquet(
        tmp_path / "in" / "blank.parquet", schemas.STORE_REVIEWS, [record_with_nulls]
    )
    missing_column_path = write_parquet(
        tmp_path / "in" / "short.parquet",
        schemas.STORE_REVIEWS,
        [make_store_record("app.b", 1)],
    )
    pq.write_table(
        pq.read_table(missing_column_path).drop_columns(column), missing_column_path
    )
    apps_df = table(spark, schemas.APPS, APPS)

    result = ingest_reviews(
        spark, [str(tmp_path / "in")], apps_df, str(tmp_path / "raw.csv")
    )

    assert rows(result.reviews) == [(None, None, None, "A", "Google Play")]
    assert f"short.parquet: it lacks the column {column}" in caplog.text


def test_result_matches_output_after_source_is_overwritten(spark, tmp_path):
    source = write_parquet(
        tmp_path / "a.parquet", schemas.STORE_REVIEWS, [make_store_record("app.a", 1)]
    )
    result = ingest_reviews(
        spark, [source], table(spark, schemas.APPS, APPS), str(tmp_path / "raw")
    )

    (tmp_path / "a.parquet").write_text("overwritten")

    assert rows(result.reviews) == rows(spark.read.parquet(str(tmp_path / "raw"))) != []


def test_writes_no_output_when_no_reviews_match_feed(spark, tmp_path):
    source = write_parquet(
        tmp_path / "a.parquet", schemas.STORE_REVIEWS, [make_store_record("app.a", 1)]
    )
    apps_df = table(spark, schemas.APPS, APPS)
    output_path = tmp_path / "raw.csv"

    result = ingest_reviews(
        spark, [source], apps_df, str(output_path), Feed(country="ke")
    )

    assert result.reviews.isEmpty() and not output_path.exists()


@pytest.mark.parametrize(
    "max_pending_share", [0.0, 100.0], ids=["rewritten", "pending"]
)
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, max_pending_share):
    records = awkward_rows.TABLES["store_reviews"]
    for batch_index in (2, 0, 1, 2):
        batch_df = table(spark, schemas.STORE_REVIEWS, records[batch_index::3])
        CurrentReviews(spark, str(tmp_path), max_pending_share).merge(batch_df)

    expected_df = get_current_reviews(table(spark, schemas.STORE_REVIEWS, records))
    assert rows(CurrentReviews(spark, str(tmp_path)).read()) == rows(expected_df)
