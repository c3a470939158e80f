"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import datetime
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewlytics.queries import streams_sql
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.schemas import APPS
from reviewlytics.sources import files
from reviewlytics.sources.warehouse import Warehouse
from reviewlytics.streaming.analyzed_reviews import LoadStream
from reviewlytics.streaming.raw_reviews import CleanStream, DailySentimentStream
from reviewlytics.streaming.store_reviews import (
    CurrentRatingsStream,
    IngestStream,
    LowRatingAlertStream,
    TopicCountStream,
)
from tests import awkward_rows
from tests.support import (
    assert_matches_sql,
    rows,
    spark_settings,
    stop,
    table,
    write_parquet,
    write_tables,
)

# Map each job to its source table and the reference SQL for its expected output.
JOBS = {
    IngestStream: ("store_reviews", streams_sql.REVIEW_VERSIONS),
    CleanStream: ("raw_reviews", streams_sql.CLEAN_REVIEWS),
    DailySentimentStream: ("raw_reviews", streams_sql.DAILY_SENTIMENT),
    TopicCountStream: ("store_reviews", streams_sql.THEME_COUNTS),
    LoadStream: ("analyzed_reviews", streams_sql.BATCH_OUTCOMES),
    CurrentRatingsStream: ("store_reviews", streams_sql.CURRENT_RATINGS),
    LowRatingAlertStream: ("store_reviews", streams_sql.LOW_RATING_PERIODS),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_job_factory(job_class, tables: ReviewTables, location: str):
    """Return a factory that creates a new job instance to simulate a process restart."""
    if job_class is LoadStream:
        return lambda: LoadStream(Warehouse(tables.spark, location), tables["apps"])
    dependencies = {
        IngestStream: lambda: [tables["apps"]],
        DailySentimentStream: lambda: [tables.scorer()],
        TopicCountStream: lambda: [tables.tokenizer(), tables.themes(tables.corpus())],
    }.get(job_class, list)()
    return lambda: job_class(tables.spark, location, *dependencies)


@pytest.mark.parametrize("kind", JOBS)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward_tables, tmp_path, monkeypatch, kind
):
    source, sql = JOBS[kind]
    records = list(awkward_rows.TABLES[source])
    random.Random(2).shuffle(records)
    landing_dir = tmp_path / "landing"
    part_ids = count()
    create_job = make_job_factory(
        kind, ReviewTables(spark, awkward_tables), str(tmp_path / "job")
    )
    original_publish = files.publish_text

    def write_next_file() -> None:
        part = next(part_ids)
        write_parquet(
            landing_dir / f"{part}.parquet", kind.source_schema, records[part::3]
        )

    def run_until_failure(failing_publish) -> None:
        job = create_job()
        with monkeypatch.context() as patch:
            patch.setattr(files, "publish_text", failing_publish)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job.catch_up(str(landing_dir))

    write_next_file()
    run_until_failure(lambda *args: stop(original_publish(*args)))
    write_next_file()
    run_until_failure(stop)
    write_next_file()
    job = create_job()

    assert_matches_sql(job.catch_up(str(landing_dir)), sql, awkward_tables)
    assert job.tables.snapshot().marks[f"{job.name}_batch"] == 2
    if kind is LoadStream:
        review_ids = rows(job.tables.read("reviews"), "review_id")
        assert len(set(review_ids)) == len(review_ids)


def test_running_stream_processes_files_on_arrival(spark, tmp_path):
    job = CleanStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(str(landing_dir), every="50 milliseconds")
    snapshots = []
    arrivals = [
        (1, "lost", "no date"),
        (2, "lost", "2024-01-01 00:00:00"),
        (3, "kept", "1999-01-01 00:00:00"),
    ]

    try:
        for seq, text, date in arrivals:
            record = {"seq": seq, "review": text, "rating": "5", "date": date}
            staged_file = tmp_path / f"{seq}.parquet"
            write_parquet(staged_file, job.source_schema, [record])
            (landing_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            snapshots.append(rows(job.read(), "review"))
    finally:
        query.stop()

    assert snapshots == [[], [], [("kept",)]]


def make_raw_review(seq: int, text: str, day: int = 1) -> dict:
    return {
        "seq": seq,
        "review": text,
        "rating": "5",
        "date": f"2024-01-{day:02d} 00:00:00",
    }


def make_store_record(
    store_id: str, score: int, day: int, content: str = "text", app: str = "a"
) -> tuple:
    return store_id, app, "en", "et", content, score, None, datetime(2024, 1, day)


def land_and_process(job, landing_dir: Path, records: list):
    """Write the records to a new file in the landing directory and process it."""
    write_parquet(landing_dir / f"{uuid4().hex}.parquet", job.source_schema, records)
    return job.catch_up(str(landing_dir))


def corrupt_data_pages(directory: Path) -> None:
    """Corrupt each Parquet file's data pages so row reads fail, leaving the footer intact."""
    assert (part_files := list(directory.rglob("*.parquet")))
    for part_file in part_files:
        content = part_file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        part_file.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
        part_file.with_name(f".{part_file.name}.crc").unlink()


def test_late_first_occurrence_avoids_file_rewrites_and_keeps_manifest_small(
    spark, tmp_path
):
    job = CleanStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    land_and_process(
        job, landing_dir, [make_raw_review(n, f"text {n}") for n in range(10, 510)]
    )
    land_and_process(job, landing_dir, [make_raw_review(2, "text 10", day=2)])

    actual = rows(
        land_and_process(job, landing_dir, [make_raw_review(1, "text 10", day=3)]),
        "seq",
    )

    assert actual == [(1,), *((n,) for n in range(11, 510))]
    file_row_counts = (
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("job/reviews/**/*.parquet")
    )
    assert sum(file_row_counts) == 502
    assert list(job.tables.snapshot().folders["reviews"].values()) == [3]


def test_superseded_review_lookup_scans_only_its_original_batch(
    spark, empty_tables, tmp_path
):
    job = DailySentimentStream(
        spark, str(tmp_path / "job"), ReviewTables(spark, empty_tables).scorer()
    )
    land_and_process(job, tmp_path / "landing", [make_raw_review(5, "old")])
    corrupt_data_pages(tmp_path / "job" / "ledger")
    land_and_process(job, tmp_path / "landing", [make_raw_review(6, "newer", day=2)])

    totals_df = land_and_process(
        job, tmp_path / "landing", [make_raw_review(1, "newer", day=3)]
    )

    assert [
        (review_date.day, n)
        for review_date, n in rows(totals_df, "review_date", "review_count")
    ] == [(1, 1), (3, 1)]


def test_updates_apply_when_affected_batches_exceed_listing_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("reviewlytics.streaming.state._MAX_LISTED_BATCHES", 1)
    job = CurrentRatingsStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    for store_id in "xy":
        land_and_process(job, landing_dir, [make_store_record(store_id, 1, 1)])

    totals_df = land_and_process(
        job, landing_dir, [make_store_record(store_id, 5, 2) for store_id in "xy"]
    )

    assert rows(totals_df) == [("a", 2, 2, 0, 5)]


def test_unchanged_rating_skips_history_scan_and_ties_break_on_text(spark, tmp_path):
    job = CurrentRatingsStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    land_and_process(job, landing_dir, [make_store_record("steady", 5, 1)])
    corrupt_data_pages(tmp_path / "job" / "ledger")
    land_and_process(
        job,
        landing_dir,
        [
            make_store_record("steady", 5, 2, "reworded"),
            make_store_record("moved", 1, 2, "a"),
        ],
    )
    land_and_process(job, landing_dir, [make_store_record("moved", 1, 2, "c")])

    after_lesser_text = rows(
        land_and_process(
            job, landing_dir, [make_store_record("moved", 1, 2, "b", app="z")]
        )
    )
    after_greater_text = rows(
        land_and_process(
            job, landing_dir, [make_store_record("moved", 1, 2, "d", app="y")]
        )
    )

    assert after_lesser_text == [("a", 2, 2, 1, 3)]
    assert after_greater_text == [("a", 1, 1, 0, 5), ("y", 1, 1, 1, 1)]


@pytest.mark.parametrize("kind", [CleanStream, CurrentRatingsStream, IngestStream])
def test_state_store_excludes_review_text(spark, tmp_path, kind):
    tables = ReviewTables(spark, write_tables(tmp_path, apps=[("A", "a", "Alder")]))
    job = make_job_factory(kind, tables, str(tmp_path / "job"))()
    record = (
        make_raw_review(1, "wordy")
        if kind is CleanStream
        else make_store_record("id", 5, 1, "wordy")
    )

    land_and_process(job, tmp_path / "landing", [record])

    (entry,) = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/job/progress/{job.name}")
        .collect()
    )
    assert "wordy" not in str(entry)


def test_rejects_file_with_missing_column(spark, tmp_path):
    job = IngestStream(
        spark, str(tmp_path / "job"), table(spark, APPS, [("A", "a", "Alder")])
    )
    invalid_file = write_parquet(
        tmp_path / "landing" / "short.parquet",
        job.source_schema,
        [make_store_record("x", 5, 1)],
    )
    pq.write_table(pq.read_table(invalid_file).drop_columns("lang"), invalid_file)

    with pytest.raises(
        StreamingQueryException, match="short.parquet lacks the column lang"
    ):
        land_and_process(job, tmp_path / "landing", [make_store_record("y", 5, 1)])

    assert job.read().isEmpty()
