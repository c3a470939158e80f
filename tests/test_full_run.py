"""Tests for full pipeline runs and incremental deliveries, using synthetic reviews."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewlytics.errors import ConfigurationError, MissingInputError, StageError
from reviewlytics.plans.deliveries import add_delivery, summarize_deliveries
from reviewlytics.plans.full_run import FullRun
from reviewlytics.plans.report import REPORT_FILE
from reviewlytics.queries import ingest, runs, runs_sql
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.schemas import INPUT_TABLES, REVIEW_EXPORTS
from reviewlytics.sources import files
from tests.support import (
    Stopped,
    assert_matches_sql,
    rows,
    run_sql,
    stop,
    table,
    write_tables,
)

APPS = [("ALD", "app.a", "Alder Bank")]
DAY = "2024-01-01 00:00:00"


def get_modification_times(run: FullRun) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(run.location).rglob("*")}


def test_resume_ignores_partial_output_and_skips_completed_run(spark, awkward_tables):
    run = ReviewTables(spark, awkward_tables).new_run().run(until="clean")
    run.attempt("sentiment")
    for part_file in Path(run.location, "sentiment").rglob("*.parquet"):
        part_file.write_bytes(b"cut off")

    resumed_run = FullRun(spark, run.inputs, run.location).run()
    completed_mtimes = get_modification_times(resumed_run)
    FullRun(spark, run.inputs, run.location).run()

    assert_matches_sql(resumed_run.progress(), runs_sql.SAVED_STAGES, awkward_tables)
    assert Path(run.location, "report", REPORT_FILE) in completed_mtimes
    assert get_modification_times(resumed_run) == completed_mtimes
    with pytest.raises(ConfigurationError, match="other inputs"):
        FullRun(spark, replace(run.inputs, apps="elsewhere"), run.location).run()


def test_failed_stage_stops_downstream_stages(spark, awkward_tables, tmp_path):
    inputs = ReviewTables(spark, awkward_tables).new_run().inputs
    run = FullRun(
        spark,
        replace(inputs, sentiment_lexicon=str(tmp_path / "absent")),
        str(tmp_path),
    )

    with pytest.raises(StageError, match="'sentiment' failed.*the sentiment lexicon"):
        run.run()

    assert sorted(path.name for path in tmp_path.iterdir()) == ["clean", "journal"]


def make_raw_reviews(texts: list[str]) -> list[tuple]:
    return [(seq, text, "5", DAY, "ALD", "Store") for seq, text in enumerate(texts)]


def make_exports_df(spark, *csv_bodies: str):
    exports = [
        (n, f"{n}.csv", f"review,rating,date,bank,source\n{body}")
        for n, body in enumerate(csv_bodies)
    ]
    return table(spark, REVIEW_EXPORTS, exports[::-1])


def test_long_labels_are_stored_and_reported_without_truncation(
    spark, tmp_path, caplog
):
    texts = [f"{word} no{n}" for word in ("slow", "s" + "o" * 300) for n in range(6)]
    lexicon = [("no1", -2.0, None, False)]
    input_dir = write_tables(
        tmp_path,
        raw_reviews=make_raw_reviews(texts),
        apps=APPS,
        sentiment_lexicon=lexicon,
    )

    run = ReviewTables(spark, input_dir).new_run().run()

    stored_rows = rows(run.saved("load"), "review_text", "topic_label")
    assert (
        stored_rows == rows(run.saved("topics"), "review", "topic_label")
        and len(stored_rows) == 12
    )
    longest_label = max((label for _, label in stored_rows), key=len)
    assert longest_label in Path(run.location, "report", REPORT_FILE).read_text(
        encoding="utf-8"
    )
    assert len(longest_label) == 310 and "label of 310 characters" in caplog.text


def test_topic_stage_runs_without_stop_word_or_lemma_inputs(spark, tmp_path):
    texts = [
        f"the Alder app is {word} at ALD {n}"
        for word in ("slow", "crashing")
        for n in range(6)
    ]
    input_dir = write_tables(
        tmp_path, raw_reviews=make_raw_reviews([*texts, "my mobile bank"]), apps=APPS
    )
    inputs = replace(
        ReviewTables(spark, input_dir).new_run().inputs, stop_words=None, lemmas=None
    )

    run = FullRun(spark, inputs, str(tmp_path / "run")).run(until="topics")

    keywords = sorted(
        label.partition(": ")[2]
        for (label,) in rows(run.saved("topics"), "topic_label")
    )
    assert keywords == ["crashing"] * 6 + ["slow"] * 6


def test_delivery_reuses_topics_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    reviews = make_raw_reviews(
        [f"{word} {n}" for word in ("slow", "crash") for n in range(6)]
    )
    invalid_date_review = (99, "slow but lost", "5", "never", "ALD", "Store")
    input_dir = write_tables(
        tmp_path, raw_reviews=[*reviews, invalid_date_review], apps=APPS
    )
    run = ReviewTables(spark, input_dir).new_run().run()
    rows_before = rows(run.saved("load"))
    labels = dict(rows(run.saved("load"), "review_text", "topic_label"))
    delivery_df = make_exports_df(
        spark,
        f"slow 0,5,{DAY},ALD,x\nslow but lost,5,{DAY},ALD,x\n"
        f"Slow again!,1,{DAY},ALD,x\ncrash,2,,ALD,x",
        f"crash,2,{DAY},ALD,x\nunheard,3,{DAY},ALD,x\nunheard,3,{DAY},ALD,x\nslow,3,{DAY},???,x",
        '"cut off',
    )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "publish_text", stop)
        add_delivery(run, delivery_df)
    assert rows(run.saved("load")) == rows_before
    inserted_counts = [
        add_delivery(FullRun.open(spark, run.location), delivery_df) for _ in range(2)
    ]

    rows_after = rows(run.saved("load"))
    assert (
        inserted_counts == [2, 0]
        and rows_after[:12] == rows_before
        and len({row[0] for row in rows_after}) == 14
    )
    assert ("slow again", labels["slow 0"]) in rows(
        run.saved("load"), "review_text", "topic_label"
    )
    assert rows(summarize_deliveries(run)) == [
        ("Alder Bank", 14, Decimal("4.57"), 0, 2, 1)
    ]
    assert "**14** reviews" in Path(run.location, "report", REPORT_FILE).read_text(
        encoding="utf-8"
    )
    unusable_df = spark.read.parquet(f"{run.location}/deliveries/*/unusable")
    assert set(rows(unusable_df, "file_id")) == {(2,)}


def test_delivery_is_unlabeled_when_run_has_no_topics(spark, tmp_path):
    run = ReviewTables(spark, write_tables(tmp_path, apps=APPS)).new_run()
    delivery_df = make_exports_df(spark, f"slow,1,{DAY},ALD,x")
    with pytest.raises(MissingInputError, match="has not finished"):
        add_delivery(run, delivery_df)

    add_delivery(run.run(), delivery_df)

    assert rows(run.saved("load"), "review_text", "topic_cluster", "topic_label") == [
        ("slow", None, None)
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_incremental_run_matches_full_run_on_combined_inputs(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    input_tables = {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }
    max_seq = max(review["seq"] for review in input_tables["raw_reviews"])
    for seq, (_, _, *values) in enumerate(
        rows(ingest.read_review_exports(spark, input_dir)), max_seq + 1
    ):
        input_tables["raw_reviews"].append(
            (seq, *(None if value is None else str(value) for value in values))
        )

    actual = rows(runs.extend_finished_run(spark, input_dir))

    initial_counts = {
        row[0]: row[2] for row in run_sql(runs_sql.BANK_FINDINGS, input_dir).fetchall()
    }
    combined_rows = run_sql(
        runs_sql.BANK_FINDINGS, write_tables(tmp_path, **input_tables)
    ).fetchall()
    expected = [
        (name, n, mean, negative, n - initial_counts.get(name, 0))
        for name, _, n, mean, _, _, negative, _ in combined_rows
    ]
    assert [row[:5] for row in actual] == sorted(expected)
