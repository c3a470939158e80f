import json

from reviewlytics.cli import main
from reviewlytics.plans.report import REPORT_FILE
from reviewlytics.queries import runs_sql
from reviewlytics.sources.database import embedded_database
from tests.support import rows, run_sql


def test_csv_pipeline_loads_warehouse_and_database_end_to_end(
    spark, sample_tables, tmp_path
):
    commands = [
        "ingest {t}/store_reviews.parquet --apps {t}/apps.parquet --output {w}/raw.csv",
        "clean --input {w}/raw.csv --output {w}/clean.csv",
        "sentiment --input {w}/clean.csv --lexicon {t}/sentiment_lexicon.parquet"
        " --output {w}/scored.csv",
        "topics --input {w}/scored.csv --stop-words {t}/stop_words.parquet -k 3 --model {w}/model"
        " --lemmas {t}/lemmas.parquet --output {w}/themed.csv --keywords {w}/keywords.json",
        "load --input {w}/themed.csv --apps {t}/apps.parquet --warehouse {w}/tables",
        "report --warehouse {w}/tables --output {w}/from-files",
        "load-database --input {w}/themed.csv --apps {t}/apps.parquet --load-id first"
        " --database {w}/database.json",
        "report --database {w}/database.json --output {w}/from-database",
        "rescore --warehouse {w}/tables --lexicon {t}/sentiment_lexicon.parquet",
        "relabel --warehouse {w}/tables --apps {t}/apps.parquet --keywords {w}/new.json -k 2",
        "compact --warehouse {w}/tables",
        "delete-retired --warehouse {w}/tables --apps {t}/apps.parquet",
        "remove-repeats --warehouse {w}/tables",
        "stream topic-counts --landing {t}/store_reviews.parquet --location {w}/live --tables {t}"
        " --model {w}/model",
    ]
    with embedded_database(spark) as database:
        (tmp_path / "database.json").write_text(json.dumps({"url": database.url}))
        for command in commands:
            assert (
                main(
                    [arg.format(t=sample_tables, w=tmp_path) for arg in command.split()]
                )
                == 0
            )

    report = (tmp_path / "from-files" / REPORT_FILE).read_text(encoding="utf-8")
    assert report == (tmp_path / "from-database" / REPORT_FILE).read_text(
        encoding="utf-8"
    )
    for name, _, count, *_ in run_sql(
        runs_sql.STORE_FINDINGS, sample_tables
    ).fetchall():
        assert f"### {name} (Total: {count:,} Reviews)" in report
    topic_counts_df = spark.read.parquet(f"{tmp_path}/live/totals/*")
    assert set(rows(topic_counts_df, "topic_cluster")) == {(0,), (1,), (2,)}


def test_expected_error_logs_message_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert (
        main(
            ["report", "--warehouse", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        == 1
    )
    assert "The review table is empty" in caplog.text
