"""Tests for running stages on files from external tools, using synthetic reviews."""

import json

import pytest
from pyspark.sql import functions as F

from reviewlytics.cli import main
from reviewlytics.plans import outside
from reviewlytics.plans.stages import read_tokenizer
from tests.support import rows, write_tables


def test_preserves_original_text_duplicates_and_extra_columns(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, sentiment_lexicon=[("slow", -2.0, None, False)])
    lines = (
        ['1,"  Too SLOW!\n",x'] * 5
        + ["1,Can't log-in,y"] * 5
        + ["1,!!!,z", '1," ",z', "1,,z"]
    )
    (tmp_path / "given.csv").write_text(
        "\n".join(["seq,Review,user.name", *lines]), encoding="utf-8"
    )
    commands = [
        f"sentiment --as-written --input {data_dir}/given.csv --output {data_dir}/scored"
        f" --lexicon {data_dir}/sentiment_lexicon.parquet",
        f"topics --as-written --input {data_dir}/scored --output {data_dir}/themed"
        f" --keywords {data_dir}/k.json",
    ]

    assert [main(command.split()) for command in commands] == [0, 0]

    scored_rows = rows(
        spark.read.parquet(f"{data_dir}/scored"),
        "seq",
        "review",
        "`user.name`",
        "sentiment_label",
    )
    assert scored_rows == [
        ("1", "!!!", "z", "NEUTRAL"),
        *[("1", "Can't log-in", "y", "NEUTRAL")] * 5,
        *[("1", "Too SLOW!", "x", "NEGATIVE")] * 5,
    ]
    clustered_rows = rows(
        spark.read.parquet(f"{data_dir}/themed"), "`user.name`", "review_processed"
    )
    assert clustered_rows == [("x", "slow")] * 5 + [("y", "log")] * 5
    topics = json.loads((tmp_path / "k.json").read_text())["topics"]
    assert sorted(topic["keywords"] for topic in topics.values()) == [["log"], ["slow"]]
    assert "11 reviews are left after trimming, 10 after tokenising" in caplog.text


def test_topic_stage_trims_each_review_once(spark, tmp_path, monkeypatch):
    (tmp_path / "given.csv").write_text("review\n" + "slow login\n" * 6 + "!!!\n")
    trim_count = spark.sparkContext.accumulator(0)

    def strip_and_count(text):
        trim_count.add(1)
        return text.strip()

    monkeypatch.setattr(outside, "strip_spaces", F.udf(strip_and_count))
    input_path, output_path, keywords_path = (
        str(tmp_path / name) for name in ("given.csv", "out", "k.json")
    )
    tokenizer = read_tokenizer(spark, None, None)
    result = outside.cluster_as_written(
        spark, input_path, tokenizer, output_path, keywords_path
    )

    assert result.figures == {"trimmed": 7, "tokenized": 6}
    assert trim_count.value == 7


@pytest.mark.parametrize(
    ("name", "message"), [("absent.csv", "Cannot find"), ("given.csv", ": review")]
)
def test_missing_file_or_review_column_reports_error(
    spark, tmp_path, caplog, name, message
):
    (tmp_path / "given.csv").write_text("text\nslow\n")
    path_args = f"--input {tmp_path}/{name} --output {tmp_path}/out --keywords {tmp_path}/k.json"

    assert main(["topics", "--as-written", *path_args.split()]) == 1

    assert message in caplog.text and not (tmp_path / "out").exists()
