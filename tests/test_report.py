"""Tests for the published report files, using synthetic banks and metrics."""

import csv

import pytest

from reviewlytics import schemas
from reviewlytics.errors import EmptyTableError
from reviewlytics.plans.report import (
    REPORT_FILE,
    SENTIMENT_CHART_FILE,
    VOLUME_CHART_FILE,
    Report,
)
from tests.support import table

BANKS = [
    (1, "Birch | Sons", None),
    (2, "Alder Bank", None),
    (3, "Unreviewed Bank", None),
]

# Each spec is (bank_id, rating, sentiment_label, topic_label, review count).
REVIEW_SPECS = [
    (1, 5, "POSITIVE", None, 900),
    (1, 1, "NEGATIVE", "Topic 1: slow | ዝግ", 250),
    (1, 3, "NEUTRAL", None, 50),
    (2, 2, "NEGATIVE", None, 1),
    (2, 4, "MIXED", None, 15),
]


def make_report(spark, review_specs) -> Report:
    reviews = [spec[:4] for spec in review_specs for _ in range(spec[4])]
    schema = "bank_id bigint, rating int, sentiment_label string, topic_label string"
    return Report.from_reviews(
        table(spark, schema, reviews), table(spark, schemas.BANKS, BANKS)
    )


def column(path, name: str) -> list[str]:
    return [
        row[name]
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def test_publish_overwrites_existing_report_and_chart_data(spark, tmp_path):
    output_dir = tmp_path / "new" / "report"
    make_report(spark, REVIEW_SPECS[-1:]).publish(str(output_dir))

    make_report(spark, REVIEW_SPECS).publish(str(output_dir))

    report_text = (output_dir / REPORT_FILE).read_text(encoding="utf-8")
    expected_snippets = [
        "**1,216** reviews with a mean rating of **4.08 / 5.00**",
        "| Total Reviews Analyzed | 1,216 |\n| Weighted Average Rating | 4.08 / 5.00 |",
        "| Birch \\| Sons | 1,200 | 4.08 |\n| Alder Bank | 16 | 3.88 |",
        "### Birch | Sons (Total: 1,200 Reviews)",
        "| ✅ Positive | 900 | 75.0% |\n| 🔴 Negative | 250 | 20.8% |\n| 🟡 Neutral | 50 | 4.2% |",
        "| ✅ Positive | 0 | 0.0% |\n| 🔴 Negative | 1 | 6.2% |",
        "| 1 | Topic 1: slow \\| ዝግ | 250 |\n| 2 | None | 1 |",
        "Recommendations",
    ]
    positions = [report_text.index(snippet) for snippet in expected_snippets]
    assert positions == sorted(positions) and "Unreviewed" not in report_text
    assert column(output_dir / VOLUME_CHART_FILE, "label_text") == ["1,200", "16"]
    segment_labels = column(output_dir / SENTIMENT_CHART_FILE, "label_text")
    assert segment_labels == ["", "", "6.2%", "75.0%", "", "20.8%"]


def test_recommendation_uses_highest_negative_rate_among_banks_with_enough_reviews(
    spark, tmp_path
):
    at_threshold_specs = [(2, 1, "NEGATIVE", None, 100), (2, 5, "POSITIVE", None, 300)]
    below_threshold_specs = [(3, 1, "NEGATIVE", None, 399)]

    make_report(
        spark, REVIEW_SPECS[:3] + at_threshold_specs + below_threshold_specs
    ).publish(str(tmp_path))

    report_text = (tmp_path / REPORT_FILE).read_text(encoding="utf-8")
    assert "Begin with **Alder Bank**: 25.0%" in report_text


def test_empty_table_raises_and_writes_no_output(spark, tmp_path):
    with pytest.raises(EmptyTableError):
        make_report(spark, []).publish(str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()
