"""Publish the management report as a Markdown file, with CSV data for its two charts.

The review table is aggregated in a single scan. Spark computes and formats all metrics; only
the formatted lines, five per bank, are collected to the driver to fill in the template.
"""

import csv
import io
import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewlytics.errors import EmptyTableError
from reviewlytics.operators import report_lines, reporting
from reviewlytics.operators.frames import to_local_relation
from reviewlytics.operators.ingest import MIN_REVIEWS_PER_BANK
from reviewlytics.session import run_concurrently
from reviewlytics.sources import files
from reviewlytics.sources.database import Database
from reviewlytics.sources.scratch import materialize

log = logging.getLogger(__name__)

REPORT_FILE = "review_report.md"
VOLUME_CHART_FILE = "volume_chart.csv"
SENTIMENT_CHART_FILE = "sentiment_chart.csv"

_TEMPLATE = """\
# What customers say about the banking apps

## Summary

This report covers **{total:,}** reviews with a mean rating of **{mean} / 5.00**.

## 1. All banks together

{overall}

## 2. Banks compared

{banks}

Chart data: [review volume by bank]({volume_chart})

## 3. Sentiment by bank

Chart data: [sentiment shares by bank]({sentiment_chart})

{sentiment}

## 4. Topics with the most negative reviews

{pain_points}

## 5. Recommendations

{recommendations}
"""


class Report:
    """A report built from the bank table and reviews aggregated by ``reporting.REPORT_DIMENSIONS``."""

    def __init__(self, aggregates: DataFrame, banks: DataFrame):
        aggregates = materialize(aggregates)
        self.overall = to_local_relation(reporting.overall_rating(aggregates))
        self.findings = materialize(reporting.bank_findings(aggregates, banks))
        self.topics = reporting.top_negative_topics(aggregates)
        self.lines = report_lines.format_report_lines(
            self.overall, self.findings, self.topics
        )

    @classmethod
    def from_reviews(cls, reviews: DataFrame, banks: DataFrame) -> "Report":
        """Build a report by aggregating reviews in Spark."""
        return cls(
            reporting.aggregate_reviews(reviews, *reporting.REPORT_DIMENSIONS), banks
        )

    @classmethod
    def from_database(cls, database: Database) -> "Report":
        """Build a report with aggregation pushed down to the database, fetching no review rows."""
        return cls(database.read_tallies(), database.read_banks())

    @property
    def is_populated(self) -> bool:
        """Whether there are any reviews to report on."""
        return self.overall.first().populated

    def publish(self, output_dir: str) -> None:
        """Write or overwrite the report and chart files. Raises before writing if there is no data."""
        if not self.is_populated:
            raise EmptyTableError(
                "The review table is empty: load reviews before reporting"
            )
        overall = self.overall.first()
        eligible_banks = self.findings.filter(
            F.col("review_count") >= MIN_REVIEWS_PER_BANK
        )
        lines, most_negative_bank, volume_chart, sentiment_chart = run_concurrently(
            self.lines.sparkSession,
            self.lines.collect,
            eligible_banks.orderBy(F.desc("negative_pct"), "rank_no").first,
            lambda: _render_csv(reporting.volume_chart(self.findings)),
            lambda: _render_csv(reporting.sentiment_chart(self.findings)),
        )
        sections = defaultdict(list)
        for section, _, line in sorted(lines):
            sections[section].append(line)
        contents = {
            VOLUME_CHART_FILE: volume_chart,
            SENTIMENT_CHART_FILE: sentiment_chart,
            REPORT_FILE: _render_markdown(overall, sections, most_negative_bank),
        }
        for name, text in contents.items():
            files.write_text(
                self.lines.sparkSession, files.join(output_dir, name), text
            )
        log.info("Reported on %d reviews in %s", overall.total_reviews, output_dir)


def _render_markdown(
    overall: Row, sections: dict[int, list[str]], most_negative_bank: Row | None
) -> str:
    sentiment = sections[report_lines.SENTIMENT]
    lines_per_bank = 1 + len(report_lines.SENTIMENT_CAPTIONS)
    blocks = (
        sentiment[start : start + lines_per_bank]
        for start in range(0, len(sentiment), lines_per_bank)
    )
    pain_points = sections[report_lines.PAIN_POINTS]
    return _TEMPLATE.format(
        total=overall.total_reviews,
        mean=overall.average_rating,
        overall=_table(["Measure", "Value"], sections[report_lines.OVERALL]),
        banks=_table(["Bank", "Reviews", "Mean rating"], sections[report_lines.BANKS]),
        volume_chart=VOLUME_CHART_FILE,
        sentiment_chart=SENTIMENT_CHART_FILE,
        sentiment="\n\n".join(
            f"{heading}\n\n{_table(['Sentiment', 'Reviews', 'Share'], rows)}"
            for heading, *rows in blocks
        ),
        pain_points=_table(["Rank", "Topic", "Negative reviews"], pain_points),
        recommendations=_render_recommendations(bool(pain_points), most_negative_bank),
    )


def _table(headers: Sequence[str], rows: Sequence[str]) -> str:
    return "\n".join(
        [f"| {' | '.join(headers)} |", "|" + " :--- |" * len(headers), *rows]
    )


def _render_recommendations(
    has_complaints: bool, most_negative_bank: Row | None
) -> str:
    recommendations = []
    if has_complaints:
        recommendations.append(
            "Work through section 4 from the top: those topics upset the most customers."
        )
    if most_negative_bank and most_negative_bank.negative_count:
        recommendations.append(
            f"Begin with **{most_negative_bank.bank_name}**: {most_negative_bank.negative_pct:.1f}% of its reviews are "
            f"negative, the most among the banks with at least {MIN_REVIEWS_PER_BANK} reviews."
        )
    recommendations.append(
        "Run this report again after each release, and tell customers what was fixed."
    )
    return "\n".join(
        f"{number}. {text}" for number, text in enumerate(recommendations, start=1)
    )


def _render_csv(chart: DataFrame) -> str:
    buffer = io.StringIO()
    rows = sorted(chart.collect(), key=lambda row: (row.x, row.label_y))
    csv.writer(buffer, lineterminator="\n").writerows([chart.columns, *rows])
    return buffer.getvalue()
