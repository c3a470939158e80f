"""Formatting of the Markdown report's data lines as ``(section, line_no, line)`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.numbers import format_count, percent_text
from reviewlytics.operators.frames import union_all

OVERALL = 1
BANKS = 2
SENTIMENT = 3
PAIN_POINTS = 4

# Row captions of a bank's sentiment table, in display order.
SENTIMENT_CAPTIONS = {
    "positive": "✅ Positive",
    "negative": "🔴 Negative",
    "neutral": "🟡 Neutral",
}


def format_report_lines(
    overall: DataFrame, findings: DataFrame, topics: DataFrame
) -> DataFrame:
    """Format ``overall_rating``, ``bank_findings`` and ``top_negative_topics`` as report lines."""
    review_count = format_count(F.col("review_count"))
    avg_rating = F.col("average_rating").cast("string")
    rank = F.col("rank_no")
    bank_name = F.col("bank_name")
    overall_lines = [
        _format_table_row(
            F.lit("Total Reviews Analyzed"), format_count(F.col("total_reviews"))
        ),
        _format_table_row(
            F.lit("Weighted Average Rating"), F.concat(avg_rating, F.lit(" / 5.00"))
        ),
    ]
    sentiment_lines = [
        F.format_string("### %s (Total: %s Reviews)", bank_name, review_count)
    ] + [
        _format_table_row(
            F.lit(caption),
            format_count(F.col(f"{label}_count")),
            percent_text(F.col(f"{label}_pct")),
        )
        for label, caption in SENTIMENT_CAPTIONS.items()
    ]
    topic_line = _format_table_row(
        rank.cast("string"), F.coalesce("topic_label", F.lit("None")), review_count
    )
    return union_all(
        [
            _build_section(
                OVERALL, overall.filter("populated"), F.lit(1), overall_lines
            ),
            _build_section(
                BANKS,
                findings,
                rank,
                [_format_table_row(bank_name, review_count, avg_rating)],
            ),
            _build_section(SENTIMENT, findings, rank, sentiment_lines),
            _build_section(PAIN_POINTS, topics, rank, [topic_line]),
        ]
    )


def _build_section(
    section: int, df: DataFrame, rank: Column, lines: list[Column]
) -> DataFrame:
    """Explode each row into its ``lines``, numbered consecutively in ``rank`` order."""
    exploded = df.select(
        rank.alias("rank"), F.posexplode(F.array(*lines)).alias("offset", "line")
    )
    line_no = (F.col("rank") - 1) * len(lines) + F.col("offset") + 1
    return exploded.select(
        F.lit(section).alias("section"), line_no.alias("line_no"), "line"
    )


def _format_table_row(*cells: Column) -> Column:
    escaped = (F.replace(cell, F.lit("|"), F.lit("\\|")) for cell in cells)
    return F.concat(F.lit("| "), F.concat_ws(" | ", *escaped), F.lit(" |"))
