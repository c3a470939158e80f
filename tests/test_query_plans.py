"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from reviewlytics.queries import cleaning, ingest, sentiment, terms


def capture_query_plan(capsys, df) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.parse_raw_reviews, 0),
        (sentiment.word_valences, 1),
        (terms.topic_tokens, 1),
        (terms.term_counts, 1),
        (cleaning.stage_funnel, 2),
        (cleaning.missing_data_kpi, 2),
        (sentiment.legacy_sentiment_counts, 2),
    ],
)
def test_text_queries_use_single_scan_and_no_python_udfs(
    spark, sample_tables, capsys, query, shuffles
):
    plan = capture_query_plan(capsys, query(spark, sample_tables))

    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert plan.count("FileScan") == 1
    assert plan.count("lower(") <= 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_tables, capsys
):
    plan = capture_query_plan(capsys, terms.topic_tokens(spark, sample_tables))
    assert "partial_min(seq" in plan and "Window" not in plan


def test_term_weights_are_neither_shuffled_nor_sorted(spark, sample_tables, capsys):
    plan = capture_query_plan(capsys, terms.tfidf_weights(spark, sample_tables))

    assert not re.search(r"\b(Exchange|Sort|Window) ", plan)
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [
        ingest.newest_one_star_reviews,
        sentiment.influential_words,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_tables, capsys, query
):
    assert re.search(
        "WindowGroupLimit .*Partial",
        capture_query_plan(capsys, query(spark, sample_tables)),
    )
