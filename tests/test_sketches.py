"""Tests that sketch estimates stay within their stated error bounds."""

import random
from collections import Counter

import pytest

from reviewlytics.operators import sketches
from reviewlytics.queries import terms, terms_sql
from tests.support import rows, run_sql, table


@pytest.fixture(params=["larger_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes(spark, folder):
    sizes = run_sql(terms_sql.VOCABULARY_SIZES, folder).fetchall()
    exact = {row[:4]: row[4] for row in sizes}

    estimated = {
        row[:4]: row[4] for row in rows(terms.approx_vocabulary_size(spark, folder))
    }

    assert estimated == pytest.approx(exact, rel=0.05, abs=3)


def assert_phrase_estimates(actual: list[tuple], exact: dict[str, int]) -> None:
    total = sum(exact.values())
    assert {phrase for phrase, n in exact.items() if n >= 0.001 * total} <= {
        r[0] for r in actual
    }
    for phrase, estimate, total_count in actual:
        assert total_count == total
        assert exact[phrase] >= 0.0008 * total
        assert abs(estimate - exact[phrase]) <= 0.0002 * total


def test_frequent_phrases(spark, folder):
    exact = dict(run_sql(terms_sql.PHRASE_COUNTS, folder).fetchall())
    assert_phrase_estimates(rows(terms.approx_frequent_phrases(spark, folder)), exact)


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(5)
    phrases = [f"rare no{n}" for n in range(300_000)]
    phrases += [f"common no{n}" for n in range(40) for _ in range(200 + 5 * n)]
    rng.shuffle(phrases)
    documents_df = table(spark, "review_processed string", zip(phrases)).repartition(3)

    assert_phrase_estimates(
        rows(sketches.frequent_phrases(documents_df)), Counter(phrases)
    )
