import random

import pytest

from reviewlytics.operators.copies import (
    deduplicate_by_key,
    mark_duplicates,
    drop_existing_keys,
)
from tests.support import assert_same_rows, max_rows_per_task, rows, table

SCHEMA = "id bigint, left string, right string"
KEYS = ["left", "right"]


def make_skewed_records(count: int, seed: int) -> list[tuple]:
    """Generate records where half share a hot key. Keys differing only in null position hash equally."""
    rng = random.Random(seed)
    values = [None, "", "a", "b", *map(str, range(8))]
    return [
        (n, *(("hot", None) if n % 2 else rng.choices(values, k=2)))
        for n in rng.sample(range(count), count)
    ]


def min_id_by_key(records: list[tuple]) -> dict:
    return {tuple(key): row_id for row_id, *key in sorted(records, reverse=True)}


def test_deduplicate_keeps_lowest_id_per_key(spark):
    records = make_skewed_records(600, seed=1)
    result_df = deduplicate_by_key(table(spark, SCHEMA, records), KEYS, "id")
    assert_same_rows(
        rows(result_df),
        [(row_id, *key) for key, row_id in min_id_by_key(records).items()],
    )


def test_duplicates_reference_first_occurrence(spark):
    records = make_skewed_records(600, seed=2)
    min_ids = min_id_by_key(records)

    result_df = mark_duplicates(table(spark, SCHEMA, records), KEYS, "id", "original")

    expected = [
        (*row, None if min_ids[row[1:]] == row[0] else min_ids[row[1:]])
        for row in records
    ]
    assert_same_rows(rows(result_df), expected)


def test_hot_key_does_not_skew_partitions(spark):
    marked_df = mark_duplicates(
        table(spark, SCHEMA, make_skewed_records(6000, seed=5)), KEYS, "id", "original"
    )
    assert max_rows_per_task(marked_df) < 6000 / 4


@pytest.mark.parametrize(
    "max_broadcast_hashes", [10**6, 0], ids=["broadcast", "shuffle"]
)
def test_drops_existing_keys_and_preserves_new_duplicates(spark, max_broadcast_hashes):
    incoming = make_skewed_records(600, seed=3)
    existing = make_skewed_records(100, seed=4)

    new_df = drop_existing_keys(
        table(spark, SCHEMA, incoming),
        table(spark, SCHEMA, existing),
        KEYS,
        max_broadcast_hashes,
    )

    assert_same_rows(
        rows(new_df),
        [row for row in incoming if row[1:] not in min_id_by_key(existing)],
    )
