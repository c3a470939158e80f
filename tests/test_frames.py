import pytest
from pyspark.sql import functions as F

from reviewlytics.operators.frames import (
    MAX_LOOKUP_BYTES,
    join_lookup,
    number_rows,
    top_per_group,
)
from tests.support import max_rows_per_task, rows, spark_settings, table


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "max_bytes", [MAX_LOOKUP_BYTES, 0], ids=["broadcast", "salted"]
)
def test_join_lookup_matches_plain_join_and_avoids_skew(spark, how, max_bytes):
    join_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id"))
    skewed_df = spark.range(0, 3200, 1, 16).withColumn("key", join_key)
    lookup_df = table(
        spark, "key bigint, name string", [(0, "hot"), (1, "a"), (1, "b"), (None, "c")]
    )

    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, max_bytes)

    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    assert max_rows_per_task(joined_df) < 3200 / 3


def test_rows_are_numbered_across_partitions(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(spark.range(1000), [F.desc("id")], "number")

    assert len(numbered_df.inputFiles()) > 1
    assert rows(numbered_df) == [(n, 999 - n) for n in range(1000)]


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_returns_ranked_rows_up_to_limit(spark, limit):
    numbers_df = spark.range(4000).withColumn("odd", F.col("id") % 2)

    top_df = top_per_group(numbers_df, ["odd"], [F.col("id")], limit)

    assert rows(top_df) == [(n, n % 2, n // 2 + 1) for n in range(2 * limit)]
