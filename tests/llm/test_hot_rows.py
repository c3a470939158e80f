"""Data skew tests: joins must not send identical rows (same id and text) to a single task."""

import pytest
from pyspark.sql import functions as F

from reviewlytics.llm import decontamination, repeats, secret_scans
from reviewlytics.llm.documents import TABLES, read_table
from tests.llm.corpus import get_physical_plan, random_text, write_texts
from tests.support import rows, spark_settings, table

# The password is a dummy test value.
HOT_KEY_TEXT = f"{random_text(60)} password=made-up-for-this-test"
OTHER_TEXT = random_text(60, 1)
NUM_DUPLICATES = 4000


@pytest.fixture
def docs(spark):
    """Yield duplicate rows plus one unique row in 16 partitions, with shuffle joins forced."""
    is_unique_row = F.col("id") == 0
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, spark_conf):
        yield spark.range(NUM_DUPLICATES + 1, numPartitions=16).select(
            F.when(is_unique_row, F.col("id")).alias("doc_id"),
            F.when(is_unique_row, OTHER_TEXT).otherwise(HOT_KEY_TEXT).alias("text"),
        )


def largest_partition(frame) -> int:
    return max(frame.rdd.glom().map(len).collect())


def test_mark_contaminated_avoids_partition_skew(spark, docs):
    benchmark_df = table(spark, TABLES["benchmark"], [(1, random_text(20))])

    marked_df = decontamination.mark_contaminated(docs, benchmark_df)

    assert rows(marked_df.groupBy("contaminated").count()) == [
        (False, 1),
        (True, NUM_DUPLICATES),
    ]
    assert largest_partition(marked_df) < NUM_DUPLICATES / 2


def test_drop_contaminated_avoids_partition_skew(spark, docs):
    clean_df = decontamination.drop_contaminated(
        docs, table(spark, TABLES["benchmark"], [(1, OTHER_TEXT)])
    )

    assert rows(clean_df.groupBy("text").count()) == [(HOT_KEY_TEXT, NUM_DUPLICATES)]
    assert largest_partition(clean_df) < NUM_DUPLICATES / 2


def test_remove_repeats_avoids_partition_skew(docs):
    result_df = repeats.remove_repeats(docs)

    assert rows(result_df.groupBy(F.length("kept")).count()) == [
        (0, NUM_DUPLICATES),
        (len(OTHER_TEXT.encode()), 1),
    ]
    assert largest_partition(result_df) < NUM_DUPLICATES / 2


def test_scan_secrets_avoids_partition_skew_in_scan_and_output(docs, monkeypatch):
    scan_inputs = []
    original_scan = secret_scans._scan

    def scan_spy(texts_df, *args):
        scan_inputs.append(texts_df)
        return original_scan(texts_df, *args)

    monkeypatch.setattr(secret_scans, "_scan", scan_spy)

    result_df = secret_scans.scan_secrets(docs)

    assert rows(result_df.groupBy(F.size("secrets")).count()) == [
        (0, 1),
        (1, NUM_DUPLICATES),
    ]
    assert max(map(largest_partition, [result_df, *scan_inputs])) < NUM_DUPLICATES / 2


def test_redact_secrets_avoids_shuffle_with_few_findings(spark, tmp_path):
    docs = read_table(
        spark,
        write_texts(tmp_path, [HOT_KEY_TEXT, HOT_KEY_TEXT, OTHER_TEXT]),
        "documents",
    )

    assert "hashpartitioning" not in get_physical_plan(
        secret_scans.redact_secrets(docs)
    )
