"""Helpers for tracking per-key streaming state and correcting totals when a key is updated.

State holds a hash or an id and a few numbers per key, never the review text. There is no
watermark, because duplicates must be detected no matter how late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.digests import hash_columns
from reviewlytics.operators.frames import sum_by_key
from reviewlytics.sources.versioned import Update

_MAX_LISTED_BATCHES = 1000


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first occurs.

    All duplicates of a row are shuffled to one task, so rows should include an id to avoid skew.
    """
    hashed_df = stream.withColumn("_digest", hash_columns(*stream.columns))
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def with_history(
    stream: DataFrame, key: Column | str, **aggregations: Column
) -> DataFrame:
    """Union each micro-batch with one history row for each key in that batch.

    The history contains the running ``aggregations``, the key's ``first_batch`` timestamp and an
    ``is_new`` flag. Partial aggregation runs before the shuffle, so a hot key costs only one row
    per task. Use ``split_rows_and_history`` to separate the data rows from the history rows.
    """
    # The timestamp is constant within a micro-batch and stays the same if the batch is replayed.
    timestamped_df = stream.withColumn("_batch", F.unix_micros(F.current_timestamp()))
    history_df = timestamped_df.groupBy(key).agg(
        F.struct(
            F.min("_batch").alias("first_batch"),
            (F.min("_batch") == F.max("_batch")).alias("is_new"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        ).alias("_history")
    )
    return stream.unionByName(history_df, allowMissingColumns=True)


def split_rows_and_history(batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch produced by ``with_history`` into data rows and per-key history."""
    is_data_row = F.col("_history").isNull()
    return batch.filter(is_data_row).drop("_history"), batch.filter(
        ~is_data_row
    ).select(key, "_history.*")


def append_to_ledger(update: Update, entries_df: DataFrame) -> DataFrame:
    """Append entries to ``ledger``, sorted to enable data skipping in ``lookup_ledger_entries``."""
    sorted_df = entries_df.sortWithinPartitions("first_batch")
    return update.append("ledger", sorted_df.to(update.tables.schemas["ledger"]))


def lookup_ledger_entries(
    update: Update, keys_df: DataFrame, key: str
) -> DataFrame | None:
    """Return the ledger entries for the keys in ``keys_df``, or None if it is empty.

    A key's first entry is in the files written by its ``first_batch``, so Parquet statistics let
    the scan skip files from other batches. The filter lists only the oldest
    ``_MAX_LISTED_BATCHES`` requested batches; if there are more, all later files are read as well.
    """
    first_batch = F.col("first_batch")
    oldest_batches_df = (
        keys_df.select(first_batch)
        .distinct()
        .orderBy(first_batch)
        .limit(_MAX_LISTED_BATCHES)
    )
    batch_timestamps = [timestamp for (timestamp,) in oldest_batches_df.collect()]
    if not batch_timestamps:
        return None
    batch_filter = first_batch.isin(batch_timestamps)
    if len(batch_timestamps) == _MAX_LISTED_BATCHES:
        batch_filter |= first_batch > batch_timestamps[-1]
    return (
        update.read("ledger")
        .filter(batch_filter)
        .join(keys_df.select(key), key, "left_semi")
    )


def add_to_totals(
    update: Update, deltas_df: DataFrame, dimensions: Sequence[str]
) -> None:
    """Apply signed deltas to the ``totals`` table and drop rows whose ``review_count`` is 0."""
    totals_df = update.read("totals")
    merged_df = sum_by_key(
        totals_df.unionByName(deltas_df.select(*totals_df.columns)), dimensions
    )
    update.replace("totals", merged_df.filter(F.col("review_count") != 0))


def build_retractions(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build retraction rows by negating every non-key column."""
    return metrics_df.withColumns(
        {name: -F.col(name) for name in metrics_df.columns if name not in keys}
    )
