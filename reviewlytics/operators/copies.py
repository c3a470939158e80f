"""Deduplication for skewed data, where a single key may account for most of the rows.

Groups are always formed by aggregation, so each task shuffles one row per group. When the result
is joined back to the individual rows, the join key is salted to split each group up to 64 ways.
Keys are compared by value with null-safe equality; hashes only speed up sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.sources.scratch import materialize

# One bit of a bigint per salt, so each group's salts fit in a fixed-width bitmask.
_NUM_SALTS = 64

# Maximum number of key hashes to broadcast, at 8 bytes each.
MAX_BROADCAST_HASHES = 2_000_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregations: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key, and add the named group aggregates."""
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    deduped_df = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.min(order_col).alias(order_col),
        *(F.min_by(name, order_col).alias(name) for name in value_cols),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return deduped_df.select(*df.columns, *aggregations)


def mark_duplicates(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the lowest ``id_col`` for the row's key, or null if it is the row's own."""
    salted_df = _with_salt(df, keys, F.col(id_col))
    duplicate_keys_df = (
        salted_df.groupBy("_hash", "_key")
        .agg(
            F.min(id_col).alias(output_col),
            F.count("*").alias("_copies"),
            _salt_bitmask(),
        )
        .filter(F.col("_copies") > 1)
        .select("_hash", _explode_salts(), "_key", output_col)
    )
    marked_df = salted_df.join(duplicate_keys_df, ["_hash", "_salt", "_key"], "left")
    original_id = F.when(F.col(output_col) != F.col(id_col), F.col(output_col))
    return marked_df.select(*df.columns, original_id.alias(output_col))


def drop_existing_keys(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Anti-join ``incoming_df`` to ``existing_df``. Duplicates within ``incoming_df`` are kept.

    A small incoming batch has its key hashes broadcast to filter ``existing_df`` during the scan,
    so that only likely matches are shuffled.
    """
    salted_df = materialize(
        _with_salt(incoming_df, keys, F.monotonically_increasing_id())
    )
    candidates_df = _with_key_hash(existing_df, keys).select("_hash", "_key")
    if salted_df.count() <= max_broadcast_hashes:
        candidates_df = candidates_df.join(
            F.broadcast(salted_df.select("_hash")), "_hash", "left_semi"
        )
    matches_df = (
        salted_df.select("_hash", "_key", "_salt")
        .unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("_hash", "_key")
        .agg(F.bool_or(F.col("_salt").isNull()).alias("_known"), _salt_bitmask())
        .filter("_known")
        .select("_hash", _explode_salts(), "_key")
    )
    return salted_df.join(matches_df, ["_hash", "_salt", "_key"], "left_anti").select(
        *incoming_df.columns
    )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumns({"_hash": F.xxhash64(*keys), "_key": F.struct(*keys)})


def _with_salt(df: DataFrame, keys: Sequence[str], row_id: Column) -> DataFrame:
    return _with_key_hash(df, keys).withColumn(
        "_salt", F.pmod(F.hash(row_id), F.lit(_NUM_SALTS))
    )


def _salt_bitmask() -> Column:
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_salt"))
    return F.bit_or(bit).alias("_salts")


def _explode_salts() -> Column:
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    return F.explode(
        F.filter(all_salts, lambda salt: F.getbit("_salts", salt) == 1)
    ).alias("_salt")
