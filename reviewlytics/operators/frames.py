"""Generic DataFrame transformations shared by the other operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import nested_literal
from reviewlytics.sources.scratch import materialize

MAX_LOOKUP_BYTES = 16 * 2**20

_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 128
_RANKING_SALTS = 256


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in later filters or projections.

    The optimiser inlines a plain ``withColumn`` expression into each filter that references it.
    The output of a generator is never inlined.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def to_local_relation(small_df: DataFrame) -> DataFrame:
    """Collect a DataFrame that is known to be small and embed its rows in the query plan."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_LOOKUP_BYTES,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The table is broadcast if Spark's statistics put it within the limit, and otherwise joined by
    ``join_skewed``. ``how`` must not keep unmatched rows of ``lookup``.
    """
    if (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= max_broadcast_bytes
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_skewed(rows, lookup, keys, how)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    uses: DataFrame | None = None,
    deal_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its frequency.

    ``uses`` optionally supplies the precomputed ``count`` of each key in ``rows``. Only the
    hashes of the 10,000 most frequent keys are broadcast; any other key holds at most a
    ten-thousandth of the rows. A row's salt is a hash of its partition ID and the ``deal_by``
    columns. ``how`` must not keep unmatched rows of ``lookup``.
    """
    uses = rows.groupBy(*keys).count() if uses is None else uses
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    salts_per_hot_key = F.least(
        F.ceil(F.max("count") / _ROWS_PER_SALT), F.lit(4 * num_partitions)
    )
    hot_keys_df = F.broadcast(
        uses.select(key_hash.alias("_hot_key"), "count")
        .filter(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(_MAX_HOT_KEYS)
        .groupBy("_hot_key")
        .agg(salts_per_hot_key.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == F.col("_hot_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salted_df = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *deal_by), num_salts)
    )
    replicated_lookup_df = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``rank_no``.

    Spark applies small limits within each partition before the shuffle, so no single task receives
    all of a skewed group. For larger limits, a first pass over salted groups has the same effect.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salted_keys = [*group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_RANKING_SALTS))]
    for keys in (
        [group_cols] if limit <= pushdown_threshold else [salted_keys, group_cols]
    ):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        df = df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)
    return df


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_col``, avoiding a single-partition sort.

    The rows are range-partitioned and materialised with their position in the partition. Only one
    summary row per partition is collected to compute the offsets from position to row number.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    rows_before = 0
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = rows_before - first_position
        rows_before += row_count
    row_number = (
        F.col("_position")
        + nested_literal(offsets, "array<bigint>")[F.col("_partition")]
    )
    return sorted_df.withColumn(output_col, row_number).drop("_partition", "_position")
