"""Sparse centroids, and the distances from sparse vectors to them.

A vector is a row with ``features`` and ``weights`` arrays and a zero-based ``group`` that selects
its set of centroids. Centroids within ``MAX_BROADCAST_CELLS`` are broadcast, so computing
distances needs no shuffle. Larger ones stay in a DataFrame that is joined on feature.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import bind, nested_literal
from reviewlytics.functions.numbers import total
from reviewlytics.functions.vectors import explode_vector, squared_length
from reviewlytics.operators import sparse_blocks
from reviewlytics.operators.frames import join_lookup
from reviewlytics.operators.sparse_blocks import (
    CONSTANT_FEATURE,
    TIE_TOLERANCE,
    Block,
    Cells,
    CellLayout,
)
from reviewlytics.sources.scratch import drop_materialized, materialize

VECTOR_COLUMNS = ("group", "features", "weights")
CELL_SCHEMA = "cell bigint, value double"

# Maximum number of non-zero centroid weights to broadcast, at 16 bytes each.
MAX_BROADCAST_CELLS = 12_000_000

_CELLS_PER_ROW = 20_000


class Centroids:
    """Up to ``layout.clusters`` centroids per group, stored as one value per non-zero cell.

    Each centroid has a cell for the constant feature, which holds its member count.
    """

    def __init__(
        self, spark: SparkSession, layout: CellLayout, cells: Cells | DataFrame
    ):
        self.spark = spark
        self.layout = layout
        self.cells = cells

    @classmethod
    def from_cells(
        cls,
        cells_df: DataFrame,
        layout: CellLayout,
        max_cells: int = MAX_BROADCAST_CELLS,
    ) -> "Centroids":
        """Build centroids from ``(cell, value)`` rows, collected for broadcast if small enough."""
        if layout.size > max_cells:
            cells_df = materialize(cells_df)
            if cells_df.count() > max_cells:
                return cls(cells_df.sparkSession, layout, cells_df)
        cell_ids, values = (
            column.to_numpy() for column in cells_df.toArrow().sort_by("cell").columns
        )
        return cls(cells_df.sparkSession, layout, (cell_ids, values))

    @classmethod
    def from_weights(
        cls,
        weights_df: DataFrame,
        layout: CellLayout,
        max_cells: int = MAX_BROADCAST_CELLS,
    ) -> "Centroids":
        """Build centroids from rows with the schema of ``table``."""
        key = layout.key(F.col("group").cast("bigint"), F.col("feature"))
        cells_df = weights_df.select(
            layout.cell(key, F.col("cluster")).alias("cell"),
            F.col("weight").alias("value"),
        )
        return cls.from_cells(cells_df, layout, max_cells)

    @property
    def is_small(self) -> bool:
        """Whether the centroids are held in driver memory and broadcast."""
        return not isinstance(self.cells, DataFrame)

    @property
    def is_empty(self) -> bool:
        """Whether there are no centroids."""
        return self.is_small and len(self.cells[0]) == 0

    @cached_property
    def table(self) -> DataFrame:
        """``(group, feature, cluster, weight)`` rows, including the constant feature."""
        cells_df = (
            _cells_to_dataframe(self.spark, self.cells) if self.is_small else self.cells
        )
        index_cols = self.layout.split(F.col("cell"), _divmod)
        return cells_df.select(*(col.cast("int") for col in index_cols), "value").toDF(
            "group", "feature", "cluster", "weight"
        )

    @cached_property
    def scorer(self) -> Broadcast:
        """The broadcast result of ``sparse_blocks.build_scorer``, for in-memory centroids."""
        # Use a plain tuple so executors can deserialise it without this package.
        arrays = tuple(sparse_blocks.build_scorer(self.layout, self.cells))
        return self.spark.sparkContext.broadcast(arrays)

    def release(self) -> None:
        """Unpersist the broadcast, or drop the scratch table, once it is no longer needed."""
        if not self.is_small:
            drop_materialized(self.cells)
        elif "scorer" in vars(self):
            self.scorer.unpersist()

    def updated(self, other: "Centroids", is_updated: np.ndarray) -> "Centroids":
        """Return centroids with the groups flagged in ``is_updated`` replaced from ``other``."""
        if is_updated.all():
            return other
        sources = (self, ~is_updated), (other, is_updated)
        if self.is_small and other.is_small:
            cell_masks = [
                mask[self.layout.split(source.cells[0])[0]] for source, mask in sources
            ]
            selected = np.concatenate(cell_masks)
            cell_ids, values = (
                np.concatenate(parts)[selected]
                for parts in zip(self.cells, other.cells)
            )
            order = np.argsort(cell_ids, kind="stable")
            return Centroids(self.spark, self.layout, (cell_ids[order], values[order]))
        unchanged_df, updated_df = (
            source.table.filter(
                nested_literal(mask.tolist(), "array<boolean>")[F.col("group")]
            )
            for source, mask in sources
        )
        return Centroids.from_weights(
            unchanged_df.union(updated_df), self.layout, max_cells=0
        )

    def summary(self) -> DataFrame:
        """Return ``(group, cluster, member_count, squared_length)`` for each centroid."""
        weight = F.col("weight")
        is_constant = F.col("feature") == CONSTANT_FEATURE
        return self.table.groupBy("group", "cluster").agg(
            total(weight, is_constant).cast("bigint").alias("member_count"),
            total(weight * weight, ~is_constant).alias("squared_length"),
        )

    def measure(self, vectors_df: DataFrame, key: str = "seq") -> DataFrame:
        """Add ``distances``: the squared distance to each centroid, or infinity if it is absent."""
        if self.is_empty:
            return vectors_df.filter(F.lit(False)).withColumn(
                "distances", F.array(F.lit(0.0))
            )
        if self.is_small:
            return self._measure_in_tasks(vectors_df)
        return self._measure_by_join(vectors_df, key)

    def assign(self, vectors_df: DataFrame, key: str = "seq") -> DataFrame:
        """Add the nearest ``cluster`` (lowest index on ties) and its squared ``distance``."""
        is_nearest = bind(
            F.array_min("distances") + TIE_TOLERANCE,
            lambda threshold: F.transform(
                "distances", lambda distance: distance <= threshold
            ),
        )
        assigned_df = self.measure(vectors_df, key).withColumn(
            "cluster", (F.array_position(is_nearest, True) - 1).cast("int")
        )
        return assigned_df.withColumn("distance", F.get("distances", "cluster")).drop(
            "distances"
        )

    def _measure_in_tasks(self, vectors_df: DataFrame) -> DataFrame:
        layout, scorer = self.layout, self.scorer

        @F.arrow_udf("array<double>")
        def distances(
            groups: pa.Array, features: pa.Array, weights: pa.Array
        ) -> pa.Array:
            block = Block.pack(layout, groups, features, weights)
            squared_distances = sparse_blocks.distances(
                layout, block, scorer.value
            ).ravel()
            offsets = np.arange(
                0, len(squared_distances) + 1, layout.clusters, dtype=np.int32
            )
            return pa.ListArray.from_arrays(offsets, squared_distances)

        return vectors_df.withColumn("distances", distances(*VECTOR_COLUMNS))

    def _measure_by_join(self, vectors_df: DataFrame, key: str) -> DataFrame:
        """Compute distances from dot products, by joining on feature and summing per vector."""
        clusters = range(self.layout.clusters)

        def pivot_by_cluster(name: str) -> Column:
            values = (
                F.max(F.when(F.col("cluster") == n, F.col(name))) for n in clusters
            )
            return F.array(*values)

        weights_df = self.table.groupBy("group", "feature").agg(
            pivot_by_cluster("weight").alias("row")
        )
        norms_df = (
            self.summary()
            .groupBy("group")
            .agg(pivot_by_cluster("squared_length").alias("sizes"))
        )
        dot_products = (F.sum(F.col("weight") * F.col("row")[n]) for n in clusters)
        exploded_df = vectors_df.select(
            key, "group", explode_vector(F.col("features"), F.col("weights"))
        )
        dots_df = (
            join_lookup(exploded_df, materialize(weights_df), ["group", "feature"])
            .groupBy(key)
            .agg(F.array(*dot_products).alias("dots"))
        )

        def squared_distance(sq_norm: Column, n: int) -> Column:
            squared = (
                sq_norm
                + F.col("sizes")[n]
                - 2 * F.coalesce(F.col("dots")[n], F.lit(0.0))
            )
            return F.greatest(F.coalesce(squared, F.lit(float("inf"))), F.lit(0.0))

        vector_sq_norm = squared_length(F.col("weights"))
        distances = bind(
            vector_sq_norm,
            lambda x: F.array(*(squared_distance(x, n) for n in clusters)),
        )
        joined_df = join_lookup(
            vectors_df.join(dots_df, key, "left"), materialize(norms_df), ["group"]
        )
        return joined_df.select(*vectors_df.columns, distances.alias("distances"))


def cluster_means(assigned_df: DataFrame) -> DataFrame:
    """Return the mean vector of each non-empty cluster, in the format of ``Centroids.table``.

    ``review_count`` is the number of members with the feature, ``member_count`` the cluster size.
    """
    with_constant = explode_vector(
        F.array_prepend("features", CONSTANT_FEATURE), F.array_prepend("weights", 1.0)
    )
    sums_df = materialize(
        assigned_df.select("group", "cluster", with_constant)
        .groupBy("group", "cluster", "feature")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("review_count"))
    )
    is_constant = F.col("feature") == CONSTANT_FEATURE
    weight = F.col("weight")
    member_counts_df = sums_df.filter(is_constant).select(
        "group", "cluster", F.col("review_count").alias("member_count")
    )
    mean = F.when(is_constant, weight).otherwise(weight / F.col("member_count"))
    return join_lookup(sums_df, member_counts_df, ["group", "cluster"]).withColumn(
        "weight", mean
    )


def _cells_to_dataframe(spark: SparkSession, cells: Cells) -> DataFrame:
    """Convert in-memory cells to a DataFrame, sent as array chunks and exploded on executors."""
    num_cells = len(cells[0])
    offsets = np.append(np.arange(0, num_cells, _CELLS_PER_ROW), num_cells).astype(
        np.int32
    )
    chunks = [pa.ListArray.from_arrays(offsets, part) for part in cells]
    chunks_df = spark.createDataFrame(pa.table(chunks, ["cell", "value"]))
    return chunks_df.select(F.inline(F.arrays_zip("cell", "value")))


def _divmod(number: Column, divisor: int) -> tuple[Column, Column]:
    return F.call_function("div", number, F.lit(divisor)), number % divisor
