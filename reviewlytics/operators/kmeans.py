"""K-means over sparse vectors, fitting either a single model or one model per group.

Spark ML's estimator cannot start from given centroids or fit several groups at once, broadcasts
dense centroids regardless of vocabulary size, and initialises differently when the partitioning
changes. Here each iteration is one pass over all vectors in their existing partitions, so group
skew does not matter, and tasks emit only the sums of the vectors that changed cluster.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import nested_literal
from reviewlytics.functions.numbers import total
from reviewlytics.operators import sparse_blocks
from reviewlytics.operators.centroids import (
    CELL_SCHEMA,
    MAX_BROADCAST_CELLS,
    VECTOR_COLUMNS,
    Centroids,
    cluster_means,
)
from reviewlytics.operators.frames import join_lookup, top_per_group, union_all
from reviewlytics.operators.sparse_blocks import (
    CONSTANT_FEATURE,
    Block,
    Cells,
    CellLayout,
)
from reviewlytics.session import run_concurrently, small_batches
from reviewlytics.sources.scratch import drop_materialized, materialize, scratch_scope

# Random strata per group. The initialisation sample takes k vectors from each.
_STRATA = 500

_BLOCK_BYTES = 8 * 2**20
_ENTRY_BYTES = 12

# A group with at most this many vector entries is fitted in a single task.
MAX_TASK_ENTRIES = 4_000_000

# Larger groups are fitted together in batches of about this many entries, a few batches at a time.
_PORTION_ENTRIES = 16_000_000
_MAX_CONCURRENT_BATCHES = 4
_PARTITION_ENTRIES = 2_000_000

_RESULT_SCHEMA = "group int, cluster int, seq bigint, feature int, weight double"

# One iteration. Takes the current centroids and the previous ones, if any. Returns the cluster
# means under the current centroids, and the fraction of each group that changed cluster.
Step = Callable[[Centroids, Centroids | None], tuple[Centroids, np.ndarray]]


class _BroadcastLimitExceeded(Exception):
    """Raised when the centroids grow too large to broadcast, so the fit restarts using joins."""


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means fit.

    Attributes:
        assigner: The centroids used to assign each vector to its nearest cluster.
        means: The cluster means under that assignment. An empty cluster keeps its centroid.
        iterations: The number of update and reassignment iterations run.
    """

    assigner: Centroids
    means: Centroids
    iterations: int


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm with squared Euclidean distance.

    Its methods take materialised ``(seq, group, features, weights)`` rows, and ``num_features``,
    the vector dimension.

    Attributes:
        k: Clusters per group. A group with fewer distinct vectors gets one cluster for each.
        max_iterations: Maximum number of iterations.
        tolerance: A group converges once at most this fraction of its vectors would change cluster.
        seed: Random seed. Initialisation depends on this and the vector values, not on row order.
        max_cells: Maximum number of non-zero centroid weights to broadcast.
        max_task_entries: Maximum number of vector entries in a group fitted in a single task.
    """

    k: int = 10
    max_iterations: int = 100
    tolerance: float = 0.002
    seed: int = 42
    max_cells: int = MAX_BROADCAST_CELLS
    max_task_entries: int = MAX_TASK_ENTRIES

    def fit(
        self, vectors: DataFrame, num_features: int, sample: DataFrame | None = None
    ) -> Clustering:
        """Cluster all vectors of a single group.

        A small sample, which several fits may share, is clustered only to initialise the centroids.
        """
        sample = self.draw_sample(vectors) if sample is None else sample
        return self.refine(
            vectors, self._start(sample, CellLayout(self.k, num_features))
        )

    def refine(self, vectors: DataFrame, initial: Centroids) -> Clustering:
        """Run k-means from the ``initial`` centroids, preserving their cluster ids."""
        if initial.is_empty:
            return Clustering(initial, initial, 0)
        step_args = vectors, initial.layout, self.max_cells
        if initial.is_small:
            may_outgrow = not self._stays_small(vectors, initial)
            with suppress(_BroadcastLimitExceeded):
                return self._iterate(_broadcast_steps(*step_args, may_outgrow), initial)
        return self._iterate(_join_steps(*step_args), initial)

    def _iterate(
        self, step_context: AbstractContextManager[Step], initial: Centroids
    ) -> Clustering:
        with step_context as step:
            previous, current = initial, step(initial, None)[0]
            iterations = 1
            while iterations < self.max_iterations:
                next_centroids, reassignment_rates = step(current, previous)
                unconverged = reassignment_rates > self.tolerance
                if not unconverged.any():
                    next_centroids.release()
                    break
                release_candidates = {previous, current, next_centroids}
                previous = previous.updated(current, unconverged)
                current = current.updated(next_centroids, unconverged)
                for centroids in release_candidates - {initial, previous, current}:
                    centroids.release()
                iterations += 1
        return Clustering(previous, current, iterations)

    def fit_groups(
        self, vectors: DataFrame, num_features: int, num_groups: int
    ) -> Clustering:
        """Fit one model per group, sharing each pass over the data between all groups.

        A group's initialisation and convergence depend only on its own vectors. Its clusters are
        independent of the other groups, the partitioning and the number of cores.
        """
        layout = CellLayout(self.k, num_features, num_groups)
        return self.refine(vectors, self._start(self.draw_sample(vectors), layout))

    def cluster_groups(
        self, vectors: DataFrame, num_features: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the same clusters as ``fit_groups`` without holding all centroids at once.

        Each small group is fitted entirely in a single task. Larger groups stay distributed and
        are passed to ``fit_groups`` in batches.

        Returns ``(seq, group, cluster)`` rows, and the means in the ``Centroids.table`` schema.
        """
        entry_count = F.sum(F.size("features") + 1).alias("entries")
        group_sizes = vectors.groupBy("group").agg(entry_count)
        large_groups = dict(
            group_sizes.filter(F.col("entries") > self.max_task_entries).collect()
        )
        vectors = vectors.select("seq", *VECTOR_COLUMNS)
        small_group_vectors = vectors.filter(~F.col("group").isin(list(large_groups)))
        jobs = [partial(self._fit_in_tasks, small_group_vectors, num_features)]
        jobs += [
            partial(self._fit_portion, vectors, num_features, batch)
            for batch in _batch_groups(large_groups)
        ]
        assignments, means = zip(
            *run_concurrently(
                vectors.sparkSession, *jobs, at_most=_MAX_CONCURRENT_BATCHES
            )
        )
        return union_all(assignments), union_all(means)

    def draw_sample(self, vectors: DataFrame) -> DataFrame:
        """Sample distinct vectors from each group, weighted by how often they occur."""
        rounded_weights = F.col("weights").cast("array<float>")
        fingerprint = F.xxhash64(F.lit(self.seed), "features", rounded_weights).alias(
            "fingerprint"
        )
        distinct_vectors = vectors.groupBy("group", fingerprint).agg(
            F.min("seq").alias("seq"), F.count("*").alias("copies")
        )
        uniform = (F.shiftrightunsigned("fingerprint", 12) + 0.5) / 2.0**52
        sort_keys = [-F.log(uniform) / F.col("copies"), F.col("fingerprint")]
        stratified = distinct_vectors.withColumn(
            "stratum", F.pmod("fingerprint", F.lit(_STRATA))
        )
        sampled = top_per_group(stratified, ["group", "stratum"], sort_keys, self.k)
        sample_keys = materialize(sampled.select("seq", "fingerprint"))
        return join_lookup(vectors.select("seq", *VECTOR_COLUMNS), sample_keys, ["seq"])

    def _start(self, sample: DataFrame, layout: CellLayout) -> Centroids:
        init_centroids = self._starter(layout)

        def init_group(group_sample: pa.Table) -> pa.Table:
            return pa.table(init_centroids(group_sample), ["cell", "value"])

        cells = sample.groupBy("group").applyInArrow(init_group, CELL_SCHEMA)
        return Centroids.from_cells(cells, layout, self.max_cells)

    def _starter(self, layout: CellLayout) -> Callable[[pa.Table], Cells]:
        """Return an executor-side function that fits initial centroids to one group's sample."""
        fit_args = self.seed, self.max_iterations, self.tolerance

        def init_centroids(sample: pa.Table) -> Cells:
            ordered = sample.sort_by("fingerprint")
            block = Block.pack(
                layout, *(ordered[name].combine_chunks() for name in VECTOR_COLUMNS)
            )
            return sparse_blocks.fit_sample_centroids(layout, block, *fit_args)

        return init_centroids

    def _fit_in_tasks(
        self, vectors: DataFrame, num_features: int
    ) -> tuple[DataFrame, DataFrame]:
        layout = CellLayout(self.k, num_features)
        stop_criteria = (self.max_iterations, self.tolerance)
        init_centroids = self._starter(layout)
        to_blocks = _build_block_packer(layout)

        def fit_group(
            key: tuple, group_vectors: pa.Table, sample: pa.Table
        ) -> pa.Table:
            blocks = list(to_blocks(group_vectors.select(VECTOR_COLUMNS).to_batches()))
            clusters, means = sparse_blocks.fit_local_kmeans(
                layout, blocks, init_centroids(sample), *stop_criteria
            )
            _, feature, cluster = (
                part.astype(np.int32) for part in layout.split(means[0])
            )
            tables = [
                pa.table(
                    {"cluster": clusters.astype(np.int32), "seq": group_vectors["seq"]}
                ),
                pa.table({"cluster": cluster, "feature": feature, "weight": means[1]}),
            ]
            combined = pa.concat_tables(tables, promote_options="default")
            return combined.add_column(0, "group", pa.repeat(key[0], len(combined)))

        def isolate_groups(df: DataFrame) -> GroupedData:
            return df.withColumns({"owner": F.col("group"), "group": F.lit(0)}).groupBy(
                "owner"
            )

        cogrouped = isolate_groups(vectors).cogroup(
            isolate_groups(materialize(self.draw_sample(vectors)))
        )
        result = materialize(cogrouped.applyInArrow(fit_group, _RESULT_SCHEMA))
        is_assignment = F.col("feature").isNull()
        return (
            result.filter(is_assignment).select("seq", "group", "cluster"),
            result.filter(~is_assignment).select(
                "group", "feature", "cluster", "weight"
            ),
        )

    def _fit_portion(
        self, vectors: DataFrame, num_features: int, entry_counts: dict[int, int]
    ) -> tuple[DataFrame, DataFrame]:
        group_ids = nested_literal(list(entry_counts), "array<int>")
        group = F.col("group")
        group_index = (F.array_position(group_ids, group) - 1).cast("int")
        reindexed = vectors.filter(group.isin(list(entry_counts))).withColumn(
            "group", group_index
        )
        num_partitions = sum(entry_counts.values()) // _PARTITION_ENTRIES + 1
        with scratch_scope() as scope:
            batch_vectors = materialize(reindexed.repartition(num_partitions, "seq"))
            clustering = self.fit_groups(batch_vectors, num_features, len(entry_counts))
            assigned = clustering.assigner.assign(batch_vectors).select(
                "seq", "group", "cluster"
            )
            assignments, means = (
                materialize(df.withColumn("group", group_ids[group]))
                for df in (assigned, clustering.means.table)
            )
            clustering.assigner.release()
            clustering.means.release()
            scope.keep(assignments, means)
        return assignments, means

    def _stays_small(self, vectors: DataFrame, initial: Centroids) -> bool:
        """Return whether the centroids fit the broadcast limit under every possible assignment."""
        layout, cells = initial.layout, initial.cells[0]
        if layout.size <= self.max_cells:
            return True
        feature_counts = (
            vectors.select("group", F.explode("features"))
            .groupBy("group", "col")
            .count()
        )
        max_nonzero = feature_counts.agg(
            total(F.least("count", F.lit(layout.clusters)))
        ).first()[0]
        return max_nonzero + len(cells) <= self.max_cells


def _batch_groups(entry_counts: dict[int, int]) -> list[dict[int, int]]:
    """Split groups, largest first, into batches of about ``_PORTION_ENTRIES`` entries."""
    batches: list[dict[int, int]] = []
    for group in sorted(entry_counts, key=lambda group: (-entry_counts[group], group)):
        if (
            not batches
            or sum(batches[-1].values()) + entry_counts[group] > _PORTION_ENTRIES
        ):
            batches.append({})
        batches[-1][group] = entry_counts[group]
    return batches


@contextmanager
def _broadcast_steps(
    vectors: DataFrame, layout: CellLayout, max_cells: int, may_outgrow: bool
) -> Iterator[Step]:
    """Yield a step function that broadcasts the centroids to cached vector blocks.

    Tasks are stateless: they recompute a vector's previous cluster from the previous centroids.
    If the centroids ``may_outgrow`` the limit, the deltas are counted before they are collected.
    """

    def step(
        current: Centroids, previous: Centroids | None
    ) -> tuple[Centroids, np.ndarray]:
        current_scorer = current.scorer
        previous_scorer = previous and previous.scorer
        drift = previous and sparse_blocks.compute_drift_bounds(
            layout, current.cells, previous.cells
        )

        def assign_clusters(block: Block) -> tuple[np.ndarray, np.ndarray | None]:
            if previous_scorer is None:
                return sparse_blocks.nearest(layout, block, current_scorer.value), None
            scorers = current_scorer.value, previous_scorer.value
            return sparse_blocks.assign_current_and_previous(
                layout, block, *scorers, drift
            )

        def compute_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    block = Block.from_row(batch, row_index)
                    block_deltas = sparse_blocks.compute_cell_deltas(
                        layout, block, *assign_clusters(block)
                    )
                    yield pa.record_batch(list(block_deltas), ["cell", "value"])

        deltas = blocks.mapInArrow(compute_deltas, CELL_SCHEMA)
        if max_deltas > max_cells:
            deltas = deltas.groupBy("cell").agg(F.sum("value").alias("value"))
        with scratch_scope():
            if may_outgrow:
                deltas = materialize(deltas)
                if deltas.count() > max_cells:
                    raise _BroadcastLimitExceeded
            collected_deltas = tuple(
                column.to_numpy() for column in deltas.toArrow().columns
            )
        cells, values = current.cells
        if not previous:
            # The first pass adds every vector, so treat the initial clusters as empty.
            values = np.where(layout.split(cells)[1] == CONSTANT_FEATURE, 0.0, values)
        means, reassignment_rates = sparse_blocks.apply_cell_deltas(
            layout, (cells, values), collected_deltas
        )
        if len(means[0]) > max_cells:
            raise _BroadcastLimitExceeded
        return Centroids(current.spark, layout, means), reassignment_rates

    with cached_blocks(vectors, layout) as blocks:
        max_block_deltas = F.least(
            F.length("keys") / 8 * layout.clusters, F.length("weights") / 8 * 2
        )
        max_deltas = blocks.agg(total(max_block_deltas)).first()[0]
        yield step


@contextmanager
def _join_steps(
    vectors: DataFrame, layout: CellLayout, max_cells: int
) -> Iterator[Step]:
    """Yield a step function that joins against a centroid table of any size."""
    assignments: list[DataFrame] = []

    def step(
        current: Centroids, previous: Centroids | None
    ) -> tuple[Centroids, np.ndarray]:
        with scratch_scope() as scope:
            assigned = materialize(
                current.assign(vectors.select("seq", *VECTOR_COLUMNS))
            )
            reassignment_rates = np.ones(layout.groups)
            if previous:
                reassignment_rates = _reassignment_rates(
                    assigned, assignments[0], layout.groups
                )

            means = cluster_means(assigned).select(*current.table.columns)
            is_constant = F.col("feature") == CONSTANT_FEATURE
            empty_clusters = current.table.join(
                means.filter(is_constant), ["group", "cluster"], "left_anti"
            )
            retained = empty_clusters.withColumn(
                "weight", F.when(is_constant, 0.0).otherwise(F.col("weight"))
            )
            next_centroids = Centroids.from_weights(
                means.unionByName(retained), layout, max_cells
            )
            scope.keep(assigned, next_centroids.cells)
        drop_materialized(*assignments)
        assignments[:] = [assigned]
        return next_centroids, reassignment_rates

    try:
        yield step
    finally:
        drop_materialized(*assignments)


def _reassignment_rates(
    current: DataFrame, previous: DataFrame, num_groups: int
) -> np.ndarray:
    joined = current.join(
        previous.select("seq", F.col("cluster").alias("earlier")), "seq"
    )
    is_reassigned = (F.col("cluster") != F.col("earlier")).cast("int")
    rates = dict(joined.groupBy("group").agg(F.avg(is_reassigned)).collect())
    return np.array([rates.get(group, 0.0) for group in range(num_groups)])


@contextmanager
def cached_blocks(vectors: DataFrame, layout: CellLayout) -> Iterator[DataFrame]:
    """Cache ``pack_blocks`` output for repeated passes, sending workers one block at a time."""
    blocks = pack_blocks(vectors, layout).persist()
    try:
        with small_batches(vectors.sparkSession):
            yield blocks
    finally:
        blocks.unpersist()


def pack_blocks(vectors: DataFrame, layout: CellLayout) -> DataFrame:
    """Pack the vectors into ``Block.to_row`` rows of about ``_BLOCK_BYTES`` each."""
    to_blocks = _build_block_packer(layout)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(Block.to_row, to_blocks(batches))

    schema = ", ".join(f"{name} binary" for name in Block._fields)
    return vectors.select(*VECTOR_COLUMNS).mapInArrow(pack_partition, schema)


def _build_block_packer(
    layout: CellLayout,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]:
    """Return an executor-side function packing any size of ``VECTOR_COLUMNS`` batch into blocks."""

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        buffer, free_bytes = [], _BLOCK_BYTES
        for batch in batches:
            end_offsets = (
                np.cumsum(batch["features"].value_lengths().to_numpy() + 1)
                * _ENTRY_BYTES
            )
            while len(batch):
                num_rows = min(
                    int(np.searchsorted(end_offsets, free_bytes)) + 1, len(batch)
                )
                buffer.append(batch[:num_rows])
                used_bytes = end_offsets[num_rows - 1]
                batch = batch[num_rows:]
                end_offsets = end_offsets[num_rows:] - used_bytes
                free_bytes = free_bytes - used_bytes
                if free_bytes <= 0:
                    yield Block.pack(layout, *pa.concat_batches(buffer).columns)
                    buffer, free_bytes = [], _BLOCK_BYTES
        if buffer:
            yield Block.pack(layout, *pa.concat_batches(buffer).columns)

    return to_blocks
