"""NumPy k-means kernels that each task runs on its partition of the sparse vectors.

Two conventions allow all data to be stored in flat arrays:

- Each (group, feature, cluster) triple is encoded as a *cell* ID; see ``CellLayout``. Centroids
  are stored sparsely, as the values of their non-zero cells.
- Every vector gets a leading *constant feature* of weight 1. Its sum over a cluster is the cluster
  size, which is stored in the centroid's cell for that feature.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

CONSTANT_FEATURE = -1

# Squared distances within this tolerance of the minimum are ties, broken by lowest cluster ID.
TIE_TOLERANCE = 1e-9

# Sums within this tolerance of zero are round-off left after subtracting all their terms.
_ROUNDOFF_TOLERANCE = 1e-10

# Matrix products are computed in chunks of about this many entries to bound memory use.
_CHUNK_ENTRIES = 8192

# Parallel arrays of cell IDs and values. Centroid cells are sorted by ascending ID.
Cells = tuple[np.ndarray, np.ndarray]


class CellLayout(NamedTuple):
    """Encodes (group, feature, cluster) as a flat cell ID. Supports arrays and Spark columns."""

    clusters: int
    features: int
    groups: int = 1

    @property
    def size(self) -> int:
        """The maximum number of centroid cells."""
        return self.groups * (self.features + 1) * self.clusters

    def key(self, group, feature):
        """Encode a (group, feature) pair as a key."""
        return group * (self.features + 1) + feature - CONSTANT_FEATURE

    def cell(self, key, cluster):
        """Encode a (key, cluster) pair as a cell ID."""
        return key * self.clusters + cluster

    def split(self, cell, divmod_func=np.divmod):
        """Decode a cell ID into (group, feature, cluster)."""
        key, cluster = divmod_func(cell, self.clusters)
        group, feature_offset = divmod_func(key, self.features + 1)
        return group, feature_offset + CONSTANT_FEATURE, cluster


class Block(NamedTuple):
    """A batch of sparse vectors in a format similar to compressed sparse row (CSR).

    Attributes:
        keys: The distinct ``CellLayout.key`` values of all entries, in ascending order.
        slots: The index into ``keys`` of each entry.
        weights: The weight of each entry.
        starts: The offset of each vector's first entry, which is the constant feature.
    """

    keys: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def pack(
        cls, layout: CellLayout, groups: pa.Array, features: pa.Array, weights: pa.Array
    ):
        """Build a block from Arrow columns of groups, feature indices and weights."""
        sizes = features.value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(sizes) - sizes
        flat_features = np.insert(
            features.flatten().to_numpy(), offsets, CONSTANT_FEATURE
        )
        flat_groups = np.repeat(groups.to_numpy().astype(np.int64), sizes + 1)
        encoded_keys = pa.array(
            layout.key(flat_groups, flat_features)
        ).dictionary_encode()
        keys, slot_map = np.unique(encoded_keys.dictionary, return_inverse=True)
        slots = slot_map.astype(np.int32)[encoded_keys.indices.to_numpy()]
        flat_weights = np.insert(weights.flatten().to_numpy(), offsets, 1.0)
        return cls(keys, slots, flat_weights, offsets + np.arange(len(offsets)))

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_index: int):
        """Deserialise a block from a row written by ``to_row``."""
        buffers = (batch[name][row_index].as_buffer() for name in cls._fields)
        return cls(
            *map(np.frombuffer, buffers, (np.int64, np.int32, np.float64, np.int64))
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialise to one row of binary columns, which Spark caches and returns unparsed."""
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in self._asdict().items()}
        )

    def sizes(self) -> np.ndarray:
        """Return the number of entries in each vector."""
        return np.diff(self.starts, append=len(self.slots))

    def select(self, indices: np.ndarray) -> "Block":
        """Return a block of the vectors at ``indices``, dropping unused keys."""
        sizes = self.sizes()[indices]
        entries = _concat_ranges(self.starts[indices], sizes)
        slots = self.slots[entries]
        is_used = np.zeros(len(self.keys), bool)
        is_used[slots] = True
        slot_map = np.cumsum(is_used, dtype=np.int32) - 1
        return Block(
            self.keys[is_used],
            slot_map[slots],
            self.weights[entries],
            np.cumsum(sizes) - sizes,
        )

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each vector, excluding the constant feature."""
        return np.add.reduceat(self.weights * self.weights, self.starts) - 1.0

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per key, batching vectors of equal size."""
        sizes = self.sizes()
        size_order = np.argsort(sizes)
        size_breaks = np.diff(sizes[size_order])
        chunk_breaks = np.diff(np.cumsum(sizes[size_order]) // _CHUNK_ENTRIES)
        product = np.empty((len(sizes), matrix.shape[1]))
        for batch in np.split(
            size_order, np.flatnonzero(size_breaks + chunk_breaks) + 1
        ):
            entries = self.starts[batch, None] + np.arange(sizes[batch[0]])
            rows = matrix.take(self.slots.take(entries), axis=0)
            product[batch] = (self.weights.take(entries)[:, None] @ rows)[:, 0]
        return product


class CentroidScorer(NamedTuple):
    """Centroids c, transformed so that their product with a vector x is |x - c|^2 - |x|^2.

    Every Python worker holds a copy, so each key is stored once rather than once per cell.

    Attributes:
        keys: The distinct ``CellLayout.key`` values, in ascending order.
        bounds: The offset of each key's first cell, followed by the total number of cells.
        clusters: The cluster ID of each cell.
        values: The value of each cell.
    """

    keys: np.ndarray
    bounds: np.ndarray
    clusters: np.ndarray
    values: np.ndarray


def build_scorer(layout: CellLayout, centroids: Cells) -> CentroidScorer:
    """Convert centroids to a ``CentroidScorer`` for computing distances."""
    cells, values = centroids
    centroid_ids, is_constant = _decode_cells(layout, cells)
    squared_norms = np.bincount(
        centroid_ids, np.where(is_constant, 0.0, values * values)
    )
    coefficients = -2 * values
    coefficients[is_constant] = squared_norms[centroid_ids[is_constant]]
    keys = cells // layout.clusters
    key_offsets = np.flatnonzero(np.diff(keys, prepend=-1))
    return CentroidScorer(
        keys[key_offsets].astype(np.min_scalar_type(layout.size)),
        np.append(key_offsets, len(cells)).astype(np.int32),
        (cells - layout.cell(keys, 0)).astype(np.min_scalar_type(layout.clusters)),
        coefficients,
    )


def distances(layout: CellLayout, block: Block, scorer: CentroidScorer) -> np.ndarray:
    """Return squared distances with shape (vectors, clusters).

    The distance is infinite for clusters that do not exist in the vector's group.
    """
    scores = block.times(_dense_rows(layout, block, scorer))
    return (block.squared_lengths()[:, None] + scores).clip(min=0.0)


def nearest(layout: CellLayout, block: Block, scorer: CentroidScorer) -> np.ndarray:
    """Return the nearest cluster for each vector."""
    return _argmin_with_tolerance(_scores(layout, block, scorer))


def compute_drift_bounds(
    layout: CellLayout, current: Cells, previous: Cells
) -> tuple[float, float]:
    """Return coefficients (a, b) that bound the effect of a centroid update.

    For a vector x, the difference between its squared distances to any two centroids changes by
    at most a + b |x|.
    """

    def compute_squared_norms(cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        centroid_ids, is_constant = _decode_cells(layout, cells)
        squares = np.where(is_constant, 0.0, values * values)
        return np.bincount(centroid_ids, squares, layout.groups * layout.clusters)

    squared_norm_deltas = compute_squared_norms(*current) - compute_squared_norms(
        *previous
    )
    shifts = np.sqrt(
        compute_squared_norms(
            *_merge_sorted_cells(current, (previous[0], -previous[1]))
        )
    )
    return float(np.ptp(squared_norm_deltas)), float(2 * np.sort(shifts)[-2:].sum())


def assign_current_and_previous(
    layout: CellLayout,
    block: Block,
    current: CentroidScorer,
    previous: CentroidScorer,
    drift_bounds: tuple[float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest cluster under the current and previous centroids.

    ``drift_bounds`` comes from ``compute_drift_bounds``. If the margin between a vector's two
    nearest centroids exceeds the bound, its assignment cannot have changed. Only the remaining
    vectors need to be scored against the previous centroids.
    """
    scores = _scores(layout, block, current)
    assignments = _argmin_with_tolerance(scores)
    max_drift = (
        drift_bounds[0]
        + drift_bounds[1] * np.sqrt(block.squared_lengths().max() + TIE_TOLERANCE)
        + 2 * TIE_TOLERANCE
    )
    pruned_counts = (scores > scores.min(axis=0) + max_drift).sum(axis=0)
    ambiguous = np.flatnonzero(pruned_counts < layout.clusters - 1)
    if 2 * len(ambiguous) > len(assignments):
        return assignments, nearest(layout, block, previous)
    old_assignments = assignments.copy()
    if len(ambiguous):
        old_assignments[ambiguous] = nearest(layout, block.select(ambiguous), previous)
    return assignments, old_assignments


def compute_cell_deltas(
    layout: CellLayout,
    block: Block,
    assignments: np.ndarray,
    old_assignments: np.ndarray | None = None,
) -> Cells:
    """Compute the change in each cell's sum when vectors move to the clusters in ``assignments``.

    The sentinel cell ``-1 - group`` holds the number of reassigned vectors in that group.
    """
    if old_assignments is not None:
        reassigned = np.flatnonzero(assignments != old_assignments)
        block, assignments, old_assignments = (
            block.select(reassigned),
            assignments[reassigned],
            old_assignments[reassigned],
        )
    sizes = block.sizes()
    slots = block.slots.astype(np.int64)

    def sum_by_cell(clusters: np.ndarray) -> np.ndarray:
        local_cells = layout.cell(slots, np.repeat(clusters, sizes))
        return np.bincount(
            local_cells, block.weights, len(block.keys) * layout.clusters
        )

    deltas = sum_by_cell(assignments).astype(np.float64, copy=False)
    if old_assignments is not None:
        deltas -= sum_by_cell(old_assignments)
    changed = np.flatnonzero(deltas)
    cells = layout.cell(
        block.keys[changed // layout.clusters], changed % layout.clusters
    )
    vector_groups = block.keys[block.slots[block.starts]] // (layout.features + 1)
    groups, reassigned_counts = np.unique(vector_groups, return_counts=True)
    return np.append(cells, -1 - groups), np.append(deltas[changed], reassigned_counts)


def apply_cell_deltas(
    layout: CellLayout, centroids: Cells, deltas: Cells
) -> tuple[Cells, np.ndarray]:
    """Return the updated centroids and the fraction of vectors reassigned in each group.

    ``deltas`` comes from ``compute_cell_deltas``. Empty clusters keep their previous weights.
    """
    old_cells, old_values = centroids
    old_centroid_ids, old_is_constant = _decode_cells(layout, old_cells)
    old_cluster_sizes = np.bincount(
        old_centroid_ids[old_is_constant], old_values[old_is_constant]
    )
    old_sums = old_values * old_cluster_sizes[old_centroid_ids]
    old_sums[old_is_constant] = old_values[old_is_constant]

    is_sum = deltas[0] >= 0
    cells, sums = _merge_sorted_cells(
        (old_cells, old_sums), _add_up(deltas[0][is_sum], deltas[1][is_sum])
    )
    centroid_ids, is_constant = _decode_cells(layout, cells)
    cluster_sizes = np.bincount(centroid_ids[is_constant], sums[is_constant])
    is_populated = is_constant | (
        (np.abs(sums) > _ROUNDOFF_TOLERANCE) & (cluster_sizes > 0)[centroid_ids]
    )
    means = sums / cluster_sizes.clip(min=1)[centroid_ids]
    means[is_constant] = sums[is_constant]
    in_empty_cluster = ~old_is_constant & (cluster_sizes == 0)[old_centroid_ids]

    group_sizes = np.bincount(
        np.arange(len(cluster_sizes)) // layout.clusters, cluster_sizes, layout.groups
    )
    reassigned_counts = np.bincount(
        -1 - deltas[0][~is_sum], deltas[1][~is_sum], len(group_sizes)
    )
    new_centroids = _merge_sorted_cells(
        (cells[is_populated], means[is_populated]),
        _add_up(old_cells[in_empty_cluster], old_values[in_empty_cluster]),
    )
    return new_centroids, reassigned_counts / group_sizes.clip(min=1)


def fit_sample_centroids(
    layout: CellLayout, block: Block, seed: int, max_iterations: int, tolerance: float
) -> Cells:
    """Run k-means on a small sample of one group to get initial centroids for the full fit."""
    assignments = _seed_clusters(layout, block, seed)
    count_cells = layout.cell(block.keys[0], np.unique(assignments))
    empty_centroids = count_cells, np.zeros(len(count_cells))
    centroids, _ = apply_cell_deltas(
        layout, empty_centroids, compute_cell_deltas(layout, block, assignments)
    )
    for _ in range(max_iterations - 1):
        new_assignments = nearest(layout, block, build_scorer(layout, centroids))
        if np.mean(new_assignments != assignments) <= tolerance:
            break
        centroids, _ = apply_cell_deltas(
            layout,
            centroids,
            compute_cell_deltas(layout, block, new_assignments, assignments),
        )
        assignments = new_assignments
    return centroids


def fit_local_kmeans(
    layout: CellLayout,
    blocks: list[Block],
    start: Cells,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, Cells]:
    """Run k-means on all vectors of one small group and return the assignments and centroids."""
    cells, values = start
    centroids = cells, np.where(_decode_cells(layout, cells)[1], 0.0, values)
    assignments = [None] * len(blocks)
    for iteration in range(max(max_iterations, 1)):
        scorer = build_scorer(layout, centroids)
        new_assignments = [nearest(layout, block, scorer) for block in blocks]
        if (
            iteration
            and np.mean(np.hstack(new_assignments) != np.hstack(assignments))
            <= tolerance
        ):
            break
        deltas = [
            compute_cell_deltas(layout, *args)
            for args in zip(blocks, new_assignments, assignments)
        ]
        centroids, _ = apply_cell_deltas(
            layout, centroids, tuple(map(np.concatenate, zip(*deltas)))
        )
        assignments = new_assignments
    return np.hstack(assignments), centroids


def _seed_clusters(layout: CellLayout, block: Block, seed: int) -> np.ndarray:
    """Assign initial clusters with greedy k-means++. Duplicate vectors yield at most one seed."""
    rng = np.random.default_rng(seed)
    squared_norms = block.squared_lengths()
    ends = block.starts + block.sizes()

    def compute_squared_distances(indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(block.keys), len(indices)))
        for column, vector_index in enumerate(indices):
            entries = slice(block.starts[vector_index] + 1, ends[vector_index])
            matrix[block.slots[entries], column] = block.weights[entries]
        squared_dists = (
            squared_norms[:, None] + squared_norms[indices] - 2 * block.times(matrix)
        )
        return np.where(squared_dists > TIE_TOLERANCE, squared_dists, 0.0)

    assignments = np.zeros(len(squared_norms), dtype=np.int64)
    min_dists = compute_squared_distances(rng.integers(len(squared_norms), size=1))[
        :, 0
    ]
    for cluster in range(1, layout.clusters):
        if not min_dists.any():
            break
        candidates = rng.choice(
            len(min_dists),
            2 + int(np.log(layout.clusters)),
            p=min_dists / min_dists.sum(),
        )
        candidate_dists = np.minimum(
            min_dists[:, None], compute_squared_distances(candidates)
        )
        best_dists = candidate_dists[:, candidate_dists.sum(axis=0).round(6).argmin()]
        assignments[best_dists < min_dists - TIE_TOLERANCE] = cluster
        min_dists = best_dists
    return assignments


def _scores(layout: CellLayout, block: Block, scorer: CentroidScorer) -> np.ndarray:
    """Return the product of the block and the scorer, with shape (clusters, vectors)."""
    return block.times(_dense_rows(layout, block, scorer)).T.copy()


def _argmin_with_tolerance(scores: np.ndarray) -> np.ndarray:
    """Return each vector's first cluster that scores within ``TIE_TOLERANCE`` of the minimum."""
    return (scores <= scores.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)


def _dense_rows(layout: CellLayout, block: Block, scorer: CentroidScorer) -> np.ndarray:
    """Return the scorer's values for the block's keys as a dense (keys, clusters) matrix."""
    keys, bounds, clusters, values = scorer
    key_indices = np.searchsorted(keys, block.keys.astype(keys.dtype)).clip(
        max=len(keys) - 1
    )
    starts = bounds[key_indices]
    counts = np.where(
        keys[key_indices] == block.keys, bounds[key_indices + 1] - starts, 0
    )
    cell_indices = _concat_ranges(starts, counts)
    matrix = np.zeros((len(block.keys), layout.clusters))
    matrix[np.flatnonzero(np.bincount(block.slots[block.starts]))] = np.inf
    flat_indices = np.repeat(np.arange(0, matrix.size, layout.clusters), counts)
    flat_indices += clusters.take(cell_indices)
    matrix.ravel()[flat_indices] = values.take(cell_indices)
    return matrix


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    indices = np.repeat(starts + counts - np.cumsum(counts), counts)
    indices += np.arange(len(indices))
    return indices


def _add_up(cells: np.ndarray, values: np.ndarray) -> Cells:
    """Sum the values per cell, sorted by ascending cell ID."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, values)


def _merge_sorted_cells(base: Cells, updates: Cells) -> Cells:
    """Sum two inputs by cell without re-sorting. Each must have unique, ascending cell IDs."""
    positions = np.searchsorted(base[0], updates[0])
    is_matched = base[0].take(positions, mode="clip") == updates[0]
    values = base[1].copy()
    values[positions[is_matched]] += updates[1][is_matched]
    if is_matched.all():
        return base[0], values
    insert_at = positions[~is_matched]
    return np.insert(base[0], insert_at, updates[0][~is_matched]), np.insert(
        values, insert_at, updates[1][~is_matched]
    )


def _decode_cells(
    layout: CellLayout, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid IDs and constant-feature mask for cell IDs in ascending order."""
    groups = np.arange(layout.groups + 1)
    constant_cells = layout.cell(layout.key(groups, CONSTANT_FEATURE), 0)
    starts, ends = np.searchsorted(
        cells, [constant_cells, constant_cells + layout.clusters]
    )
    is_constant = np.zeros(len(cells), bool)
    is_constant[_concat_ranges(starts, ends - starts)] = True
    centroid_ids = cells - cells // layout.clusters * layout.clusters
    if layout.groups > 1:
        centroid_ids += np.repeat(groups[:-1] * layout.clusters, np.diff(starts))
    return centroid_ids, is_constant


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
