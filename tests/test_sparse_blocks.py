"""Tests for the memory usage and computations of a single clustering task."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reviewlytics.operators import sparse_blocks
from reviewlytics.operators.sparse_blocks import Block, CellLayout
from tests import dense


def make_block(layout: CellLayout, features: np.ndarray, weights: np.ndarray) -> Block:
    groups = pa.array(np.zeros(len(features), np.int32))
    return Block.pack(layout, groups, pa.array(list(features)), pa.array(list(weights)))


def test_scorer_uses_under_ten_bytes_per_centroid_weight():
    layout = CellLayout(20, 1000)

    scorer = sparse_blocks.build_scorer(
        layout, (np.arange(layout.size), np.ones(layout.size))
    )

    assert sum(array.nbytes for array in scorer) < 10 * layout.size


def test_cell_deltas_allocate_only_for_features_of_reassigned_vectors():
    layout = CellLayout(20, 100_000)
    features = np.arange(100_000).reshape(-1, 2)
    block = make_block(layout, features, np.full(features.shape, 0.5))
    previous, current = np.zeros((2, len(features)), np.int64)
    current[0] = 3

    tracemalloc.start()
    try:
        cells, deltas = sparse_blocks.compute_cell_deltas(
            layout, block, current, previous
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert dict(zip(cells, deltas)) == {
        0: -1,
        3: 1,
        20: -0.5,
        23: 0.5,
        40: -0.5,
        43: 0.5,
        -1: 1,
    }
    assert peak_bytes < 2 * layout.size


@pytest.mark.parametrize(
    ("step", "most_measured"), [(0.0, 0), (0.003, 500), (1.0, 2000)]
)
def test_only_vectors_near_cluster_boundary_are_rescored(
    monkeypatch, step, most_measured
):
    rng = np.random.default_rng(0)
    layout = CellLayout(4, 6)
    points = rng.random((2000, 6))
    previous = rng.random((4, 6))
    current = previous + step * rng.normal(size=previous.shape)
    block = make_block(layout, np.tile(np.arange(6), (len(points), 1)), points)
    cells = [
        (np.arange(layout.size), np.append(np.ones(4), c.T))
        for c in (current, previous)
    ]
    scorers = [
        sparse_blocks.build_scorer(layout, centroid_cells) for centroid_cells in cells
    ]
    original_nearest = sparse_blocks.nearest
    rescored_counts = []

    def nearest_spy(layout, block, scorer):
        rescored_counts.append(len(block.starts))
        return original_nearest(layout, block, scorer)

    monkeypatch.setattr(sparse_blocks, "nearest", nearest_spy)
    drift = sparse_blocks.compute_drift_bounds(layout, *cells)
    actual = sparse_blocks.assign_current_and_previous(layout, block, *scorers, drift)

    np.testing.assert_array_equal(
        actual, [dense.nearest(points, c) for c in (current, previous)]
    )
    assert sum(rescored_counts) <= most_measured
