"""Tests for broadcast and join-based k-means against a dense reference implementation."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reviewlytics.operators.centroids import (
    MAX_BROADCAST_CELLS,
    Centroids,
    cluster_means,
)
from reviewlytics.operators.kmeans import KMeans, cached_blocks, pack_blocks
from reviewlytics.operators.sparse_blocks import CONSTANT_FEATURE, CellLayout
from reviewlytics.sources.scratch import materialize
from tests import dense
from tests.support import rows, table

NUM_FEATURES = 12

parametrize_broadcast_and_join = pytest.mark.parametrize(
    "max_cells", [MAX_BROADCAST_CELLS, 0], ids=["broadcast", "join"]
)


def random_points(count: int, seed: int = 0) -> np.ndarray:
    """Generate random sparse points, including zero vectors and duplicates."""
    rng = np.random.default_rng(seed)
    points = rng.random((count, NUM_FEATURES)) * (
        rng.random((count, NUM_FEATURES)) < 0.25
    )
    points[:2], points[2:5] = 0.0, points[5]
    return points


def make_vectors_df(spark, points: np.ndarray, group_ids=None, partitions: int = 3):
    records = [
        (
            seq,
            group_ids[seq] if group_ids else 0,
            np.flatnonzero(p).tolist(),
            p[p != 0].tolist(),
        )
        for seq, p in enumerate(points)
    ]
    schema = "seq bigint, group int, features array<int>, weights array<double>"
    return materialize(table(spark, schema, records).repartition(partitions))


def make_centroids(spark, points: np.ndarray, max_cells: int) -> Centroids:
    weight_rows = [(0, int(f), int(c), points[c, f]) for c, f in zip(*points.nonzero())]
    constant_rows = [
        (0, CONSTANT_FEATURE, cluster, 0.0) for cluster in range(len(points))
    ]
    weights_df = table(
        spark,
        "group int, feature int, cluster int, weight double",
        weight_rows + constant_rows,
    )
    return Centroids.from_weights(
        weights_df, CellLayout(len(points), NUM_FEATURES), max_cells
    )


def collect_cluster_ids(assignments_df) -> np.ndarray:
    return np.array([cluster for _, cluster in rows(assignments_df, "seq", "cluster")])


@parametrize_broadcast_and_join
def test_distances_match_reference_and_ties_use_lowest_cluster_id(spark, max_cells):
    points = random_points(40)
    initial_centroids = points[[7, 0, 7, 9]]
    centroids = make_centroids(spark, initial_centroids, max_cells)
    vectors_df = make_vectors_df(spark, points)

    squared_distances = [
        distances
        for _, distances in rows(centroids.measure(vectors_df), "seq", "distances")
    ]

    assert centroids.is_small == bool(max_cells)
    np.testing.assert_allclose(
        squared_distances,
        dense.squared_distances(points, initial_centroids),
        atol=1e-12,
    )
    assert (
        collect_cluster_ids(centroids.assign(vectors_df))
        == dense.nearest(points, initial_centroids)
    ).all()


@parametrize_broadcast_and_join
def test_refine_matches_lloyd_and_preserves_empty_cluster_centroid(spark, max_cells):
    points = random_points(30)
    initial_centroids = np.vstack([points[[6, 7, 8]], np.full(NUM_FEATURES, 9.0)])
    vectors_df = make_vectors_df(spark, points)

    kmeans = KMeans(tolerance=0.0, max_cells=max_cells)
    result = kmeans.refine(
        vectors_df, make_centroids(spark, initial_centroids, max_cells)
    )

    expected_clusters, expected_centroids, expected_iterations = dense.run_lloyd_kmeans(
        points, initial_centroids
    )
    actual_centroids = np.zeros_like(expected_centroids)
    for _, feature, cluster, weight in rows(result.means.table.filter("feature >= 0")):
        actual_centroids[cluster, feature] = weight
    assert result.iterations == expected_iterations > 1
    assert (
        collect_cluster_ids(result.means.assign(vectors_df)) == expected_clusters
    ).all()
    np.testing.assert_allclose(actual_centroids, expected_centroids)


@pytest.mark.parametrize(("max_cells", "joined"), [(20, False), (10, True)])
def test_falls_back_to_join_only_when_centroids_exceed_broadcast_limit(
    spark, monkeypatch, max_cells, joined
):
    points = np.tile(np.kron(np.eye(3), np.ones(4)), (5, 1))
    initial_centroids = np.eye(NUM_FEATURES)[[0, 4, 8]]
    join_calls = []

    def spy_cluster_means(assignments_df):
        join_calls.append(assignments_df)
        return cluster_means(assignments_df)

    monkeypatch.setattr(
        "reviewlytics.operators.kmeans.cluster_means", spy_cluster_means
    )
    vectors_df = make_vectors_df(spark, points)
    kmeans = KMeans(tolerance=0.0, max_cells=max_cells)
    result = kmeans.refine(
        vectors_df, make_centroids(spark, initial_centroids, max_cells)
    )

    assert bool(join_calls) == joined != result.means.is_small
    assert (
        collect_cluster_ids(result.means.assign(vectors_df))
        == dense.run_lloyd_kmeans(points, initial_centroids)[0]
    ).all()


def test_refine_stops_at_max_iterations(spark):
    points = random_points(300)
    vectors_df = make_vectors_df(spark, points)
    initial_centroids = points[6:12]

    kmeans = KMeans(tolerance=0.0, max_iterations=2)
    result = kmeans.refine(
        vectors_df, make_centroids(spark, initial_centroids, MAX_BROADCAST_CELLS)
    )

    assert result.iterations == 2 < dense.run_lloyd_kmeans(points, initial_centroids)[2]
    assert (
        collect_cluster_ids(result.means.assign(vectors_df))
        == dense.run_lloyd_kmeans(points, initial_centroids, 2)[0]
    ).all()


def test_clearing_cache_after_each_iteration_does_not_change_result(spark, monkeypatch):
    points = random_points(100)
    vectors_df = make_vectors_df(spark, points)
    initial_centroids = points[6:10]

    class CacheClearingCentroids(Centroids):
        def __init__(self, *args):
            super().__init__(*args)
            spark.catalog.clearCache()

    monkeypatch.setattr(
        "reviewlytics.operators.kmeans.Centroids", CacheClearingCentroids
    )
    result = KMeans(tolerance=0.0).refine(
        vectors_df, make_centroids(spark, initial_centroids, MAX_BROADCAST_CELLS)
    )

    expected_clusters, _, expected_iterations = dense.run_lloyd_kmeans(
        points, initial_centroids
    )
    assert result.iterations == expected_iterations > 1
    assert (
        collect_cluster_ids(result.means.assign(vectors_df)) == expected_clusters
    ).all()


def test_fit_is_independent_of_partitioning(spark):
    points = random_points(3000)
    assignments = []
    for partitions in (1, 5):
        vectors_df = make_vectors_df(spark, points, partitions=partitions)
        assignments.append(
            collect_cluster_ids(
                KMeans(k=3).fit(vectors_df, NUM_FEATURES).assigner.assign(vectors_df)
            )
        )

    assert (assignments[0] == assignments[1]).all()
    assert (
        dense.evaluate_clustering(points, assignments[0])[1] >= 1 - KMeans().tolerance
    )


LOW_CARDINALITY_POINTS = np.vstack(
    [np.tile(np.eye(NUM_FEATURES)[0], (200, 1)), random_points(6)]
)
POINT_GROUPS = [
    random_points(300, seed=1),
    random_points(30, seed=2),
    LOW_CARDINALITY_POINTS,
    LOW_CARDINALITY_POINTS[:1],
]


def cluster_groups(
    spark, kmeans: KMeans, point_groups: list, partitions: int = 3
) -> list[list[int]]:
    group_ids = [
        group for group, group_points in enumerate(point_groups) for _ in group_points
    ]
    vectors_df = make_vectors_df(spark, np.vstack(point_groups), group_ids, partitions)
    clusters = collect_cluster_ids(
        kmeans.fit_groups(vectors_df, NUM_FEATURES, len(point_groups)).assigner.assign(
            vectors_df
        )
    )
    return [
        clusters[np.array(group_ids) == group].tolist()
        for group in range(len(point_groups))
    ]


def test_groups_are_clustered_independently_regardless_of_size(spark):
    assignments = cluster_groups(spark, KMeans(k=4), POINT_GROUPS)

    for points, clusters, expected_cluster_count in zip(
        POINT_GROUPS, assignments, [4, 4, 3, 1]
    ):
        assert set(clusters) == set(range(expected_cluster_count))
        assert dense.evaluate_clustering(points, clusters)[1] == 1.0


def test_group_clusters_are_independent_of_partitioning_strategy_and_other_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("reviewlytics.operators.kmeans._STRATA", 3)
    kmeans = KMeans(k=4, tolerance=0.04)
    point_groups = [*POINT_GROUPS, random_points(200, seed=3)]

    baseline = cluster_groups(spark, kmeans, point_groups, partitions=1)

    assert cluster_groups(spark, kmeans, point_groups, partitions=7) == baseline
    assert cluster_groups(spark, replace(kmeans, max_cells=0), point_groups) == baseline
    for group in (0, 1, 4):
        (reversed_clusters,) = cluster_groups(
            spark, kmeans, [point_groups[group][::-1]]
        )
        assert reversed_clusters[::-1] == baseline[group]
    assert (
        cluster_groups(spark, replace(kmeans, tolerance=0.0), point_groups) != baseline
    )


@pytest.mark.parametrize(("max_task_entries", "shared"), [(10_000, []), (200, [1, 2])])
def test_per_task_and_batched_fits_match_joint_fit(
    spark, monkeypatch, max_task_entries, shared
):
    monkeypatch.setattr("reviewlytics.operators.kmeans._STRATA", 3)
    monkeypatch.setattr("reviewlytics.operators.kmeans._PORTION_ENTRIES", 1500)
    kmeans = KMeans(k=4, tolerance=0.04, max_task_entries=max_task_entries)
    point_groups = [*POINT_GROUPS, random_points(200, seed=3)]
    expected_clusters = np.hstack(cluster_groups(spark, kmeans, point_groups))
    points = np.vstack(point_groups)
    group_ids = [n for n, group_points in enumerate(point_groups) for _ in group_points]
    original_fit_groups = KMeans.fit_groups
    batch_sizes = []

    def spy_fit_groups(self, vectors, features, count):
        batch_sizes.append(count)
        return original_fit_groups(self, vectors, features, count)

    monkeypatch.setattr(KMeans, "fit_groups", spy_fit_groups)
    assignments_df, means_df = kmeans.cluster_groups(
        make_vectors_df(spark, points, group_ids), NUM_FEATURES
    )

    assert rows(assignments_df) == list(
        zip(range(len(points)), group_ids, expected_clusters)
    )
    assert sorted(batch_sizes) == shared
    weight_rows = rows(means_df.filter("feature >= 0"))
    assert {row[0] for row in weight_rows} == set(group_ids)
    for group, feature, cluster, weight in weight_rows:
        cluster_mask = (np.array(group_ids) == group) & (expected_clusters == cluster)
        assert weight == pytest.approx(points[cluster_mask, feature].mean())


def make_long_vectors_df(spark, count: int, length: int):
    features_expr = f"sequence(0, {length - 1})"
    weights_expr = f"array_repeat(1D, {length})"
    return spark.range(count, numPartitions=1).selectExpr(
        "0 AS group", f"{features_expr} AS features", f"{weights_expr} AS weights"
    )


def test_large_partition_is_sent_as_one_block_per_arrow_batch(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)

    def count_blocks(batches):
        return (pa.record_batch({"blocks": [batch.num_rows]}) for batch in batches)

    with cached_blocks(
        make_long_vectors_df(spark, 60_000, 50), CellLayout(1, 50)
    ) as blocks_df:
        batch_sizes = rows(blocks_df.mapInArrow(count_blocks, "blocks bigint"))

    assert len(batch_sizes) > 1 and set(batch_sizes) == {(1,)}
    assert spark.conf.get(config_key) == original_value


def test_pack_blocks_respects_byte_limit_for_long_vectors(spark, monkeypatch):
    vector_bytes = 100 * 12
    monkeypatch.setattr("reviewlytics.operators.kmeans._BLOCK_BYTES", 10 * vector_bytes)

    blocks_df = pack_blocks(make_long_vectors_df(spark, 95, 99), CellLayout(1, 99))

    assert rows(blocks_df.selectExpr("length(starts) / 8")) == [(5,), *[(10,)] * 9]
