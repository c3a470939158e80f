"""Iterative connected components over 64-bit node ids, materializing each iteration as a table.

In each iteration, every task contracts a bounded partition of the edges into stars. If the result
has not converged, a large-star and a small-star step follow (Kiveris et al., 2014), which keep the
iteration count polylogarithmic. No step collects a whole component, or all edges of a high-degree
node, in one task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics.operators.frames import join_skewed
from reviewlytics.sources.scratch import drop_materialized, materialize

EDGE_SCHEMA = "node long, peer long"


def connected_components(
    edges: DataFrame, expected_edges: int, max_task_links: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` with its component's smallest id as ``peer``, omitting the roots.

    ``expected_edges`` only sets the first iteration's partition count, so an estimate is enough.
    """
    stale_dfs: list[DataFrame] = []
    while True:
        partitioned = edges.repartition(expected_edges // max_task_links + 1)
        stars = materialize(
            partitioned.mapInArrow(
                partial(_contract_edges, limit=max_task_links), EDGE_SCHEMA
            )
        )
        drop_materialized(*stale_dfs)
        as_node = stars.select("node", "peer")
        as_peer = stars.select("peer", F.lit(None))
        unconverged = (
            as_node.union(as_peer)
            .toDF("peer", "next")
            .groupBy("peer")
            .agg(F.min("next").alias("next"), F.count("*").alias("count"))
            .filter("next IS NOT NULL AND count > 1")
        )
        if not unconverged.count():
            return stars
        with_next_hop = join_skewed(
            stars, unconverged, ["peer"], "left", deal_by=["node"]
        )
        edges = _link_to_min_neighbor(
            with_next_hop.select("node", F.coalesce("next", "peer").alias("peer"))
        )
        stale_dfs, expected_edges = [stars], stars.count()


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return the updated roots (component minimums)."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def to_edge_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. ``nodes`` must be sorted."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"node": nodes[non_roots], "peer": nodes[roots[non_roots]]})


def _link_to_min_neighbor(edges: DataFrame) -> DataFrame:
    """Link each node and its other peers to its smallest peer (the small-star step).

    A node has at most one peer per contracted partition.
    """
    min_peer = F.min("peer").over(Window.partitionBy("node"))
    source = F.when(F.col("peer") == min_peer, F.col("node")).otherwise(F.col("peer"))
    return edges.select(source, min_peer).toDF("node", "peer").distinct()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        while len(edges) < limit and (next_batch := next(batches, None)) is not None:
            edges = pa.concat_batches([edges, next_batch])
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["peer"]]), return_inverse=True
        )
        yield to_edge_batch(
            nodes, union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
        )
