"""Near-duplicate detection using SimHash fingerprints and a self-join over binary tries.

If fingerprints are split into ``max_distance + 2`` blocks, any two within that Hamming distance
agree on at least two blocks. One trie is built per pair of blocks, with those bits as the prefix,
and Spark partitions the subtries below that prefix. Each task traverses node pairs, accumulates
their Hamming distance and prunes pairs that exceed the limit. Node pairs too large for one task
are first split by running the same traversal as Spark joins. Fingerprints are deduplicated
beforehand, and each task emits a spanning forest instead of every matching pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlytics.llm.batches import map_texts, run_ends, run_starts, rebatch_by_key
from reviewlytics.llm.components import (
    EDGE_SCHEMA,
    to_edge_batch,
    connected_components,
    union_components,
)
from reviewlytics.llm.documents import ROW_KEY, Documents
from reviewlytics.llm.hamming_trie import find_close_pairs
from reviewlytics.operators.frames import (
    join_lookup,
    join_skewed,
    top_per_group,
    union_all,
)
from reviewlytics.sources.scratch import materialize, scratch_scope

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_LEVELS_PER_SPLIT = 4
_TRAVERSAL_BATCH_BYTES = 4 * 2**20
_NODE_PAIR = ["trie", "depth", "low", "high"]

_Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings and fingerprint function.

    ``shingle_words`` is the shingle size in words, and ``max_distance`` is the maximum Hamming
    distance between near-duplicates. ``max_task_codes`` caps the fingerprints a task receives for
    one node pair. It affects how work is distributed, never the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_task_codes: int = 20_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= 16
            or self.max_task_codes < 2
        ):
            raise ValueError(
                "Shingles need a word, distances are 0 to 16, tasks need two codes"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer."""
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than the shingle
    size forms a single shingle. Null or empty text has fingerprint 0 and is matched like any other.
    A bit set in exactly half of the shingle hashes resolves to 0.

    ``component_id`` is the smallest ID in the connected component. Rows with null IDs are still
    matched, and a component containing only such rows has a null ID. Duplicate rows are preserved.
    """
    hashed, clusters = _cluster_fingerprints(Documents(docs), method)
    rows = join_skewed(
        hashed, clusters, ["fingerprint"], uses=clusters, deal_by=["doc_id"]
    )
    return rows.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per connected component, unchanged: the one with the smallest ID.

    Null IDs sort last. Ties are broken by text hash and then by the remaining columns, so the
    result does not depend on input order.
    """
    documents = Documents(docs)
    with scratch_scope() as scope:
        _, clusters = _cluster_fingerprints(documents, method)
        keys = materialize(
            clusters.filter("fingerprint = root").select("first.*").select(ROW_KEY)
        )
        scope.keep(keys)
    tiebreaker = F.struct(*documents.without("text")).cast("string")
    deduplicated = top_per_group(documents.keyed(), ROW_KEY, [tiebreaker], 1)
    return documents.restore(deduplicated.join(keys, ROW_KEY))


def link_fingerprints(
    df: DataFrame, method: SimHash, save: _Materializer = materialize
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values within ``method.max_distance``.

    Redundant edges may be omitted, but the connected components are the same as with all pairs.
    """
    members = _split_oversized_pairs(
        _assign_to_tries(df, method.max_distance), method, save
    )
    pair_key = F.xxhash64(*_NODE_PAIR).alias("pair")
    return (
        members.select(pair_key, *_NODE_PAIR, "code", "fingerprint")
        .repartition("pair")
        .sortWithinPartitions("pair", *_NODE_PAIR, "code")
        .mapInArrow(partial(_traverse_tries, budget=method.max_distance), EDGE_SCHEMA)
    )


def _cluster_fingerprints(
    documents: Documents, method: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Returns the per-row fingerprints and the distinct fingerprints. The latter include their
    component's ``root`` and its representative row, ``first``.
    """
    fingerprint = map_texts(method.fingerprint, documents.utf8, "long").alias(
        "fingerprint"
    )
    doc_id = documents["doc_id"].alias("doc_id")
    hashed = materialize(documents.keyed().select(doc_id, *ROW_KEY, fingerprint))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    count = F.count("*").alias("count")
    first = F.min(sort_key).alias("first")
    distinct = documents.save(hashed.groupBy("fingerprint").agg(count, first))
    edges = link_fingerprints(distinct, method, documents.save)
    roots = connected_components(edges, distinct.count()).toDF("fingerprint", "root")
    labeled = distinct.join(roots, "fingerprint", "left")
    labeled = documents.save(
        labeled.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = labeled.groupBy("root").agg(count, F.min("first").alias("best"))
    dupes = documents.save(components.filter("count > 1"))
    clusters = join_skewed(
        labeled, dupes.drop("count"), ["root"], "left", dupes, ["fingerprint"]
    )
    clusters = clusters.withColumn("first", F.coalesce("best", "first")).drop("best")
    return hashed, documents.save(clusters)


def _assign_to_tries(df: DataFrame, max_distance: int) -> DataFrame:
    """Permute each fingerprint into one ``code`` per trie and pair its subtrie with itself."""
    num_blocks = max_distance + 2
    bounds = [64 * n // num_blocks for n in range(num_blocks + 1)]
    blocks = [(low, high - low) for low, high in pairwise(bounds)]

    def build_entry_sql(prefix_blocks: tuple) -> str:
        parts, shift = [], 64
        for low, width in [
            *prefix_blocks,
            *(b for b in blocks if b not in prefix_blocks),
        ]:
            shift -= width
            parts.append(
                f"shiftleft(shiftright(fingerprint, {low}) & {2**width - 1}L, {shift})"
            )
        depth = sum(width for _, width in prefix_blocks)
        return f"named_struct('depth', {depth}, 'code', {' | '.join(parts)})"

    entries = F.expr(
        f"array({', '.join(map(build_entry_sql, combinations(blocks, 2)))})"
    )
    exploded = df.select("fingerprint", F.posexplode(entries).alias("trie", "entry"))
    return exploded.select("fingerprint", "trie", "entry.*").withColumn(
        "partner", _prefix("depth")
    )


def _split_oversized_pairs(
    members: DataFrame, method: SimHash, save: _Materializer
) -> DataFrame:
    """Replace each oversized node pair with its descendant pairs within ``method.max_distance``.

    Each row pairs a code's node at ``depth`` with the node ``partner``.
    """
    completed = []
    next_depth = f"least(depth + {_LEVELS_PER_SPLIT}, 64)"
    sides = (_prefix("depth"), "partner")
    while True:
        members = members.withColumns(
            {"low": F.least(*sides), "high": F.greatest(*sides)}
        )
        sizes = members.groupBy(*_NODE_PAIR).count()
        oversized = save(
            sizes.filter(F.col("count") > method.max_task_codes).drop("count")
        )
        if oversized.isEmpty():
            return union_all([*completed, members])
        completed.append(join_lookup(members, oversized, _NODE_PAIR, "left_anti"))
        members = save(join_lookup(members, oversized, _NODE_PAIR, "left_semi"))
        descendants = members.select(
            "trie",
            "depth",
            _prefix("depth").alias("partner"),
            _prefix(next_depth).alias("descendant"),
        )
        distance = F.bit_count(_prefix(next_depth).bitwiseXOR(F.col("descendant")))
        members = (
            join_lookup(
                members, save(descendants.distinct()), ["trie", "depth", "partner"]
            )
            .filter(distance <= method.max_distance)
            .withColumns({"depth": F.expr(next_depth), "partner": F.col("descendant")})
            .drop("descendant")
        )


def _prefix(depth: str) -> Column:
    return F.expr(f"shiftrightunsigned(code, 64 - {depth})")


def _traverse_tries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "pair", _TRAVERSAL_BATCH_BYTES):
        trie, depth, low, high = (batch[name].to_numpy() for name in _NODE_PAIR)
        codes = batch["code"].to_numpy().view(np.uint64)
        starts = run_starts(trie, depth, low, high)
        ends = run_ends(starts, len(codes))
        prefixes = (codes >> (64 - depth).astype(np.uint64)).view(np.int64)
        num_low, num_high = (
            np.add.reduceat(prefixes == side, starts) for side in (low, high)
        )
        distances = np.bitwise_count(low[starts] ^ high[starts])
        pairs = np.array([starts, starts + num_low, ends - num_high, ends, distances])
        has_both_sides = (num_low > 0) & (num_high > 0)

        nodes, node_indices = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for level in np.unique(depth).tolist():
            level_pairs = pairs[:, has_both_sides & (depth[starts] == level)]
            for close_pairs in find_close_pairs(codes, level_pairs, level, budget):
                roots = union_components(roots, *node_indices[close_pairs])
        yield to_edge_batch(nodes, roots)
