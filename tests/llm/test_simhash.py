import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reviewlytics.llm import queries
from reviewlytics.llm.components import EDGE_SCHEMA, connected_components
from reviewlytics.llm.hamming_trie import find_close_pairs
from reviewlytics.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, write_texts
from tests.support import max_rows_per_task, rows, table


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def all_close_pairs(fingerprints: list[int], budget: int) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    is_close = np.triu(np.bitwise_count(values[:, None] ^ values) <= budget, 1)
    return list(map(tuple, np.argwhere(is_close).tolist()))


def find_connected_components(nodes, edges) -> list:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in nodes]


def make_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct fingerprints, most at Hamming distance 2-6 from a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_search_finds_each_close_pair_once(budget):
    fingerprints = sorted({*make_clustered_fingerprints(1500, budget), *range(8)})
    root = np.array([[0], [len(fingerprints)], [0], [len(fingerprints)], [0]])

    actual = np.hstack(
        list(find_close_pairs(np.array(fingerprints, np.uint64), root, 0, budget))
    )

    assert sorted(map(tuple, actual.T.tolist())) == all_close_pairs(
        fingerprints, budget
    )


@pytest.mark.parametrize(
    ("distance", "max_task_codes"), [(4, 20_000), (4, 30), (3, 20_000), (0, 2)]
)
def test_fingerprint_components_match_brute_force_across_task_sizes(
    spark, distance, max_task_codes
):
    fingerprints = sorted(
        {*make_clustered_fingerprints(700, 1), *(1 << bit for bit in range(64))}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, "fingerprint long", zip(signed))

    edges = link_fingerprints(
        fingerprints_df, SimHash(4, distance, max_task_codes)
    ).collect()

    expected = [
        (signed[a], signed[b]) for a, b in all_close_pairs(fingerprints, distance)
    ]
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, expected
    )


def test_connected_components_on_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(4).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1600)),
        (900, 901),
        (900, 901),
    ]
    nodes = sorted({node for edge in edges for node in edge})

    result_df = connected_components(
        table(spark, EDGE_SCHEMA, edges), len(edges), max_task_links=200
    )

    expected = zip(nodes, find_connected_components(nodes, edges))
    assert rows(result_df) == [(node, root) for node, root in expected if node != root]


def test_near_duplicate_classes_match_brute_force(spark, tmp_path, sample_texts):
    long_text = random_text(70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        "A b\tC",
        "a B c",
        "É",
        "é",
        "a b c d e",
        long_text,
        long_text[9:],
    ]

    actual = rows(queries.near_duplicate_classes(spark, write_texts(tmp_path, texts)))

    fingerprints = [fingerprint(text) for text in texts]
    components = find_connected_components(
        range(len(texts)), all_close_pairs(fingerprints, 4)
    )
    assert actual == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in range(len(texts))
    ]
    assert len(set(components)) < len(set(fingerprints))


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (random_text(50, seed) for seed in range(3))
    records = [
        (None, a, "x"),
        (7, a, "z"),
        (7, a, "y"),
        (7, a, "y"),
        (7, b, "x"),
        (None, c, "x"),
        (None, c, "x"),
    ]
    docs = table(spark, "doc_id long, text string, source string", records)

    components = rows(near_duplicates(docs), "doc_id", "component_id")

    assert components == [(None, None), (None, None), (None, 7), *[(7, 7)] * 4]
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 3 and set(map(tuple, deduplicated)) == {
        (7, a, "y"),
        (7, b, "x"),
        (None, c, "x"),
    }


def test_heavy_duplication_does_not_skew_partitions(spark):
    texts = [
        "one and the same text" if n % 2 else random_text(4, n) for n in range(6000)
    ]

    assert max_rows_per_task(near_duplicates(documents(spark, texts))) < 6000 / 3
