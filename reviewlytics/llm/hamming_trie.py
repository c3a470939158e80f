"""Find pairs of 64-bit codes within a Hamming distance using a binary trie self-join.

The trie is implicit in the sorted codes: a node is the range of codes that share a prefix, and it
splits at the first code whose next bit is 1.
"""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 2**14


def find_close_pairs(
    codes: np.ndarray, roots: np.ndarray, depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of codes within Hamming distance ``budget``, as two-row arrays.

    ``codes`` must be sorted and distinct. Each column of ``roots`` is a node pair at ``depth``: the
    start and end of the left range, those of the right range (possibly the same), and the distance
    between their prefixes. Traversal is depth-first in bounded batches, regardless of pair count.
    """
    bit_cumsums: dict[int, np.ndarray] = {}
    stack = [(depth, roots)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        left_start, left_end, right_start, right_end, _ = pairs
        # A node with a single code no longer branches, so compare all remaining bits at once.
        is_leaf_pair = (left_end - left_start == 1) & (right_end - right_start == 1)
        leaves = pairs[0:3:2, is_leaf_pair & (left_start != right_start)]
        yield leaves[:, np.bitwise_count(codes[leaves[0]] ^ codes[leaves[1]]) <= budget]
        if not is_leaf_pair.all():
            if depth not in bit_cumsums:
                bits = codes >> (63 - depth) & 1
                bit_cumsums[depth] = np.cumulative_sum(
                    bits, dtype=np.int32, include_initial=True
                )
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        pairs[:, ~is_leaf_pair], bit_cumsums[depth], budget
                    ),
                )
            )


def _expand_child_pairs(
    pairs: np.ndarray, bit_cumsum: np.ndarray, budget: int
) -> np.ndarray:
    """Return non-empty child pairs within distance ``budget``, without symmetric duplicates."""
    left_start, left_end, right_start, right_end, distance = pairs
    left_mid = left_end - (bit_cumsum[left_end] - bit_cumsum[left_start])
    right_mid = right_end - (bit_cumsum[right_end] - bit_cumsum[right_start])
    may_differ = distance < budget
    candidates = (
        ((left_start, left_mid, right_start, right_mid, distance), True),
        ((left_mid, left_end, right_mid, right_end, distance), True),
        ((left_start, left_mid, right_mid, right_end, distance + 1), may_differ),
        (
            (left_mid, left_end, right_start, right_mid, distance + 1),
            may_differ & (left_start != right_start),
        ),
    )
    return np.hstack(
        [
            np.compress(
                allowed & (child[0] < child[1]) & (child[2] < child[3]), child, axis=1
            )
            for child, allowed in candidates
        ]
    )
