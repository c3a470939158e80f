"""BPE encoding by greedy longest match with backtracking, instead of iterative merging.

Two tokens are *compatible* if BPE encodes their concatenation as those same two tokens. Exactly
one segmentation of a word has all adjacent pairs compatible, and it is the word's BPE encoding
(van Antwerpen and Neubeck, 2024).
"""

from collections.abc import Mapping, Sequence

import ahocorasick

_NONE = -1
_MAX_CACHED_PAIRS = 2**19


class BacktrackingEncoder:
    """BPE encoder built from a token-to-id ``vocab`` and ``merges`` in priority order.

    Each character of a token is one base symbol, and every base symbol must be in the vocabulary.
    """

    def __init__(
        self, vocab: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        self._id_count = id_count = max(vocab.values()) + 1
        self._never = len(merges)
        self._made_at = [_NONE] * id_count
        self._parts = [(_NONE, _NONE)] * id_count
        self._merge_rank: dict[int, int] = {}
        self._compatibility: dict[int, bool] = {}

        reachable = {
            token: token_id for token, token_id in vocab.items() if len(token) == 1
        }
        defined = set(reachable)
        for rank, (left, right) in enumerate(merges):
            if not defined >= {left, right} or left + right in defined:
                raise ValueError(
                    "Each token has to come from one merge of earlier tokens"
                )
            defined.add(left + right)
            pair = vocab[left], vocab[right]
            if left in reachable and right in reachable and self.are_compatible(*pair):
                merged_id = reachable[left + right] = vocab[left + right]
                self._merge_rank[pair[0] * id_count + pair[1]] = self._made_at[
                    merged_id
                ] = rank
                self._parts[merged_id] = pair

        self._length = [0] * id_count
        self._next_shorter = [_NONE] * id_count
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_id in reachable.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            prefix_ids = (
                reachable[prefix] for prefix in prefixes if prefix in reachable
            )
            self._next_shorter[token_id] = next(prefix_ids, _NONE)
            self._length[token_id] = len(token)
            self._matcher.add_word(token, token_id)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids in linear time; failed positions are never retried."""
        lengths = self._length
        next_shorter = self._next_shorter
        cache = self._compatibility
        word_length, id_count = len(word), self._id_count
        longest_match = [_NONE] * (word_length + 1)
        for last_index, token in self._matcher.iter(word):
            longest_match[last_index + 1 - lengths[token]] = token

        token_ids: list[int] = []
        failed_positions = set()
        start, token = 0, longest_match[0]
        while start < word_length:
            if token == _NONE:
                failed_positions.add(start)
                start -= lengths[token_ids[-1]]
                token = next_shorter[token_ids.pop()]
                continue
            end = start + lengths[token]
            is_valid = end not in failed_positions
            if is_valid and token_ids:
                is_valid = cache.get(token_ids[-1] * id_count + token)
                if is_valid is None:
                    is_valid = self._tabulate(token_ids[-1], token)
            if is_valid:
                token_ids.append(token)
                start, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return token_ids

    def are_compatible(self, left: int, right: int) -> bool:
        """Undo merges, latest first, to check that no cross-boundary merge takes priority."""
        token_ranks = self._made_at
        parts = self._parts
        pair_ranks = self._merge_rank
        no_merge = self._never
        rank_limit = no_merge
        while pair_ranks.get(left * self._id_count + right, no_merge) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = parts[left][1]
            elif token_ranks[right] != _NONE:
                # Equal-rank merges apply left to right, so a cross-boundary merge would come first.
                rank_limit = token_ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False

    def _tabulate(self, left: int, right: int) -> bool:
        """Compute and cache compatibility lazily, as a full table would have billions of pairs."""
        if len(self._compatibility) >= _MAX_CACHED_PAIRS:
            self._compatibility.clear()
        compatible = self._compatibility[left * self._id_count + right] = (
            self.are_compatible(left, right)
        )
        return compatible
