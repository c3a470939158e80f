"""A generalized suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import compress


class SuffixAutomaton:
    """A suffix automaton built online, one token at a time (Blumer et al., 1985).

    Each state represents substrings that share the same end positions.
    ``ends[state]`` lists those positions as ``(sequence index, exclusive end)``.
    ``completed[state]`` lists the sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self._next: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for seq_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, seq_index, end))

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        self.completed: list[list[int]] = [[] for _ in self._next]
        for state, seq_index, end in prefixes:
            self.ends[state].append((seq_index, end))
            if end == len(sequences[seq_index]):
                self.completed[state].append(seq_index)
        states_by_length = sorted(
            range(1, len(self._next)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.completed[state] += self.completed[self._link[state]]
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each known token."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state = length = previous_end = 0
        for end, token in compress(
            enumerate(tokens, 1), map(transitions[0].__contains__, tokens)
        ):
            if end != previous_end + 1:
                state = length = 0
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            previous_end = end
            yield end, length, state

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._next[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._next[last]:
            self._next[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self._next[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._next) - 1
