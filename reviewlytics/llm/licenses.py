"""Licence detection: find licence names and licence notices in documents.

A single suffix automaton indexes the words of all names and notice templates. One pass over a text
gives the longest match ending at each word, and names are looked up from the automaton states.
Longer matches are chained in template order, so that an edited notice is still recognised.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from reviewlytics.llm.batches import map_texts
from reviewlytics.llm.documents import Documents
from reviewlytics.llm.license_texts import PHRASES, TEMPLATES
from reviewlytics.llm.suffix_automaton import SuffixAutomaton

_FINDINGS_SCHEMA = """
    n_words long, n_phrases long, first_phrase long, last_phrase long,
    phrase_labels array<string>, labels array<string>, coverage double,
    notices array<struct<label: string, start: long, end: long, coverage: double>>
"""

_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template: int
    template_end: int


class LicenseScanner:
    """Match ``phrases`` exactly and ``templates`` approximately; both are ``(label, text)`` pairs.

    A chain consists of matches of at least ``min_match`` words, at most ``max_gap`` words apart.
    It counts as a notice if it covers at least ``min_coverage`` of its template and
    ``min_covered`` words; shorter templates must match in full. When notices overlap, the one
    covering the most words is kept.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.6,
        min_covered: int = 12,
    ) -> None:
        sequences = [split_words(text.encode()) for _, text in (*phrases, *templates)]
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [label for label, _ in (*phrases, *templates)]
        self._sizes = [len(sequence) for sequence in sequences]
        self._needed = [
            max(min_coverage * size, min(min_covered, size)) for size in self._sizes
        ]
        self._phrase_count = len(phrases)
        self._min_match = min_match
        self._max_gap = max_gap
        self._shortest = min([min_match, *self._sizes[: len(phrases)]])

    def scan(self, text: bytes) -> dict:
        """Return the licence findings for one text; see ``scan_licenses``."""
        words = split_words(text)
        phrase_positions = []
        phrase_labels = set()
        matches = {}
        for end, length, state in self._automaton.matching_statistics(words):
            if length < self._shortest:
                continue
            for sequence_id in self._automaton.completed[state]:
                if (
                    sequence_id < self._phrase_count
                    and self._sizes[sequence_id] <= length
                ):
                    phrase_positions.append(end - self._sizes[sequence_id])
                    phrase_labels.add(self._labels[sequence_id])
            if length >= self._min_match:
                matches.update(self._matches_at(end, length, state))
        chains = list(
            self._chain(sorted(matches.values(), key=lambda match: match.start))
        )
        notices = [
            (
                self._labels[chain.template],
                chain.start,
                chain.end,
                self._coverage(chain),
            )
            for chain in self._notices(chains, len(words))
        ]
        return {
            "n_words": len(words),
            "n_phrases": len(phrase_positions),
            "first_phrase": min(phrase_positions, default=None),
            "last_phrase": max(phrase_positions, default=None),
            "phrase_labels": sorted(phrase_labels),
            "labels": sorted(phrase_labels.union(notice[0] for notice in notices)),
            "coverage": max(map(self._coverage, chains), default=0.0),
            "notices": notices,
        }

    def _matches_at(
        self, end: int, length: int, state: int
    ) -> Iterator[tuple[tuple, _MatchChain]]:
        """Yield each occurrence of the longest match ending at ``end``, and full templates in it.

        A match keeps its key when extended by a word, so it overwrites the shorter match.
        """
        sizes = self._sizes
        longest_matches = [
            (length, *occurrence) for occurrence in self._automaton.ends[state]
        ]
        full_matches = [
            (sizes[n], n, sizes[n]) for n in self._automaton.completed[state]
        ]
        for size, template, template_end in longest_matches + full_matches:
            if template >= self._phrase_count and size <= length:
                key = (end - size, template, template_end - size)
                yield key, _MatchChain(size, end - size, end, template, template_end)

    def _chain(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match, ordered in both the text and the template."""
        active_chains: dict[int, list[_MatchChain]] = defaultdict(list)
        for match in matches:
            candidates = active_chains[match.template]
            candidates[:] = (
                chain
                for chain in candidates
                if match.start - chain.end <= self._max_gap
            )
            best = match
            for chain in candidates:
                end_deltas = (
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                gain = min(match.covered, *end_deltas)
                if gain > 0 and chain.covered + gain > best.covered:
                    best = match._replace(
                        covered=chain.covered + gain, start=chain.start
                    )
            candidates.append(best)
            yield best

    def _notices(self, chains: list[_MatchChain], word_count: int) -> list[_MatchChain]:
        candidates = [
            chain for chain in chains if chain.covered >= self._needed[chain.template]
        ]
        covered_mask, selected = bytearray(word_count), []
        for chain in sorted(
            candidates, key=lambda c: (-c.covered, -self._coverage(c), c)
        ):
            if not any(covered_mask[chain.start : chain.end]):
                covered_mask[chain.start : chain.end] = b"\1" * (
                    chain.end - chain.start
                )
                selected.append(chain)
        return sorted(selected, key=lambda chain: chain.start)

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add each document's licence findings, without a shuffle. Positions are 0-based word offsets.

    - ``n_words``: the word count.
    - ``n_phrases``, ``first_phrase``, ``last_phrase``, ``phrase_labels``: the number of licence
      name matches, their first and last positions (null if there are none), and their labels.
    - ``notices``: the matched spans, each with its label and template coverage.
    - ``labels``: the sorted union of name and notice labels.
    - ``coverage``: the largest fraction of any template covered by one chain, from 0 to 1.

    A null or empty text has no words, no findings and coverage 0. Rows are scanned independently,
    including duplicates. Other columns pass through unless an output column has the same name.
    """
    documents = Documents(docs)
    scan = (scanner or LicenseScanner()).scan
    return documents.extend(map_texts(scan, documents.utf8, _FINDINGS_SCHEMA))
