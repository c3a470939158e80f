"""Content-defined text segmentation that gives identical windows the same key at any position.

A window's *anchor* is the smallest hash among its n-grams (its minimizer; Roberts et
al., 2004). A *segment* is a run of consecutive windows with the same anchor.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reviewlytics.llm.batches import run_ends

_WINDOWS_PER_CHUNK = 2**17
_LONG_RUN_WINDOWS = 256

_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays. A segment contains the windows starting in ``[first, end)`` of its text."""

    text_no: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    end: np.ndarray
    may_repeat_itself: np.ndarray


def split_by_minimizer(texts: Sequence[bytes], width: int, ngram_size: int) -> Segments:
    """Split texts into segments that together contain every ``width``-byte window exactly once."""
    chunks = [(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))]
    for text_no, text in enumerate(texts):
        for offset in range(0, len(text) - width + 1, _WINDOWS_PER_CHUNK):
            hashes = _hash_ngrams(
                text[offset : offset + _WINDOWS_PER_CHUNK + width - 1], ngram_size
            )
            anchors = _sliding_minimum(hashes, width - ngram_size + 1)
            starts, may_repeat = _find_anchor_runs(anchors, hashes)
            ends = run_ends(starts, len(anchors))
            text_indices = np.full(len(starts), text_no)
            chunks.append(
                (
                    text_indices,
                    anchors[starts],
                    starts + offset,
                    ends + offset,
                    may_repeat,
                )
            )
    return Segments(*map(np.concatenate, zip(*chunks)))


def _find_anchor_runs(
    anchors: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's start and whether it spans successive occurrences of its anchor.

    If one occurrence anchors the whole segment, its offset differs in each window, so no two
    windows are equal. Long runs from periodic text are split to bound the segment length.
    """
    is_start = np.ones(len(anchors), bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_start[1:])
    step = _LONG_RUN_WINDOWS
    is_start[step::step] |= anchors[step::step] == anchors[:-step:step]
    anchor_recurs = hashes[: len(anchors)] == anchors
    anchor_recurs[:-1] &= ~is_start[1:]
    anchor_recurs[-1] = False
    starts = is_start.nonzero()[0]
    return starts, np.logical_or.reduceat(anchor_recurs, starts)


def _hash_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    hashed_bytes = 8 if ngram_size >= 8 else 1
    words = np.ndarray(
        len(text) - hashed_bytes + 1, f"<u{hashed_bytes}", text, strides=1
    )
    hashes = words.astype(np.uint64)
    hashes *= np.uint64(_BASE)
    hashes ^= hashes >> 29
    while hashed_bytes < ngram_size:
        step = min(hashed_bytes, ngram_size - hashed_bytes)
        combined = hashes[:-step] * np.uint64(pow(_BASE, step, 2**64))
        combined += hashes[step:]
        hashes = combined
        hashed_bytes = hashed_bytes + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
