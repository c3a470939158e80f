"""Non-recursive suffix array construction (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase groups the suffixes by their longest Lyndon prefix; the second sorts each group.
A group is a contiguous range of the suffix array, identified by its first slot. Adjacent
independent groups are processed as one batch so that NumPy can vectorize over many suffixes.
Each batch uses NumPy's sort instead of the paper's counting sort.
"""

import numpy as np

from reviewlytics.llm.batches import run_ends, run_starts

_LOW_32_MASK = 2**32 - 1
_MIN_LOOKAHEAD = 128
_COMPARE_BATCH_BYTES = 2**20


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, in lexicographic suffix order."""
    groups = _LyndonGroups(text)
    return groups.emit(groups.refine())


def mark_repeated_windows(text: bytes, is_start: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask of the offsets whose ``width``-byte window occurs more than once.

    Only offsets flagged in ``is_start`` are compared. Equal windows are adjacent in the suffix
    array, so comparing consecutive entries is enough.
    """
    starts = suffix_array(text)
    starts = starts[is_start[starts]]
    windows = np.ndarray(max(len(text) - width + 1, 0), f"V{width}", text, strides=1)
    is_repeated = np.zeros(len(text), bool)
    batch_size = _COMPARE_BATCH_BYTES // width + 1
    for batch_start in range(0, len(starts), batch_size):
        offsets = starts[batch_start : batch_start + batch_size + 1]
        batch = windows[offsets]
        equals_next = batch[:-1] == batch[1:]
        is_repeated[offsets[:-1][equals_next]] = is_repeated[
            offsets[1:][equals_next]
        ] = True
    return is_repeated


class _LyndonGroups:
    """The suffixes of a sentinel-padded text, grouped by Lyndon prefix.

    Each prefix starts as a single byte. Suffixes in unprocessed groups form a doubly linked list in
    text order, and each prefix extends to the next suffix in the list. Because groups are processed
    in descending order, ``before`` is either the previous-smaller-suffix pointer or leads to it
    through a run of equal prefixes.
    """

    def __init__(self, text: bytes) -> None:
        symbols = np.zeros(len(text) + 2, np.uint16)
        symbols[1:-1] = np.frombuffer(text, np.uint8)
        symbols[1:-1] += 1
        positions = np.arange(len(symbols), dtype=np.int32)
        sizes = np.bincount(symbols)
        starts = (np.cumsum(sizes) - sizes).astype(np.int32)

        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.group = starts[symbols]
        self.group_end = np.zeros_like(positions)
        self.group_end[starts[sizes > 0]] = (starts + sizes)[sizes > 0]
        self.before = positions - 1
        self.after = positions + 1
        # Indexed by slot, for phase two: a suffix is a run of its prefix, then a smaller suffix.
        self.word_run = np.empty_like(positions)
        self.remainder = np.empty_like(positions)

    def refine(self) -> list[int]:
        """Process all groups in descending order and return the batch boundaries."""
        bounds = [len(self.order)]
        lookahead = _MIN_LOOKAHEAD
        while (end := bounds[-1]) > 2:
            start = self._independent_from(max(end - lookahead, 2), end)
            self._split(*self._append_words(start, end))
            lookahead = max(lookahead // 2 + end - start, _MIN_LOOKAHEAD)
            bounds.append(start)
        return bounds[::-1]

    def emit(self, bounds: list[int]) -> np.ndarray:
        """Sort each group, lowest first, by the smaller suffixes that follow its Lyndon prefix."""
        rank = self.slot
        for start, end in zip(bounds, bounds[1:]):
            keys = _pack_sort_key(
                self.word_run[start:end], rank.take(self.remainder[start:end])
            )
            self.order[start:end] = members = self.order[start:end].take(keys.argsort())
            rank.put(members, np.arange(start, end, dtype=np.int32))
        return self.order[2:] - 1

    def _independent_from(self, lookahead_start: int, end: int) -> int:
        """Return the start of a batch ending at ``end`` with no links between different groups."""
        boundary_group = int(self.group[self.order[lookahead_start]])
        start = int(self.group_end[boundary_group])
        if start == end:
            return boundary_group
        members = self.order[start:end]
        current = self.group.take(members)
        previous = self.group.take(self.before.take(members))
        affected = int(
            np.minimum(current, previous).max(where=current != previous, initial=0)
        )
        return max(start, int(self.group_end[affected]))

    def _append_words(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Append each run of prefixes in the batch to the prefix of its previous smaller suffix.

        Returns those suffixes and sort keys that order the runs by prefix, then by length.
        """
        keys = _pack_sort_key(
            self.group.take(self.order[start:end]), self.order[start:end]
        )
        keys.sort()
        members, groups = keys & _LOW_32_MASK, keys >> 32
        previous = self.before.take(members)
        starts = (self.group.take(previous) != groups).nonzero()[0]
        ends = run_ends(starts, len(members))
        lengths = ends - starts
        prev_smaller = previous.take(starts)
        successors = self.after.take(members.take(ends - 1))
        self.after.put(prev_smaller, successors)
        self.before.put(successors, prev_smaller)

        run_keys = groups + ends.repeat(lengths) - np.arange(1, len(members) + 1)
        self.order[start:end] = members
        self.word_run[start:end] = run_keys
        self.remainder[start:end] = successors.repeat(lengths)
        return prev_smaller, run_keys.take(starts)

    def _split(self, suffixes: np.ndarray, run_keys: np.ndarray) -> None:
        """Move suffixes with extended prefixes to their group's end, one new group per prefix."""
        keys = _pack_sort_key(self.group.take(suffixes), run_keys)
        sort_order = keys.argsort()
        suffixes = suffixes.take(sort_order)
        keys = keys.take(sort_order)
        old_groups = keys >> 32
        starts = run_starts(old_groups)
        move_counts = run_ends(starts, len(keys)) - starts
        source_groups = old_groups.take(starts)
        new_ends = self.group_end.take(source_groups) - move_counts
        self.group_end.put(source_groups, new_ends)
        target_slots = (new_ends - starts).repeat(move_counts) + np.arange(len(keys))

        starts = run_starts(keys)
        sizes = run_ends(starts, len(keys)) - starts
        new_groups = target_slots.take(starts)
        self.group.put(suffixes, new_groups.repeat(sizes))
        self.group_end.put(new_groups, new_groups + sizes)

        free_slots = self.slot.take(suffixes)
        self.order.put(free_slots, -1)
        displaced = self.order.take(target_slots)
        displaced = displaced[displaced >= 0]
        free_slots = free_slots[free_slots < new_ends.repeat(move_counts)]
        for moved, slots in ((displaced, free_slots), (suffixes, target_slots)):
            self.order.put(slots, moved)
            self.slot.put(moved, slots)


def _pack_sort_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return major.astype(np.int64) << 32 | minor
