"""Per-task steps of suffix-array deduplication: anchor selection and deep-shallow sorting of a bounded batch.

The sort follows Manzini and Ferragina (2004). Each step is vectorized across all unsorted groups in the batch, so it
takes only a few array operations regardless of the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hourbook.llm.batches import is_run_start

WORD_BYTES = 8
SHALLOW_DEPTH = 2 * WORD_BYTES

_BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Runs of `size` consecutive windows beginning at `start` that share an anchor (hash `anchor`, offset `at`)."""

    anchor: np.ndarray
    at: np.ndarray
    start: np.ndarray
    size: np.ndarray


def anchored_runs(text: bytes, length: int, anchor_length: int) -> Iterator[WindowRuns]:
    """Group consecutive windows of `length` bytes by anchor, one block at a time.

    A window's anchor is its minimizer (Roberts et al., 2004): the leftmost `anchor_length`-byte substring with the
    lowest hash. It depends only on the window's contents, so equal windows have the same anchor at the same offset.
    """
    for offset in range(0, len(text) - length + 1, _BLOCK_WINDOWS):
        hashes = (
            _view_as_64bit_words(
                text[offset : offset + _BLOCK_WINDOWS + length - 1], "<u8"
            )
            * _MULTIPLIER
        )
        for shift in _doubling_shifts(WORD_BYTES, anchor_length):
            hashes = (
                (hashes ^ (hashes >> np.uint64(32)))[:-shift] + hashes[shift:]
            ) * _MULTIPLIER
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for shift in _doubling_shifts(1, length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        bounds = np.append(np.flatnonzero(is_run_start(minimizers)), len(minimizers))
        anchor_pos = (minimizers[bounds[:-1]] & _POSITION_MASK).view(np.int64)
        yield WindowRuns(
            hashes[anchor_pos].view(np.int64),
            anchor_pos + offset,
            bounds[:-1] + offset,
            bounds[1:] - bounds[:-1],
        )


def _view_as_64bit_words(text: bytes, dtype: str) -> np.ndarray:
    """Return a view of `text` as overlapping 64-bit integers, one per byte offset."""
    return np.ndarray(len(text) - WORD_BYTES + 1, dtype, text, strides=1)


def _doubling_shifts(span: int, target_span: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to widen each element's `span` to `target_span`."""
    while span < target_span:
        yield min(span, target_span - span)
        span *= 2


class SuffixArray:
    """The suffixes of `text` at `starts`, sorted by bucket and then by their first `depth` bytes.

    `order` holds indexes into `starts`, and the sort is stable. `is_head` marks the positions in `order` whose
    suffix differs from the previous one.
    """

    def __init__(
        self, text: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
    ):
        self.order = np.argsort(buckets, kind="stable")
        self._starts = starts
        self._is_bound = np.append(is_run_start(buckets[self.order]), True)
        self.is_head = self._is_bound[:-1]
        self._quicksort(_view_as_64bit_words(text, ">u8").astype(np.uint64))
        self._grow_blind_tries(
            sliding_window_view(np.frombuffer(text, np.uint8), depth)
        )

    def _quicksort(self, words: np.ndarray) -> None:
        """Run multikey quicksort: partition each group three ways and advance one word in the equal partition."""
        slots = self._unsorted_slots()
        depths = np.zeros(len(slots), np.int64)
        while len(slots):
            groups, pivot_idx = self._groups(slots)
            keys = words[self._starts[self.order[slots]] + depths]
            pivot_keys = keys[pivot_idx]
            permutation = self._split(
                slots, 3 * groups + (keys >= pivot_keys) + (keys > pivot_keys)
            )
            depths = (depths + WORD_BYTES * (keys == pivot_keys))[permutation]
            is_active = (depths < SHALLOW_DEPTH) & self._has_company(slots)
            slots = slots[is_active]
            depths = depths[is_active]

    def _grow_blind_tries(self, suffixes: np.ndarray) -> None:
        """Sort groups with long common prefixes using blind tries, which store only branch depths and branch bytes.

        One suffix in each subtree becomes a leaf. Each remaining suffix is compared with it once to find the depth and
        byte of the first mismatch, skipping the common prefix. Suffixes that take the same branch form the next
        subtree. The resulting order is: smaller branches by increasing depth, then the leaf and its duplicates, then
        larger branches by decreasing depth.
        """
        depth = suffixes.shape[1]
        slots = self._unsorted_slots()
        while len(slots):
            groups, leaf_idx = self._groups(slots)
            starts = self._starts[self.order[slots]]
            branch_depths = (suffixes[starts] != suffixes[starts[leaf_idx]]).argmax(
                axis=1
            )
            branch_bytes = suffixes[starts, branch_depths].astype(np.int64)
            signs = np.sign(branch_bytes - suffixes[starts[leaf_idx], branch_depths])
            nodes = (2 * depth + 1) * groups + signs * (depth - branch_depths)
            permutation = self._split(slots, 256 * nodes + branch_bytes)
            slots = slots[(signs[permutation] != 0) & self._has_company(slots)]

    def _unsorted_slots(self) -> np.ndarray:
        return np.flatnonzero(~(self._is_bound[:-1] & self._is_bound[1:]))

    def _has_company(self, slots: np.ndarray) -> np.ndarray:
        return ~(self._is_bound[slots] & self._is_bound[slots + 1])

    def _groups(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's group number and the index of its group's midpoint. `slots` must contain whole groups."""
        bounds = np.append(np.flatnonzero(self._is_bound[slots]), len(slots))
        groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        return groups, ((bounds[:-1] + bounds[1:]) // 2)[groups]

    def _split(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort `slots` by `keys`, start a group at each new key, and return the permutation."""
        permutation = np.argsort(keys, kind="stable")
        self.order[slots] = self.order[slots[permutation]]
        self._is_bound[slots] = is_run_start(keys[permutation])
        return permutation
