"""A suffix array indexed by a wavelet tree. All query methods are vectorised."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """An index for range order-statistic queries on a permutation, taking one step per value bit.

    Each level's nodes are stored in one array, all left children first (Claude, Navarro and Ordóñez 2015).
    """

    def __init__(self, values: np.ndarray) -> None:
        self._size, self._levels = len(values), []
        for bit in reversed(range(self._size.bit_length())):
            goes_left = values & (1 << bit) == 0
            rank0 = np.zeros(self._size + 1, np.int32)
            np.cumsum(goes_left, out=rank0[1:])
            self._levels.append((bit, rank0))
            values = np.concatenate(
                [values.compress(goes_left), values.compress(~goes_left)]
            )

    def successor(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``lower_bounds`` in each index range ``[ranges[0], ranges[1])``.

        Queries with no such value return the size of the permutation.
        """
        n_smaller = self._count_below(
            ranges, np.minimum(lower_bounds, self._size).astype(np.int32)
        )
        matched = np.flatnonzero(n_smaller < ranges[1] - ranges[0])
        successors = np.full(len(lower_bounds), self._size)
        successors[matched] = self._nth_smallest(
            ranges.take(matched, axis=1), n_smaller[matched]
        )
        return successors

    def _count_below(self, ranges: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros_like(upper_bounds)
        for bit, rank0 in self._levels:
            left = rank0.take(ranges)
            goes_right = (upper_bounds >> bit) & 1
            counts += goes_right * (left[1] - left[0])
            ranges = left + goes_right * (rank0[-1] + ranges - 2 * left)
        return counts

    def _nth_smallest(self, ranges: np.ndarray, n: np.ndarray) -> np.ndarray:
        values = np.zeros_like(n)
        for bit, rank0 in self._levels:
            left = rank0.take(ranges)
            goes_right = (n >= left[1] - left[0]).astype(np.int32)
            n = n - goes_right * (left[1] - left[0])
            values |= goes_right << bit
            ranges = left + goes_right * (rank0[-1] + ranges - 2 * left)
        return values


class SuffixIndex:
    """An index for internal pattern matching on a sequence that starts and ends with unique sentinels.

    Suffixes are sorted by prefix doubling. Level ``k`` ranks the block of ``2 ** k`` symbols at each position
    by its first index in the suffix array. Levels are added until no block repeats.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        suffixes = np.arange(size, dtype=np.int32)
        ranks = np.zeros(size, np.int32)
        tied = np.arange(size)
        keys = symbols
        self._names = []
        while True:
            order = np.argsort(keys)
            suffixes[tied], keys = suffixes[tied[order]], keys[order]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
            tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
            if not len(tied):
                break
            starts = suffixes[tied]
            keys = (
                ranks[starts].astype(np.int64) * size
                + ranks[starts + (1 << self.n_levels)]
            )
            self._names.append(ranks.copy())
        self.size = size
        self._tree = WaveletTree(suffixes)

    @property
    def n_levels(self) -> int:
        return len(self._names)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and suffix array ranges of aligned blocks at ``level`` that also occur elsewhere."""
        ranks = self._names[level]
        aligned_ranks = ranks[:: 1 << level]
        counts = np.bincount(ranks).astype(np.int32)[aligned_ranks]
        repeated = np.flatnonzero(counts > 1)
        return repeated << level, np.stack(
            [aligned_ranks[repeated], (aligned_ranks + counts)[repeated]]
        )

    def next_occurrence(
        self, ranges: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return the first occurrence of each range's block at or after ``min_positions``, or ``size`` if none."""
        return self._tree.successor(ranges, min_positions)

    def stretch(
        self, positions: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the period starting at each position to its maximal periodic run and return the starts and ends."""
        starts, ends = positions.copy(), positions.copy()
        for level in reversed(range(self.n_levels)):
            ranks, length = self._names[level], 1 << level
            prev_starts = np.maximum(starts - length, 0)
            starts -= length * (ranks[prev_starts] == ranks[prev_starts + periods])
            ends += length * (ranks[ends] == ranks[ends + periods])
        return starts, ends + periods
