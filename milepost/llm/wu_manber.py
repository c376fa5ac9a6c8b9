"""Wu-Manber multi-pattern matching (Wu and Manber, University of Arizona TR 94-17)."""

from __future__ import annotations

import numpy as np

from milepost.llm.arrays import sliding_windows

_BLOCK_SIZE = 2
_LANE_SIZE = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Searches a symbol sequence for ``patterns``, an integer matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(_BLOCK_SIZE, self.length)
        self._bits = min(max((4 * patterns.size).bit_length(), 10), 26)

        # Shift table: how far a window can advance before its suffix block could match a pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for start in range(max_shift):
            self._shifts[self._hash(patterns[:, start : start + self._block])] = (
                max_shift - 1 - start
            )

        keys = self._bucket_keys(patterns)
        self._members = np.argsort(keys)
        self._keys = keys[self._members]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        windows = sliding_windows(symbols, self.length)
        starts = self.candidates(symbols)
        keys = self._bucket_keys(windows[starts])
        cursors, bucket_ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )

        matches = [np.empty((2, 0), np.int64)]
        while (is_active := cursors < bucket_ends).any():
            starts = starts[is_active]
            cursors = cursors[is_active]
            bucket_ends = bucket_ends[is_active]
            pattern_indices = self._members[cursors]
            is_match = (windows[starts] == self._patterns[pattern_indices]).all(axis=1)
            matches.append(np.stack([starts[is_match], pattern_indices[is_match]]))
            cursors += 1
        return tuple(np.concatenate(matches, axis=1))

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate match positions, where the shift table entry is zero.

        To vectorize the scan, the sequence is split into lanes whose cursors advance in lockstep.
        """
        suffixes = sliding_windows(symbols, self.length)[:, -self._block :]
        cursors = np.arange(0, len(suffixes), _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, len(suffixes))
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(suffixes[cursors])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Build keys that bucket rows by suffix hash and sort each bucket by prefix hash."""
        return self._hash(rows[:, -self._block :]) << 32 | self._hash(
            rows[:, : self._block]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for symbols in blocks.T:
            hashes = (hashes ^ symbols.astype(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._bits)).view(np.int64)
