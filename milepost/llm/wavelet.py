"""Wavelet matrix for integer sequences (Claude, Navarro and Ordonez, Inf. Syst. 2015).

Each bit plane stores one bit of every value, most significant first. Values are stably partitioned
by that bit, zeros first, to order the next plane. Rank and select queries look up any value or
occurrence in one step per plane, with little space overhead over the raw values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from milepost.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << bits) - 1 for bits in range(65)], np.uint64)
_CHUNK_SIZE = 1 << 16


def plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks that cover one position past the end."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8


class BitPlane:
    """A packed bit vector with a rank index of one count per block (1/16 space overhead)."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_STARTS))
        self.zeros = length - int(np.bitwise_count(self._blocks).sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, plane_bytes(len(bits)) - len(packed))), len(bits))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64)]
        ones = np.bitwise_count(self._blocks[block_indices] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones += self._ones_before[block_indices]
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_starts = np.arange(len(self._ones_before)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map the positions of values with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the full ``below`` permutation as (source chunk, positions in it, target slice)."""
        target_offsets = [0, self.zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            count = min(_CHUNK_SIZE, self.length - start)
            bits = np.unpackbits(
                self.packed[start // 8 :], count=count, bitorder="little"
            )
            for bit, mask in enumerate([bits == 0, bits.view(bool)]):
                positions = np.flatnonzero(mask)
                target_start = target_offsets[bit]
                target_offsets[bit] += len(positions)
                yield slice(start, start + count), positions, slice(
                    target_start, target_offsets[bit]
                )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=int)
        )[:-1].astype("u4")


class WaveletMatrix:
    """An indexed sequence of fewer than 2 ** 32 non-negative integers."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        buffer, planes = np.empty_like(values), []
        for shift in reversed(range(max_value.bit_length())):
            planes.append(
                BitPlane.of(np.bitwise_and(values, 1 << shift, out=buffer) != 0)
            )
            for chunk, positions, target in planes[-1].moves():
                buffer[target] = values[chunk].take(positions)
            values, buffer = buffer, values
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        values = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= 1 << shift
            for chunk, positions, target in plane.moves():
                buffer[chunk][positions] = values[target]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane[positions]
            values = 2 * values + bits
            positions = plane.below(bits, positions)
        return values

    def count(self, value: int) -> int:
        """Return the number of occurrences of ``value``."""
        return len(self._last_places(value))

    def occurrences(self, value: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``value`` in ascending order, in chunks of bounded size."""
        leaf_range = self._last_places(value)
        for start in leaf_range[::_CHUNK_SIZE]:
            positions = np.arange(start, min(start + _CHUNK_SIZE, leaf_range.stop))
            for shift, plane in enumerate(reversed(self.planes)):
                bit = value >> shift & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions

    def _last_places(self, value: int) -> range:
        """Return the contiguous range that ``value`` occupies after the last plane's permutation."""
        if not 0 <= value < 1 << len(self.planes):
            return range(0)
        bounds = np.array([0, len(self)])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.below(value >> shift & 1, bounds)
        return range(*bounds)
