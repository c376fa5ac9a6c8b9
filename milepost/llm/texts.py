"""Text batches stored as contiguous UTF-8 buffers, and Spark functions that operate on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, struct

from milepost.llm.arrays import lengths_to_offsets, slices
from milepost.llm.workers import map_values

# Intermediate arrays use about 40x the memory of the input text, so slice batches to this size.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 128


def build_byte_table(pattern: bytes) -> bytes:
    """Build a lookup table for ``TextBatch.flags`` that marks bytes matching a character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = build_byte_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Create a batch from an Arrow array, treating nulls as empty strings."""
        filled = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def char_lengths(self) -> np.ndarray:
        return np.diff(self.chars_before(self.offsets))

    def chars_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the texts, so identical texts get the same integer code."""
        return pc.dictionary_encode(self.to_arrow()).indices.to_numpy()

    def lower(self) -> TextBatch:
        """Return a copy with only the ASCII letters A-Z lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes marked in a table from ``build_byte_table``."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def words(self, table: bytes) -> WordBatch:
        """Return each text's maximal runs of bytes marked in a table from ``build_byte_table``."""
        in_word = self.flags(table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_texts = TextBatch(
            np.compress(in_word, self.data), lengths_to_offsets(ends - starts)
        )
        return WordBatch(
            word_texts, starts, ends, np.searchsorted(starts, self.offsets)
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


@dataclass(frozen=True)
class WordBatch:
    """Words and their byte offsets. The words of text ``i`` start at index ``offsets[i]``."""

    spellings: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def iter_text_slices(strings: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each. Individual texts are never split."""
    sizes = pc.fill_null(pc.binary_length(strings), 0).to_numpy().astype(np.int64)
    return slices(sizes + _BYTES_PER_ROW, SLICE_BYTES)


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to batches of ``text``, returning one value per row.

    Invalid UTF-8 bytes are passed to ``func`` as replacement characters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            strings, *extra_arrays = batch.flatten()
            for rows in iter_text_slices(strings):
                yield func(
                    TextBatch.of(strings[rows]),
                    *(array[rows] for array in extra_arrays),
                )

    return map_values(
        struct(make_valid_utf8("text"), *extra_cols), process_batches, return_type
    )
