"""Encode each distinct segment in a batch once, producing the same ids as full-text encoding.

Byte-level BPE pre-tokenizes text with ``SPLIT_PATTERN`` and merges only within each pre-token.
Some positions are pre-token boundaries regardless of context, so the segments between them can be
encoded independently. Segments repeat often, making this several times faster than encoding
every text in full.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.texts import TextBatch, build_byte_table

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]
_UNICODE_TO_BYTE = {
    code_point: byte for byte, code_point in enumerate(_BYTE_TO_UNICODE)
}

_WHITESPACE = build_byte_table(rb"[\x20\x09-\x0D]")
# In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
_DEFINITE_NON_WHITESPACE = build_byte_table(rb"[^\x20\x09-\x0D\xC2\xE1-\xE3]")
_ALPHANUMERIC = build_byte_table(rb"[A-Za-z0-9]")
_PUNCTUATION = build_byte_table(rb"[!-/:-@\[-`{-~]")

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 40


def get_vocabulary_path(name: str) -> str:
    """Return the path to a file under the ``TOKENIZER_DIR`` environment variable's directory."""
    if not (directory := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def bytes_to_unicode(data: bytes) -> str:
    """Map each byte to a printable Unicode character."""
    return data.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unicode_to_bytes(text: str) -> bytes:
    return text.translate(_UNICODE_TO_BYTE).encode("latin-1")


def is_single_pretoken(text: str) -> bool:
    """Check whether a segment is trivially a single pre-token.

    Most segments are, so they can skip pre-tokenization, which costs as much as the BPE merges.
    """
    return text.removeprefix(" ").isalpha()


@dataclass(frozen=True)
class TokenBatch:
    """Token ids for a batch. The ids of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


class CachedSegmentEncoder(dict):
    """Text encoder with a bounded cache mapping short segments to packed token ids."""

    def __init__(self, encode_segment: Callable[[bytes], Iterable[int]]):
        super().__init__()
        self._encode_stretch = encode_segment

    def encode(self, texts: TextBatch) -> TokenBatch:
        boundaries = _find_safe_boundaries(texts)
        dict_encoded = pc.dictionary_encode(
            TextBatch(texts.data, boundaries).to_arrow()
        )
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary())
        ordered_ids = TextBatch.of(packed_ids.take(dict_encoded.indices))
        offsets = ordered_ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4
        return TokenBatch(ordered_ids.data.view(np.int32), offsets)

    def __missing__(self, segment: bytes) -> bytes:
        packed_ids = array("i", self._encode_stretch(segment)).tobytes()
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(segment) <= _MAX_CACHED_LENGTH:
            self[segment] = packed_ids
        return packed_ids


def _find_safe_boundaries(texts: TextBatch) -> np.ndarray:
    """Return byte offsets that no match of ``SPLIT_PATTERN`` can cross.

    The last whitespace character before non-whitespace starts a match, and is the entire match
    unless it is a space. Punctuation after a letter or digit also starts a match.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = True
    # Exclude trailing whitespace, since the byte after it belongs to the next text.
    is_last_space = (
        texts.flags(_WHITESPACE)[:-1]
        & texts.flags(_DEFINITE_NON_WHITESPACE)[1:]
        & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] |= is_last_space & (texts.data[:-1] != ord(" "))
    is_boundary[1:-1] |= texts.flags(_ALPHANUMERIC)[:-1] & texts.flags(_PUNCTUATION)[1:]
    return np.flatnonzero(is_boundary)
