"""Broadcast a Hugging Face ``tokenizers`` definition to executors and tokenize text in batches."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from milepost.llm.arrays import lengths_to_offsets
from milepost.llm.stretches import (
    CachedSegmentEncoder,
    TokenBatch,
    is_single_pretoken,
    bytes_to_unicode,
)
from milepost.llm.texts import TextBatch


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[BatchTokenizer]:
    """Broadcast a driver-local tokenizer file. Its size scales with the vocabulary, not the data."""
    return spark.sparkContext.broadcast(
        BatchTokenizer(Path(path).read_text(encoding="utf-8"))
    )


class BatchTokenizer:
    """Encodes untruncated texts, matching ``tokenizers`` with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_plain_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                map(config["model"].get, ("dropout", "end_of_word_suffix", "unk_token"))
            )
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]

    def encode(self, texts: TextBatch) -> TokenBatch:
        if self._can_cut(texts):
            return self._stretches.encode(texts)
        ids = [self._encoding(text).ids for text in texts.to_arrow().to_pylist()]
        return TokenBatch(
            np.fromiter(chain(*ids), np.int32), lengths_to_offsets(list(map(len, ids)))
        )

    def spans(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends as batch-wide code point offsets, plus per-text token offsets.

        A token that covers part of a multi-byte character spans the whole character.
        """
        if self._can_cut(texts):
            tokens = self._stretches.encode(texts)
            byte_offsets = lengths_to_offsets(self._token_bytes[tokens.ids])
            char_counts = np.cumsum(texts.data & 0xC0 != 0x80, dtype=np.int32)
            return (
                char_counts[byte_offsets[:-1]] - 1,
                char_counts[byte_offsets[1:] - 1],
                tokens.offsets,
            )
        spans = [self._encoding(text).offsets for text in texts.to_arrow().to_pylist()]
        token_counts = list(map(len, spans))
        text_starts = np.repeat(texts.chars_before(texts.offsets[:-1]), token_counts)
        starts, ends = (
            np.array(list(chain(*spans)), np.int64).reshape(-1, 2).T + text_starts
        )
        return starts, ends, lengths_to_offsets(token_counts)

    def _can_cut(self, texts: TextBatch) -> bool:
        """Return whether the texts can be encoded as independent segments.

        Added tokens are matched before pre-tokenization, so they can cross segment boundaries.
        """
        data = texts.data.tobytes()
        return self._is_plain_byte_level and not any(
            token in data for token in self._added
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _stretches(self) -> CachedSegmentEncoder:
        tokenizer = self._tokenizer
        tokenize_pretoken = self._tokenizer.model.tokenize

        def encode_segment(segment: bytes) -> list[int]:
            if is_single_pretoken(text := segment.decode()):
                return [
                    token.id for token in tokenize_pretoken(bytes_to_unicode(segment))
                ]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return CachedSegmentEncoder(encode_segment)

    def _encoding(self, text: bytes) -> Encoding:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False)
