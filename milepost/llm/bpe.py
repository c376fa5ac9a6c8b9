"""Byte-level BPE encoding and decoding from a token ranks file, backed by SentencePiece.

Rank-based BPE merges the adjacent pair whose concatenation has the lowest rank, leftmost first.
SentencePiece's BPE does the same by highest score, so the ranks are converted to a SentencePiece
model with one character per byte, each piece scored by its negated rank, and no normalisation.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from milepost.llm.arrays import (
    list_array,
    lengths_to_offsets,
    slices,
    struct_array,
    segment_sums,
)
from milepost.llm.columns import expand_struct
from milepost.llm.stretches import (
    SPLIT_PATTERN,
    CachedSegmentEncoder,
    unicode_to_bytes,
    is_single_pretoken,
    bytes_to_unicode,
)
from milepost.llm.texts import SLICE_BYTES, TextBatch, map_texts
from milepost.llm.workers import map_values

# Scores are 32-bit floats, which represent integers exactly up to this limit.
_MAX_RANKS = 1 << 24
# Enum values from SentencePiece's model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode each text into a ``token_ids`` column. Null text yields an empty array.

    There are no special tokens: their names are encoded like any other text. Rows are encoded
    independently and without a shuffle, so duplicate rows get identical ids.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    ids = map_texts(lambda texts: broadcast_codec.value.encode(texts), "array<int>")
    return expand_struct(docs, F.struct(ids.alias("token_ids")))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The result is binary because a sequence of ids may end mid-character. It is null if
    ``token_ids`` is null, or if any id is null or out of vocabulary.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slices(
                ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield broadcast_codec.value.decode(ids[chunk])

    decoded = map_values("token_ids", decode_batches, "binary")
    return expand_struct(df, F.struct(decoded.alias("decoded")))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one pass, without sending the ids back to Python."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: TextBatch) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return struct_array(token_ids=ids, decoded=broadcast_codec.value.decode(ids))

    result = map_texts(
        encode_and_decode, "struct<token_ids: array<int>, decoded: binary>"
    )
    return expand_struct(docs, result)


class BytePairCodec:
    """A BPE codec that uses token ranks as ids. The vocabulary size bounds its broadcast size."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < _MAX_RANKS for rank in ranks.values()
        ):
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {_MAX_RANKS}"
            )
        self.model = build_sentencepiece_model(ranks)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a ranks file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def encode(self, texts: TextBatch) -> pa.ListArray:
        tokens = self._stretches.encode(texts)
        return list_array(tokens.offsets, tokens.ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        is_valid = segment_sums(np.asarray(pieces.is_null()), offsets) == 0
        is_valid &= np.asarray(id_lists.is_valid())

        joined = TextBatch.of(pieces)
        decoded = (
            TextBatch(joined.data, joined.offsets[offsets]).to_arrow().cast(pa.binary())
        )
        return decoded.take(pa.array(np.arange(len(decoded)), mask=~is_valid))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        """Map each piece to the rank recovered from its score, in piece id order."""
        piece_ids = list(range(self._processor.unk_id()))
        pieces = self._processor.id_to_piece(piece_ids)
        scores = self._processor.get_score(piece_ids)
        return {piece: -int(score) for piece, score in zip(pieces, scores)}

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {
            rank: unicode_to_bytes(piece) for piece, rank in self._ranks.items()
        }
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @cached_property
    def _stretches(self) -> CachedSegmentEncoder:
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        apply_merges = self._processor.encode
        ranks = self._ranks
        rank_by_piece_id = list(ranks.values())

        def encode_segment(segment: bytes) -> list[int]:
            ids, text = [], segment.decode()
            for pre_token in (
                [text]
                if is_single_pretoken(text)
                else (match for match, _ in pre_tokenize(text))
            ):
                piece = bytes_to_unicode(pre_token.encode())
                # An in-vocabulary pre-token is a single token, even if no merges produce it.
                if piece in ranks:
                    ids.append(ranks[piece])
                else:
                    ids += [
                        rank_by_piece_id[piece_id] for piece_id in apply_merges(piece)
                    ]
            return ids

        return CachedSegmentEncoder(encode_segment)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised ``ModelProto``. Its last piece is the unknown token, never emitted."""

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return _encode_proto_field(
            1,
            _encode_proto_field(1, piece.encode())
            + _encode_proto_field(2, score)
            + _encode_proto_field(3, piece_type),
        )

    tokens = sorted(filter(None, ranks), key=ranks.get)
    pieces = [
        encode_piece(bytes_to_unicode(token), float(-ranks[token]), _NORMAL_PIECE)
        for token in tokens
    ]
    unknown_piece = encode_piece("<no token>", 0.0, _UNKNOWN_PIECE)
    trainer_spec = _encode_proto_field(3, _BPE_MODEL)
    # Fields 3 to 5 disable the dummy prefix, whitespace trimming and whitespace escaping.
    normalizer_spec = _encode_proto_field(1, b"identity") + b"".join(
        _encode_proto_field(field_number, 0) for field_number in (3, 4, 5)
    )
    return b"".join(
        [
            *pieces,
            unknown_piece,
            _encode_proto_field(2, trainer_spec),
            _encode_proto_field(3, normalizer_spec),
        ]
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
