"""Store a tokenized corpus in shards that can be queried without decoding all tokens.

A store is a directory containing ``shards`` and a Parquet ``manifest`` that lists them. Each shard
is a single checksummed Zstandard frame with this little-endian layout:

    8 bytes   magic number ``WAVELET1``
    3 x u64   plane count, token count and document count
    i64 each  document ids, then null flags (1 if the id is null, else 0), then token counts
    planes    bit planes of the token wavelet matrix, each padded to ``wavelet.plane_bytes``
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, make_valid_utf8, xxhash64

from milepost.llm import files
from milepost.llm.arrays import list_array, lengths_to_offsets, slices
from milepost.llm.texts import SLICE_BYTES, TextBatch, iter_text_slices
from milepost.llm.tokenizer import BatchTokenizer, broadcast_tokenizer
from milepost.llm.wavelet import BitPlane, WaveletMatrix, plane_bytes
from milepost.llm.workers import map_batches
from milepost.sources.scratch import materialize

SHARD_TOKENS = 1 << 23

_LOOKUP_BATCH_SIZE = 1 << 16
_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8s3Q")
_MANIFEST_SCHEMA = (
    "file string, task bigint, task_start bigint, n_tokens bigint, n_docs bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``folder`` must be a new directory. A shard is closed after the document that brings it to
    ``shard_tokens``, so documents are never split and a task buffers roughly that many tokens.
    The manifest is written last.

    Null text is treated as empty and produces only ``end_id``. Null ids sort last, ties are broken
    by text hash, and duplicate rows are kept. Empty input produces no shards.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is no token id")
    spark = docs_df.sparkSession
    files.create_directory(spark, folder)
    write_partition = partial(
        _write_shards,
        files.create_directory(spark, f"{folder}/shards"),
        broadcast_tokenizer(spark, tokenizer_file),
        end_id,
        shard_tokens,
    )
    sort_keys = asc_nulls_last("doc_id"), asc("tie")
    df = docs_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = map_batches(
        df.select("doc_id", make_valid_utf8("text")), write_partition, _MANIFEST_SCHEMA
    )
    shards_df = materialize(shards_df, "shards")

    # The unpartitioned window sees only one row per task, regardless of shard or document count.
    task_totals_df = shards_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    manifest_df = shards_df.join(
        task_totals_df.select("task", task_offset.alias("before")), "task"
    )
    start = (col("before") + col("task_start")).alias("start")
    manifest_df.select("file", start, "n_tokens", "n_docs").write.parquet(
        f"{folder}/manifest"
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a token store. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._shards = files.to_qualified_uri(spark, f"{folder}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            for columns, ids, offsets in shard.documents(shard_start):
                yield columns | {"token_ids": list_array(offsets, ids.view("<i4"))}

        return self._scan(
            self.manifest, read_shard, f"{_DOCUMENT_SCHEMA}, token_ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Like ``documents``, but replace the 32-bit token ids with their CRC-32, ``ids_crc32``."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            for columns, ids, offsets in shard.documents(shard_start):
                yield columns | {
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)]
                }

        return self._scan(
            self.manifest, read_shard, f"{_DOCUMENT_SCHEMA}, ids_crc32 bigint"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for [start, end), reading only overlapping shards."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            local_range = range(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            )
            for batch_start in local_range[::_LOOKUP_BATCH_SIZE]:
                positions = np.arange(
                    batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, local_range.stop)
                )
                yield {
                    "position": shard_start + positions,
                    "token_id": shard.tokens.access(positions),
                }

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._scan(
            self.manifest.filter(overlaps),
            read_shard,
            "position bigint, token_id bigint",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the count ``n`` of each ``token_id``, using two rank queries per plane and shard."""
        unique_ids = sorted(set(token_ids))

        def read_shard(shard: Shard, _: int) -> Iterator[dict]:
            counts = np.fromiter(map(shard.tokens.count, unique_ids), np.int64)
            yield {"token_id": np.array(unique_ids, np.int64), "n": counts}

        shard_counts_df = self._scan(
            self.manifest, read_shard, "token_id bigint, n bigint"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            offsets = lengths_to_offsets(shard.lengths)
            for positions in shard.tokens.occurrences(token_id):
                doc_indices = np.searchsorted(offsets, positions, "right") - 1
                yield {
                    "position": shard_start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - offsets[doc_indices],
                }

        return self._scan(
            self.manifest, read_shard, "position bigint, doc_id bigint, offset bigint"
        )

    def _scan(
        self,
        manifest_df: DataFrame,
        read_shard: Callable[[Shard, int], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self._shards

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with files.open_file(f"{folder}/{entry['file']}") as file:
                    shard = Shard.from_bytes(file.read())
                yield from map(pa.record_batch, read_shard(shard, entry["start"]))

        return map_batches(
            files.repartition_work_items(manifest_df.select("file", "start")),
            scan,
            schema,
        )


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: complete documents with their tokens concatenated."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        planes = [plane.packed for plane in self.tokens.planes]
        header = _HEADER.pack(_MAGIC, len(planes), len(self.tokens), len(self.lengths))
        ids = self.doc_ids.fill_null(0)
        is_null = self.doc_ids.is_null()
        doc_metadata = np.array([ids, is_null, self.lengths], "<i8")
        content = b"".join([header, doc_metadata, *planes])
        return zstandard.ZstdCompressor(write_checksum=True).compress(content)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Shard:
        content = zstandard.decompress(compressed)
        magic, n_planes, n_tokens, n_docs = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError(f"a token shard starts with {_MAGIC}, not {magic}")
        doc_metadata = np.frombuffer(content, "<i8", 3 * n_docs, _HEADER.size)
        ids, is_null, lengths = doc_metadata.reshape(3, -1)
        packed = np.frombuffer(
            content, np.uint8, offset=_HEADER.size + doc_metadata.nbytes
        )
        rows = packed.reshape(n_planes, plane_bytes(n_tokens))
        planes = [BitPlane(row, n_tokens) for row in rows]
        return cls(pa.array(ids, mask=is_null > 0), lengths, WaveletMatrix(planes))

    def documents(
        self, shard_start: int
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Yield document batches as (metadata columns, token ids, offsets into those ids)."""
        ids = self.tokens.values()
        offsets = lengths_to_offsets(self.lengths)
        for row_slice in slices(self.lengths, SLICE_BYTES):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            columns = {
                "doc_id": self.doc_ids[row_slice],
                "start": shard_start + bounds[:-1],
                "n_tokens": self.lengths[row_slice],
            }
            yield columns, ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]


def _write_shards(
    folder: str,
    tokenizer: Broadcast[BatchTokenizer],
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    encoded = _encode_documents(tokenizer.value, end_id, batches)
    for shard_index, shard in enumerate(
        iter(partial(_next_shard, encoded, shard_tokens), None)
    ):
        file_name = f"{partition_id:06d}-{shard_index:05d}.wavelet"
        with files.create(f"{folder}/{file_name}") as file:
            file.write(shard.to_bytes())
        entry = {"file": file_name, "task": partition_id, "task_start": token_offset}
        counts = {"n_tokens": len(shard.tokens), "n_docs": len(shard.lengths)}
        yield pa.RecordBatch.from_pylist([entry | counts])
        token_offset += len(shard.tokens)


def _encode_documents(
    tokenizer: BatchTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_ids, texts in (batch.columns for batch in batches):
        for row_slice in iter_text_slices(texts):
            tokens = tokenizer.encode(TextBatch.of(texts[row_slice]))
            ids = np.insert(tokens.ids, tokens.offsets[1:], end_id)
            ids = ids.astype(np.min_scalar_type(ids.max()))
            bounds = pairwise(
                (tokens.offsets + np.arange(len(tokens.offsets))).tolist()
            )
            yield from zip(
                doc_ids[row_slice].to_pylist(),
                (ids[start:end] for start, end in bounds),
            )


def _next_shard(
    encoded: Iterator[tuple[int | None, np.ndarray]], room: int
) -> Shard | None:
    doc_ids, token_arrays = [], []
    for doc_id, ids in encoded:
        doc_ids.append(doc_id)
        token_arrays.append(ids)
        if (room := room - len(ids)) <= 0:
            break
    if not token_arrays:
        return None
    lengths = np.array([len(ids) for ids in token_arrays])
    return Shard(
        pa.array(doc_ids, pa.int64()),
        lengths,
        WaveletMatrix.of(np.concatenate(token_arrays)),
    )
