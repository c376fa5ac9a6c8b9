"""Detect benchmark passages in documents to keep test data from leaking into training data.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
Each n-gram of ``ngram_size`` words in an item is a Wu-Manber search pattern; a shorter item is
a single pattern. The search tables are broadcast to avoid shuffling the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    transform,
)

from milepost.frames import union_by_name
from milepost.functions.values import digest
from milepost.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    factorize_rows,
    struct_array,
    sliding_windows,
)
from milepost.llm.columns import (
    temp_column_name,
    quoted_columns,
    with_temp_column,
    text_or_empty,
    expand_struct,
)
from milepost.llm.spans import SPANS_SCHEMA, merged, expand_char_class
from milepost.llm.texts import TextBatch, WordBatch, build_byte_table, map_texts
from milepost.llm.wu_manber import WuManber
from milepost.operators.joins import salted_join
from milepost.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_WORD_CHARACTER = f"[^{expand_char_class('^A-Za-z0-9')}]"
_WORD_BYTE_TABLE = build_byte_table(_WORD_CHARACTER.encode())
_HITS_SCHEMA = f"struct<n_words: bigint, items: array<string>, word_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against benchmark items (``item_id``, ``text``).

    ``n_hit`` counts how many of the document's ``n_words`` fall within a match, and any match
    flags it as ``contaminated``. ``word_spans`` and ``spans`` hold the matched ranges in words and
    in code points. ``items`` lists the distinct IDs of the matched items as sorted strings.

    Null or empty text has no words in either input. Items with a null ID still match but are not
    listed. Duplicate documents each keep their row; duplicate items count once.

    At most ``block_bytes`` of the benchmark, or a single item, is broadcast at a time. A larger
    benchmark requires one pass over the documents per block, plus a join.
    """
    df, hits = _with_hits(docs_df, benchmark_df, ngram_size, block_bytes)
    span_lengths = transform(
        hits["word_spans"], lambda span: span["end"] - span["start"]
    )
    result = struct(
        hits["n_words"].alias("n_words"),
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_hit"
        ),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
        *(hits[name].alias(name) for name in ("items", "word_spans", "spans")),
    )
    return expand_struct(df, result, docs_df.columns)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving the rest unchanged."""
    df, hits = _with_hits(docs_df, benchmark_df, ngram_size, block_bytes)
    return df.filter(F.size(hits["spans"]) == 0).select(
        *quoted_columns(docs_df.columns)
    )


def _with_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int, block_bytes: int
) -> tuple[DataFrame, Column]:
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    indexes = (
        broadcast(_BenchmarkIndex(items, ngram_size))
        for items in _blocks(benchmark_df, block_bytes)
    )
    first_indexes = list(islice(indexes, 2))
    if len(first_indexes) == 1:
        return with_temp_column(docs_df, "hits", _search(first_indexes[0]))
    return _join_hits(docs_df, chain(first_indexes, indexes))


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    size = octet_length(concat_ws(" ", "item_id", "text")).alias("size")
    items = benchmark_df.filter(col("text") != "")
    block, buffered_bytes = [], 0
    for item in items.select(
        col("item_id").cast("string"), "text", size
    ).toLocalIterator():
        if block and buffered_bytes + item.size > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append(item)
        buffered_bytes += item.size
    yield block


def _search(index: Broadcast[_BenchmarkIndex]) -> Column:
    return map_texts(lambda texts: index.value.search(texts), _HITS_SCHEMA)


def _join_hits(
    docs_df: DataFrame, indexes: Iterable[Broadcast[_BenchmarkIndex]]
) -> tuple[DataFrame, Column]:
    """Search one block at a time, materialize only the hits, and join them back by text digest."""
    join_key = temp_column_name("digest")
    hits_col_name = temp_column_name("found")
    keyed_df = docs_df.withColumn(join_key, digest(text_or_empty()))
    block_hits = []
    for index in indexes:
        hits_df = expand_struct(keyed_df, _search(index), [join_key]).filter(
            F.size("spans") > 0
        )
        block_hits.append(materialize(hits_df, "benchmark-hits"))
        index.destroy()

    # Duplicate texts have identical hits, so collect_set keeps at most one array per block.
    def collect_hits(name: str) -> Column:
        return flatten(collect_set(name)).alias(name)

    hits_df = (
        union_by_name(block_hits)
        .groupBy(join_key)
        .agg(*map(collect_hits, ("items", "word_spans", "spans")))
    )
    hits_df = hits_df.select(
        join_key, struct("items", "word_spans", "spans").alias(hits_col_name)
    )
    joined_df = salted_join(keyed_df, hits_df, [join_key], "left", has_copies=True)

    def get_field_or_empty(name: str) -> Column:
        return coalesce(col(hits_col_name)[name], array())

    n_words = regexp_count(text_or_empty(), lit(f"{_WORD_CHARACTER}+"))
    merged_hits = struct(
        n_words.cast("long").alias("n_words"),
        sort_array(array_distinct(get_field_or_empty("items"))).alias("items"),
        *(
            merged(get_field_or_empty(name)).alias(name)
            for name in ("word_spans", "spans")
        ),
    )
    return with_temp_column(joined_df, "hits", merged_hits)


@dataclass(frozen=True)
class _NgramPatterns:
    """Distinct n-grams of one length. N-gram ``i`` occurs in ``items[offsets[i]:offsets[i+1]]``."""

    finder: WuManber
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, items: np.ndarray) -> _NgramPatterns:
        codes = factorize_rows(ngrams)
        order = np.argsort(codes)
        offsets = lengths_to_offsets(np.bincount(codes))
        return cls(WuManber(ngrams[order[offsets[:-1]]]), items[order], offsets)


class _BenchmarkIndex:
    """Search index for a block of items. Words are dictionary-encoded; unknown words map to -1.

    Each n-gram length has its own tables, so short items do not reduce the shift distance for
    longer patterns.
    """

    def __init__(self, items: list[Row], ngram_size: int):
        ids = sorted({item.item_id for item in items} - {None})
        id_to_code = {item_id: code for code, item_id in enumerate(ids)}
        item_codes = np.array(
            [id_to_code.get(item.item_id, -1) for item in items], np.int32
        )
        texts = TextBatch.of(pa.array([item.text for item in items], pa.large_string()))
        words = texts.lower().words(_WORD_BYTE_TABLE)
        encoded_words = pc.dictionary_encode(words.spellings.to_arrow())

        self._ids = pa.array(ids, pa.string())
        self._vocabulary = encoded_words.dictionary
        self._patterns = []
        lengths = np.minimum(words.counts, ngram_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            counts = words.counts[item_indices] - length + 1
            ngrams = sliding_windows(encoded_words.indices.to_numpy(), length)[
                concat_ranges(words.offsets[item_indices], counts)
            ]
            self._patterns.append(
                _NgramPatterns.of(ngrams, np.repeat(item_codes[item_indices], counts))
            )

    def search(self, texts: TextBatch) -> pa.StructArray:
        words = texts.lower().words(_WORD_BYTE_TABLE)
        word_ids = (
            pc.index_in(words.spellings.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        spans = [np.empty((2, 0), np.int64)]
        doc_item_pairs = [np.empty((2, 0), np.int64)]
        for patterns in self._patterns:
            starts, pattern_ids = patterns.finder.search(word_ids)
            ends = starts + patterns.finder.length
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            within_doc = ends <= words.offsets[doc_indices + 1]
            spans.append(np.stack([starts, ends])[:, within_doc])

            doc_indices, pattern_ids = np.unique(
                np.stack([doc_indices, pattern_ids])[:, within_doc], axis=1
            )
            item_starts = patterns.offsets[pattern_ids]
            counts = patterns.offsets[pattern_ids + 1] - item_starts
            doc_item_pairs.append(
                [
                    np.repeat(doc_indices, counts),
                    patterns.items[concat_ranges(item_starts, counts)],
                ]
            )

        doc_item_pairs = np.unique(np.concatenate(doc_item_pairs, axis=1), axis=1)
        doc_indices, items = doc_item_pairs[:, doc_item_pairs[1] >= 0]
        item_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return struct_array(
            n_words=words.counts,
            items=list_array(item_offsets, self._ids.take(items)),
            **_stretches(texts, words, *np.concatenate(spans, axis=1)),
        )


def _stretches(
    texts: TextBatch, words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Merge overlapping matches in each text and return the spans in words and in code points."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts, ends = starts[is_boundary[:-1]], ends[is_boundary[1:]]
    offsets = np.searchsorted(starts, words.offsets)

    def to_document_spans(
        doc_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(offsets))
        return list_array(
            offsets, struct_array(start=starts - doc_starts, end=ends - doc_starts)
        )

    byte_offsets = texts.offsets, words.starts[starts], words.ends[ends - 1]
    return {
        "word_spans": to_document_spans(words.offsets, starts, ends),
        "spans": to_document_spans(*map(texts.chars_before, byte_offsets)),
    }
