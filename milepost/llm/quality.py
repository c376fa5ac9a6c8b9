"""Filter documents by their similarity to trusted text relative to the raw corpus.

Both corpora are modeled as multinomials over hashed n-grams (based on Xie et al., "Data Selection
for Language Models via Importance Resampling", NeurIPS 2023). A document's score is its
log-likelihood ratio per n-gram, and selection uses a fixed threshold instead of resampling.

The model uses byte n-grams rather than word n-grams. Well-formed texts in the same language share
nearly all of them, so a small trusted set is enough, and documents are not penalized for
containing rare words or having duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, make_valid_utf8, xxhash64

from milepost.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    factorize_rows,
    struct_array,
    segment_sums,
    sliding_windows,
)
from milepost.llm.columns import expand_struct
from milepost.llm.texts import (
    NON_WHITESPACE,
    TextBatch,
    WordBatch,
    build_byte_table,
    map_texts,
    iter_text_slices,
)
from milepost.llm.workers import map_batches

MAX_TRUSTED_DOCS = 200_000

_FIXED_POINT_SCALE = 1_000_000
_REPEAT_WINDOW = 5
_SYMBOL_TABLE = build_byte_table(rb"[#*$%&|<>]")
_NON_NEWLINE_TABLE = build_byte_table(rb"[^\n]")
_ASSESSMENT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, base_failed: boolean, kept: boolean, log_ratio: double>"
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of ``length`` bytes to ``2 ** bits`` buckets."""

    length: int = 3
    bits: int = 18

    def __post_init__(self) -> None:
        if self.length < 1 or not 1 <= self.bits <= 24:
            raise ValueError(f"out of range: {self}")

    @property
    def size(self) -> int:
        return 1 << self.bits

    def buckets(self, texts: TextBatch) -> np.ndarray:
        """Return the bucket of the n-gram at each byte offset, or ``size`` if it is incomplete."""
        padded = np.concatenate([texts.data, np.zeros(self.length, np.uint8)])
        hashes = np.zeros(len(texts.data), np.uint32)
        for offset in range(self.length):
            hashes *= np.uint32(257)
            hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
        hashes >>= 32 - self.bits
        tail_lengths = np.minimum(texts.lengths, self.length - 1)
        hashes[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
            self.size
        )
        return hashes

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count n-grams per bucket in ``docs``, pre-aggregating within each partition."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.size + 1, np.int64)
            for (strings,) in (batch.columns for batch in batches):
                for row_slice in iter_text_slices(strings):
                    buckets = self.buckets(TextBatch.of(strings[row_slice]))
                    counts += np.bincount(buckets, minlength=len(counts))
            nonzero_buckets = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )

        texts = docs.select(make_valid_utf8("text"))
        partial_sums = map_batches(texts, count_partition, "bucket bigint, n bigint")
        sums = partial_sums.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.size, np.int64)
        counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
        return counts


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios, stored in fixed point (millionths) so sums are exact in any order."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def log_ratios(self, texts: TextBatch) -> np.ndarray:
        sums = segment_sums(
            np.append(self.weights, 0).take(self.ngrams.buckets(texts)), texts.offsets
        )
        return (
            sums
            / np.maximum(texts.lengths - self.ngrams.length + 1, 1)
            / _FIXED_POINT_SCALE
        )


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Text similar to the trusted set scores about 0. The default log ratio threshold still accepts a
    language or genre whose share of the trusted set is only 60% of its share of the raw corpus.
    """

    least_words: int = 10
    most_repeat_percent: int = 20
    least_log_ratio: float = -0.5


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, most: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Return documents that have ``quality`` 1 and are not marked ``toxic`` in ``labels``.

    Labels are aggregated by ID, and a single negative label excludes the document. Nulls are
    ignored. If more than ``most`` IDs qualify, those with the smallest hashes are sampled. This
    limits the size of the broadcast used to avoid shuffling the documents.
    """
    is_trusted = expr("every(quality = 1) AND NOT any(toxic <=> 1)").alias("is_good")
    trusted_ids = (
        labels.groupBy("doc_id").agg(is_trusted).filter("is_good").select("doc_id")
    )
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit(
    raw_docs: DataFrame, trusted_docs: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> QualityModel:
    """Fit a quality model from the ``text`` n-gram counts of ``trusted_docs`` and ``raw_docs``.

    Raw counts are scaled to the trusted total and both get add-one smoothing, so buckets that are
    rare in both carry little weight. If either DataFrame has no n-grams, all weights are 0.
    """
    raw_counts = ngrams.count(raw_docs)
    trusted_counts = ngrams.count(trusted_docs)
    if not raw_counts.any():
        raw_counts = trusted_counts
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    weights = np.log1p(trusted_counts) - np.log1p(expected_counts)
    return QualityModel(ngrams, np.rint(weights * _FIXED_POINT_SCALE).astype(np.int64))


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by five-word windows that repeat
    within the text. ``base_failed`` is true if there are too few words or too many repeats.
    Otherwise, ``kept`` is true if ``log_ratio`` is at least the threshold.

    Null or empty text gets 0 for every metric and fails. Duplicate texts produce identical results.
    """
    return expand_struct(docs, _build_assessment_column(docs, model, thresholds))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, without adding columns."""
    return docs.filter(_build_assessment_column(docs, model, thresholds)["kept"])


def _build_assessment_column(
    docs: DataFrame, model: QualityModel, thresholds: QualityThresholds
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def assess_batch(texts: TextBatch) -> pa.Array:
        words = texts.words(NON_WHITESPACE)
        log_ratio = broadcast_model.value.log_ratios(texts)
        n_words = words.counts
        n_repeats = _count_repeated_words(words)
        base_failed = (n_words < thresholds.least_words) | (
            100 * n_repeats > thresholds.most_repeat_percent * n_words
        )
        texts_without_whitespace = TextBatch(
            words.spellings.data, words.spellings.offsets[words.offsets]
        )
        return struct_array(
            n_words=n_words,
            word_chars=texts_without_whitespace.char_lengths,
            n_symbols=segment_sums(texts.flags(_SYMBOL_TABLE), texts.offsets),
            n_dup_lines=_count_duplicate_lines(texts, words),
            n_repeat_words=n_repeats,
            base_failed=base_failed,
            kept=~base_failed & (log_ratio >= thresholds.least_log_ratio),
            log_ratio=log_ratio,
        )

    return map_texts(assess_batch, _ASSESSMENT_SCHEMA)


def _count_duplicate_lines(texts: TextBatch, words: WordBatch) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE_TABLE)
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    keys = np.sort(
        (offsets_to_segment_ids(lines.offsets) << 32 | lines.spellings.codes())[
            next_word > first_word
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    window_counts = np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    doc_indices = np.repeat(
        np.arange(len(window_counts), dtype=np.int32), window_counts
    )
    windows = sliding_windows(words.spellings.codes(), _REPEAT_WINDOW)[window_starts]
    window_codes = factorize_rows(np.column_stack([doc_indices, windows]))

    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        window_starts[np.bincount(window_codes)[window_codes] > 1, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.offsets)
