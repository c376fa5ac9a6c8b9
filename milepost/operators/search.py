"""Exact top-k keyword search for many queries over a large corpus.

Joining queries and documents on words would produce nearly a cross join, because common words
occur in almost every query and document. To avoid shuffling either side, queries are broadcast
in bounded-size blocks and each task scores the documents that it reads.

The corpus is searched in exponentially growing batches of files. Each query's current k-th hit
is a threshold that later tasks must beat to emit a result, so the number of shuffled hits grows
with the number of batches, which is logarithmic in the corpus size.
"""

from __future__ import annotations

import math
import random
import sys
from collections.abc import Iterator
from enum import Enum
from typing import Any, NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    regexp_count,
    row_number,
    split,
    when,
    xxhash64,
)

from milepost.frames import union_by_name
from milepost.functions.words import distinct_words, spaced_words
from milepost.operators.joins import salted_join
from milepost.operators.skew import find_hot_keys
from milepost.session import task_rows
from milepost.sources.scratch import materialize, materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Scores are compared after rounding to this many decimals. Ties go to the lower document id.
SCORE_DECIMALS = 6

_FIRST_WAVE_FILES = 16
_BATCH_GROWTH_FACTOR = 8
_SCORES_PER_BATCH = 1 << 20
_HIT_DTYPE = np.dtype(
    [("query", "i8"), ("doc_id", "i8"), ("score", "f8"), ("level", "f8")]
)

# Pickle the scorer by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Ranking(Enum):
    """The scoring function used to rank documents for a query."""

    SHARED_WORDS = "the number of distinct query words in the document"
    BM25 = "rare words count more, and long documents do not dominate"


class PreparedCorpus(NamedTuple):
    """Materialized, tokenized documents and the corpus statistics needed for ranking."""

    texts: DataFrame
    totals: dict[str, Any]


def prepare_corpus(corpus: DataFrame, ranking: Ranking) -> PreparedCorpus:
    """Tokenize and materialize a corpus for reuse across searches with the same ranking."""
    doc_length = when(col("words") != "", regexp_count("words", lit(" ")) + 1)
    bm25_aggs = {"documents": count(doc_length), "mean_length": avg(doc_length)}
    docs, corpus_stats = materialize_with_metrics(
        corpus.select("doc_id", spaced_words("text").alias("words")),
        "search-texts",
        **(bm25_aggs if ranking is Ranking.BM25 else {}),
    )
    return PreparedCorpus(docs, corpus_stats)


def search(
    queries: DataFrame, corpus: DataFrame | PreparedCorpus, top_k: int, ranking: Ranking
) -> DataFrame:
    """Return ``(query, hit_rank, doc_id, score)`` for each query's ``top_k`` matching documents.

    A document matches if it shares at least one word with the query. ``queries`` has a unique
    ``query`` key and a ``text``; ``corpus`` has a unique integer ``doc_id`` and a ``text``.
    Case, punctuation and word order are ignored.
    """
    docs, corpus_stats = (
        corpus
        if isinstance(corpus, PreparedCorpus)
        else prepare_corpus(corpus, ranking)
    )
    terms = queries.select(
        "query", explode(distinct_words("text")).alias("word")
    ).distinct()
    terms, metrics = materialize_with_metrics(
        terms.withColumn("weight", lit(1.0)), "search-terms"
    )
    if ranking is Ranking.BM25:
        terms = _weight_by_idf(terms, metrics["rows"], docs, corpus_stats["documents"])

    num_blocks = max(math.ceil(metrics["rows"] / task_rows(queries.sparkSession)), 1)
    block_hits = []
    for block_id in range(num_blocks):
        block_terms = terms.filter(pmod(xxhash64("query"), lit(num_blocks)) == block_id)
        block_hits.append(
            _search_block(block_terms, docs, top_k, corpus_stats.get("mean_length"))
        )
    return union_by_name(block_hits).select("query", "hit_rank", "doc_id", "score")


def _weight_by_idf(
    terms: DataFrame, num_terms: int, docs: DataFrame, num_docs: int
) -> DataFrame:
    doc_words = docs.select(explode(array_distinct(split("words", " "))).alias("word"))
    hot_keys = find_hot_keys(terms, ["word"], num_terms)
    terms = salted_join(
        terms, doc_words.groupBy("word").count(), ["word"], hot_keys=hot_keys
    )
    idf = log(1 + (num_docs - col("count") + 0.5) / (col("count") + 0.5))
    return materialize(
        terms.select("query", "word", idf.alias("weight")), "search-terms"
    )


def _search_block(
    terms: DataFrame, docs: DataFrame, top_k: int, mean_length: float | None
) -> DataFrame:
    spark = terms.sparkSession
    broadcast_terms = spark.sparkContext.broadcast(terms.toArrow())
    shard_bytes = 8 * task_rows(spark)
    key_type = terms.schema["query"].dataType.simpleString()
    # Spark applies the rank limit before and after this window's shuffle, avoiding skew by query.
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("level"), "doc_id")
    )

    def search_files(files: list[str], previous_hits: list[DataFrame]) -> DataFrame:
        kth_hits = [
            df.filter(col("hit_rank") == top_k).toArrow() for df in previous_hits
        ]
        broadcast_thresholds = spark.sparkContext.broadcast(kth_hits)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = _Scorer(
                broadcast_terms.value, top_k, mean_length, *broadcast_thresholds.value
            )
            for batch in batches:
                for indices in _chunk_indices(
                    pc.binary_length(batch["words"]).to_numpy(), shard_bytes
                ):
                    scorer.add(batch.take(indices).sort_by("doc_id"))
            yield scorer.best()

        batch_docs = spark.read.schema(docs.schema).parquet(*files)
        schema = f"query {key_type}, doc_id bigint, score double, level double"
        candidates = union_by_name(
            [batch_docs.mapInArrow(search_partition, schema), *previous_hits]
        )
        return candidates.withColumn("hit_rank", rank).filter(col("hit_rank") <= top_k)

    files = sorted(map(unquote, docs.inputFiles()))
    offset = _FIRST_WAVE_FILES
    random.Random(0).shuffle(files)
    top_hits = search_files(files[:offset], [])
    while offset < len(files):
        top_hits = search_files(
            files[offset : offset * _BATCH_GROWTH_FACTOR],
            [materialize(top_hits, "search-hits")],
        )
        offset *= _BATCH_GROWTH_FACTOR
    return top_hits


def _chunk_indices(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into contiguous chunks of about ``target_size`` in total size."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk_ids)) + 1)


class _Scorer:
    """Tracks each query's top-k hits in one task. ``level`` is the rounded score used for ranking."""

    def __init__(
        self,
        terms: pa.Table,
        top_k: int,
        mean_length: float | None,
        thresholds: pa.Table | None = None,
    ):
        # A fixed summation order gives identical documents identical scores in every task.
        terms = terms.sort_by([("query", "ascending"), ("word", "ascending")])
        self._keys = pc.unique(terms["query"])
        self._vocabulary = pc.unique(terms["word"])
        self._query_of = pc.index_in(terms["query"], self._keys).to_numpy()
        self._word_of = pc.index_in(terms["word"], self._vocabulary).to_numpy()
        self._weights = terms["weight"].to_numpy()
        self._hits, self._mean_length = top_k, mean_length

        self._kept, self._floors = np.empty(0, _HIT_DTYPE), np.zeros(
            len(self._keys), _HIT_DTYPE
        )
        self._floors["level"] = -np.inf
        if thresholds:
            query_idx = pc.index_in(thresholds["query"], self._keys).to_numpy()
            for name in ("doc_id", "level"):
                self._floors[name][query_idx] = thresholds[name].to_numpy()

    def add(self, shard: pa.RecordBatch) -> None:
        """Score a shard sorted by ``doc_id``, skipping queries that cannot reach their threshold."""
        offsets, doc_idx, weights = self._postings(shard["words"])
        doc_freqs = np.diff(offsets)[self._word_of]
        max_weights = np.maximum.reduceat(np.append(weights, 0), offsets[:-1])[
            self._word_of
        ]
        upper_bounds = np.bincount(
            self._query_of, max_weights * (doc_freqs > 0) * self._weights
        )
        is_active = (upper_bounds > 0) & (
            np.round(upper_bounds, SCORE_DECIMALS) >= self._floors["level"]
        )

        active_queries = np.flatnonzero(is_active)
        candidates = [self._kept]
        query_costs = np.bincount(self._query_of, doc_freqs).astype(int) + len(shard)
        for chunk in filter(
            len, _chunk_indices(query_costs[active_queries], _SCORES_PER_BATCH)
        ):
            query_idx = active_queries[chunk]
            term_idx = np.arange(
                *np.searchsorted(self._query_of, [query_idx[0], query_idx[-1] + 1])
            )
            term_idx = term_idx[is_active[self._query_of[term_idx]]]
            sizes = doc_freqs[term_idx]
            posting_idx = np.repeat(
                offsets[self._word_of[term_idx]] - (sizes.cumsum() - sizes), sizes
            )
            posting_idx += np.arange(len(posting_idx))
            row_idx = np.repeat(
                np.searchsorted(query_idx, self._query_of[term_idx]), sizes
            )
            term_scores = weights[posting_idx] * np.repeat(
                self._weights[term_idx], sizes
            )
            scores = np.bincount(
                row_idx * len(shard) + doc_idx[posting_idx],
                term_scores,
                len(chunk) * len(shard),
            )
            candidates.append(
                self._leaders(
                    query_idx, shard["doc_id"], scores.reshape(len(chunk), -1)
                )
            )
        self._keep_best(np.concatenate(candidates))

    def best(self) -> pa.RecordBatch:
        columns = {name: self._kept[name].copy() for name in _HIT_DTYPE.names}
        return pa.record_batch(columns | {"query": self._keys.take(columns["query"])})

    def _postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index: posting list offsets per word, document indices and weights."""
        words = pc.split_pattern(texts, " ")
        word_idx = (
            pc.index_in(words.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        posting_keys = (
            word_idx.astype(np.int64) * len(texts)
            + pc.list_parent_indices(words).to_numpy()
        )
        posting_keys, term_freqs = np.unique(
            posting_keys[word_idx >= 0], return_counts=True
        )
        offsets = np.searchsorted(
            posting_keys, np.arange(len(self._vocabulary) + 1) * len(texts)
        )
        doc_idx = posting_keys % len(texts)
        if self._mean_length is None:
            return offsets, doc_idx, np.ones(len(doc_idx))
        relative_length = words.value_lengths().to_numpy()[doc_idx] / self._mean_length
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        return offsets, doc_idx, (BM25_K1 + 1) * term_freqs / (term_freqs + length_norm)

    def _leaders(
        self, query_idx: np.ndarray, doc_ids: pa.Array, scores: np.ndarray
    ) -> np.ndarray:
        """Return hits for each row's top-k positive scores, including the first k ties at the cutoff."""
        rounded_scores = np.round(scores, SCORE_DECIMALS)
        kth = -min(self._hits, len(doc_ids))
        cutoffs = np.partition(rounded_scores, kth)[:, [kth]]
        is_tied = rounded_scores == cutoffs
        is_candidate = (rounded_scores > cutoffs) | is_tied & (
            is_tied.cumsum(axis=1) <= self._hits
        )
        row_idx, doc_idx = hit_idx = np.nonzero(is_candidate & (scores > 0))
        columns = (
            query_idx[row_idx],
            doc_ids.to_numpy()[doc_idx],
            scores[hit_idx],
            rounded_scores[hit_idx],
        )
        return np.rec.fromarrays(columns, _HIT_DTYPE)

    def _keep_best(self, hits: np.ndarray) -> None:
        thresholds = self._floors[hits["query"]]
        wins_tie = (hits["level"] == thresholds["level"]) & (
            hits["doc_id"] <= thresholds["doc_id"]
        )
        hits = hits[(hits["level"] > thresholds["level"]) | wins_tie]
        hits = hits[np.lexsort((hits["doc_id"], -hits["level"], hits["query"]))]
        ranks = np.arange(len(hits)) - np.searchsorted(hits["query"], hits["query"]) + 1
        self._kept, kth_hits = hits[ranks <= self._hits], hits[ranks == self._hits]
        self._floors[kth_hits["query"]] = kth_hits
