"""The agent's retrieval tools over stored documents: keyword search and encyclopedia lookup."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from milepost.frames import ensure_min_partitions
from milepost.functions.values import digest, present
from milepost.functions.words import distinct_words
from milepost.operators.joins import salted_join
from milepost.operators.search import PreparedCorpus, Ranking, prepare_corpus, search
from milepost.registry import query
from milepost.sources.scratch import materialize, materialize_with_metrics
from milepost.sources.tables import read_table

SEARCH_HITS = 10
# The lookup tool returns one article, truncated to this many characters.
SNIPPET_CHARACTERS = 100

_MOST_BROADCAST_BYTES = 64 << 20
_POSTING_BYTES = 64


def snippet() -> Column:
    return substring("body", 1, SNIPPET_CHARACTERS).alias("snippet")


class ArticleIndex:
    """Inverted index on ``search_col`` that ranks articles by distinct words shared with a query."""

    def __init__(self, articles: DataFrame, search_col: str):
        self._articles = articles
        self._searched = search_col
        word = explode(distinct_words(search_col)).alias("word")
        self._postings, metrics = materialize_with_metrics(
            articles.select("article_id", word),
            "article-words",
            size=zeroifnull(F.sum(octet_length("word") + _POSTING_BYTES)),
        )
        self._is_small = metrics["size"] <= _MOST_BROADCAST_BYTES

    def with_articles(
        self, df: DataFrame, query_col: str, top_k: int, *output_cols: Column
    ) -> DataFrame:
        """Add ``articles``: the ``top_k`` matches for ``query_col`` in rank order, or null if none.

        Each match has its ``article_id``, ``score`` and the ``output_cols``. Ties are broken by
        lowest ID. Duplicate queries are searched only once.
        """
        keyed = df.withColumn("query", digest(query_col))
        queries = (
            keyed.filter(present(query_col))
            .groupBy("query")
            .agg(any_value(query_col).alias("text"))
        )
        details = self._articles.select("article_id", *output_cols)
        hit = struct(
            "hit_rank", col("score").cast("int").alias("score"), *details.columns
        )
        hits = salted_join(self._best(queries, top_k), details, ["article_id"])
        matches = hits.groupBy("query").agg(
            sort_array(collect_list(hit)).alias("articles")
        )
        return salted_join(keyed, matches, ["query"], "left").drop("query")

    @cached_property
    def _posting_lists(self) -> DataFrame:
        """One posting list per word. For a small index, this is all that each search broadcasts."""
        article_ids = collect_list(struct("article_id")).alias("holders")
        return materialize(
            self._postings.groupBy("word").agg(article_ids), "posting-lists"
        )

    @cached_property
    def _corpus(self) -> PreparedCorpus:
        corpus = self._articles.select("article_id", self._searched).toDF(
            "doc_id", "text"
        )
        return prepare_corpus(corpus, Ranking.SHARED_WORDS)

    def _best(self, queries: DataFrame, top_k: int) -> DataFrame:
        """Return the top hits per query. A small index is broadcast to avoid shuffling candidates."""
        if not self._is_small:
            hits = search(queries, self._corpus, top_k, Ranking.SHARED_WORDS)
            return materialize(
                hits.withColumnRenamed("doc_id", "article_id"), "article-hits"
            )
        terms = queries.select("query", explode(distinct_words("text")).alias("word"))
        matched_terms = terms.join(broadcast(self._posting_lists), "word")
        candidates = matched_terms.select("query", inline("holders")).groupBy(
            "query", "article_id"
        )
        rank_window = Window.partitionBy("query").orderBy(desc("score"), "article_id")
        scored = candidates.agg(count("*").alias("score"))
        ranked = scored.withColumn("hit_rank", row_number().over(rank_window))
        return ranked.filter(col("hit_rank") <= top_k)


def _search_documents(
    spark: SparkSession, data_dir: str, ranking: Ranking
) -> DataFrame:
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query", "text"
    )
    corpus = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return search(queries, corpus, SEARCH_HITS, ranking).withColumnRenamed(
        "query", "item_id"
    )


@query
def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten documents that share the most words with each query."""
    hits = _search_documents(spark, data_dir, Ranking.SHARED_WORDS)
    return hits.withColumn("score", col("score").cast("int"))


@query
def keyword_search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each query by BM25 score."""
    return _search_documents(spark, data_dir, Ranking.BM25)


@query
def answer_questions_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article whose title best matches each question, truncated to 100 characters."""
    runs = read_table(spark, data_dir, "agent_runs").select("run_id", "question")
    title_index = ArticleIndex(read_table(spark, data_dir, "articles"), "title")
    matches = title_index.with_articles(
        runs, "question", 1, col("title"), col("url"), snippet()
    )
    return matches.select("run_id", inline_outer("articles")).selectExpr(
        "run_id",
        "article_id",
        "int(coalesce(score, 0)) AS score",
        "title",
        "url",
        "snippet",
    )
