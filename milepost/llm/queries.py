"""Queries that run each operator on a data directory and return flat results for comparison."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    concat_ws,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from milepost.llm import bpe, quality
from milepost.llm.decontamination import find_contamination
from milepost.llm.license_rules import FAMILY_RULES, RULES
from milepost.llm.licenses import scan_licenses
from milepost.llm.secret_scan import find_secrets
from milepost.llm.simhash import group_near_duplicates
from milepost.llm.stretches import get_vocabulary_path
from milepost.llm.token_counts import count_tokens, line_sections
from milepost.llm.token_shards import write_token_store
from milepost.llm.warc import read_warc, write_warc
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for a query. Not every query has one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(_join_with_commas("items"), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'crawl')}/archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match offsets for the three base families."""
    family_rule_indices = [RULES.index(rule) for rule in FAMILY_RULES]
    scanned_docs = scan_licenses(read_table(spark, data_dir, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(family_rule_indices)
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        _array_size(base_detections).alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        _join_with_commas(sort_array(array_distinct(base_detections["label"]))).alias(
            "base_labels"
        ),
        _join_with_commas(
            sort_array(array_union(base_detections["label"], "labels"))
        ).alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document line, with line-level and document-level token counts."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs, line_sections(), get_vocabulary_path(TOKENIZER_FILE)
    )
    lines = posexplode("sections").alias("line_no", "line")
    lines = token_counts.select("doc_id", col("n_tokens").alias("doc_tokens"), lines)
    return lines.select("doc_id", "line_no", "line.*", "doc_tokens")


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards and return each one's stored location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "tokens")
    store = write_token_store(
        docs, f"{scratch_dir}/store", get_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return store.checksums()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model from the labels and return each document's metrics and pass/fail flags."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.assess_quality(docs, quality.fit(docs, trusted_docs)).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of secrets in each document without exposing their values.

    ``spans`` covers full matches. ``value_spans`` excludes the variable names in assignments.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str, start_field: str = "start") -> Column:
        fields = ("kind", start_field, "end")
        return _join_with_commas(
            transform(
                secrets,
                lambda secret: concat_ws(":", *(secret[field] for field in fields)),
            )
        )

    base_kinds = "assign", "access", "hex"
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans("secrets", "value_start").alias("value_spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, then hash its token IDs and decoded bytes."""
    codec = bpe.BytePairCodec.from_file(get_vocabulary_path(RANKS_FILE))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(_join_with_commas(col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")
