"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``. All but the last preserve the columns of ``docs``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from milepost.llm import bpe, quality
from milepost.llm.columns import text_or_empty
from milepost.llm.decontamination import drop_contaminated
from milepost.llm.queries import RANKS_FILE
from milepost.llm.secret_scan import redact_secrets
from milepost.llm.simhash import SimHash, drop_near_duplicates
from milepost.llm.stretches import get_vocabulary_path
from milepost.session import build_session
from milepost.sources.scratch import RollingCheckpoint
from milepost.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted documents.

    Null and empty texts are dropped. With no trusted documents, only the first two rules apply.
    """
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, quality.fit(docs, trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(docs, SimHash(shingle_words=4, max_distance=4))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null texts stay null."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and ``n_tokens``. Null text yields no tokens.

    ``is_lossless`` indicates whether decoding the ids reproduces the text byte for byte.
    """
    encoded_df = bpe.round_trip(
        docs, bpe.BytePairCodec.from_file(get_vocabulary_path(RANKS_FILE))
    )
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == text_or_empty().cast("binary"),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    A checkpoint is deleted once the next is complete, so at most two copies of the corpus are kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for name, stage in STAGES:
        docs, _ = checkpoint.advance(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
