"""Small synthetic text datasets that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\n\nline\nline\n \n \nline \nline\n",
    "École İSTANBUL Kelvin straße 日本語のテキスト 🙂🙂 é",
    "no break   em\u0085next　 wide  \x1c\x1f end",
    "nul\x00inside it's don't 'quoted' I'LL x'  'y <|endoftext|> a_b-c #1 $2.50 50% <a|b>",
    "  leading and trailing  ",
    "same words again " * 6,
    "same words again " * 6,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words, ``n_words`` words in total."""
    rng = random.Random(seed)
    syllables = ["the", "an", "ri", "on", "st", "él", "ma", "ko", "ver", "in", "lu"]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(n_words)
    )


# Exceeds the slice size used to process batches.
LONG_TEXT = prose(0, 200_000)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to ``"extra"``."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "odd.na`me")))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
