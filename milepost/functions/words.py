"""Word tokenization for the search and lookup tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    split,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def spaced_words(text: Column | str) -> Column:
    """Extract words (runs of Unicode letters and digits) as a lowercase, space-separated string.

    Lowercasing happens after extraction because it can turn one letter into a letter plus a
    combining mark, which would split the word. Null text yields an empty string.
    """
    return lower(concat_ws(" ", regexp_extract_all(text, lit(_WORD_PATTERN), 0)))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words from ``spaced_words`` as an array."""
    return array_remove(array_distinct(split(spaced_words(text), " ")), "")
