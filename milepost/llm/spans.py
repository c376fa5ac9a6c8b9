"""Compute match offsets within a row, using only built-in Spark functions.

Spark's regex extraction does not return offsets, and its arrays have no cumulative sum. Both are
implemented here in ``O(n log n)`` for ``n`` matches, so texts with many matches remain cheap.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
)

from milepost.functions.values import bind

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_POWERS_OF_TWO_SQL = f"array({', '.join(str(1 << power) for power in range(31))})"


def expand_char_class(char_class: str) -> str:
    """Expand the body of a regex character class into an explicit list of ASCII characters.

    Java uses a lookup table for listed characters but checks ranges sequentially, which can
    make a full-text scan several times slower.
    """
    return "".join(
        f"\\x{code:02X}"
        for code in range(128)
        if re.match(f"[{char_class}]", chr(code))
    )


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array (Hillis and Steele, CACM 1986)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - stride)
            return when(index >= stride, combine(previous, value)).otherwise(value)

        return when(stride < size(acc), transform(acc, combine_previous)).otherwise(acc)

    return aggregate(expr(_POWERS_OF_TWO_SQL), values, scan_step)


def find_matches_with_offsets(
    text: Column, pattern: Column, **length_fns: Callable[[Column], Column]
) -> Column:
    """Return the leftmost, non-overlapping matches of a pattern with their end offsets.

    Each match is a struct with its ``text`` and one end offset per entry in ``length_fns``, which
    maps a field name to a length function such as ``F.length``. ``pattern`` must never match the
    empty string, and ``text`` must be cheap to evaluate.
    """

    def add_offsets(matches: Column) -> Column:
        def zip_with_offsets(gaps: Column) -> Column:
            def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
                return running(
                    transform(
                        matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                    )
                )

            offsets = (
                compute_ends(length_fn).alias(name)
                for name, length_fn in length_fns.items()
            )
            return arrays_zip(matches.alias("text"), *offsets)

        return bind(when(size(matches) > 0, split(text, pattern)), zip_with_offsets)

    return bind(regexp_extract_all(text, pattern, 0), add_offsets)


def merged(spans: Column) -> Column:
    """Sort and merge overlapping spans, given as structs of ``start`` and exclusive ``end``."""

    def merge_sorted(spans: Column) -> Column:
        def build_merged_spans(max_ends: Column) -> Column:
            def is_span_start(start: Column, index: Column) -> Column:
                return coalesce(start >= get(max_ends, index - 1), lit(True))

            def is_span_end(end: Column, index: Column) -> Column:
                return coalesce(get(spans, index + 1)["start"] >= end, lit(True))

            starts = F.filter(spans["start"], is_span_start)
            ends = F.filter(max_ends, is_span_end)
            return arrays_zip(starts.alias("start"), ends.alias("end"))

        return bind(running(spans["end"], greatest), build_merged_spans)

    return bind(sort_array(spans), merge_sorted)
