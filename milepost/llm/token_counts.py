"""Count tokens per section or field of a document, matching the model's tokenization.

Tokenizing sections separately gives different tokens than tokenizing the full text. Each document
is therefore encoded once, and its token character spans are matched to its sections. Both are in
the same row, so the lookup is a binary search and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from milepost.functions.values import bind
from milepost.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    struct_array,
)
from milepost.llm.columns import (
    quoted_columns,
    with_temp_column,
    text_or_empty,
    expand_struct,
)
from milepost.llm.spans import running
from milepost.llm.texts import TextBatch, map_texts
from milepost.llm.tokenizer import BatchTokenizer, broadcast_tokenizer

# Given the fraction of a token before a boundary, each rule decides if it counts on that side.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "first_char": lambda fraction: fraction > 0,
    "middle_char": lambda fraction: fraction >= 0.5,
    "last_char": lambda fraction: fraction >= 1,
}

_SECTION_SCHEMA = "name: string, start: bigint, end: bigint"
_SECTION_COUNTS_SCHEMA = (
    f"{_SECTION_SCHEMA}, n_tokens: bigint, n_crossing: bigint, token_share: double"
)


def count_tokens(
    docs: DataFrame, sections: Column, tokenizer_file: str, rule: str = "middle_char"
) -> DataFrame:
    """Add each text's total ``n_tokens`` and a ``sections`` array with per-section counts.

    A section has a ``name``, a ``start`` and an exclusive ``end`` in code points. Each token is
    attributed to the section containing the character selected by ``rule`` (the earlier one if
    there are two middle characters). ``n_crossing`` counts tokens that partially overlap a section,
    and ``token_share`` weights each token by its fractional overlap. If the sections partition
    the text, their ``n_tokens`` and ``token_share`` each sum to the total.

    Sections are counted independently and may overlap or leave gaps. Bounds are clipped to the
    text, and null bounds default to its start or end. Null text and null section arrays are
    treated as empty.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"choose a rule from {sorted(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    df, sections = with_temp_column(
        docs, "sections", sections.cast(f"array<struct<{_SECTION_SCHEMA}>>")
    )
    counts = map_texts(
        lambda texts, sections: _attribute_tokens(
            tokenizer.value, rule, texts, sections
        ),
        f"struct<n_tokens: bigint, sections: array<struct<{_SECTION_COUNTS_SCHEMA}>>>",
        sections,
    )
    return expand_struct(df, counts, docs.columns)


def line_sections() -> Column:
    """Return one section per line of ``text``, including its trailing newline.

    The first section is named ``title`` and the rest are named ``body``.
    """

    def build_sections(lengths: Column) -> Column:
        def build_section(length: Column, end: Column) -> Column:
            name = when(end == length, "title").otherwise("body")
            return struct(
                name.alias("name"), (end - length).alias("start"), end.alias("end")
            )

        return zip_with(lengths, running(lengths), build_section)

    lines = regexp_extract_all(text_or_empty(), lit(r"[^\n]+\n?|\n|\A\z"), 0)
    return bind(transform(lines, F.length), build_sections)


def concat_text_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into a ``text`` column and record their spans in ``sections``.

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = [
        coalesce(column.cast("string"), lit("")) for column in quoted_columns(fields)
    ]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return expand_struct(
        df, struct(text.alias("text"), array(*sections).alias("sections"))
    )


def _attribute_tokens(
    tokenizer: BatchTokenizer, rule: str, texts: TextBatch, sections: pa.Array
) -> pa.Array:
    token_starts, token_ends, token_offsets = tokenizer.spans(texts)
    doc_offsets = texts.chars_before(texts.offsets)
    # Append a sentinel token so that every boundary has a token after it.
    token_starts = np.append(token_starts, doc_offsets[-1])
    token_ends = np.append(token_ends, doc_offsets[-1] + 1)

    section_offsets = lengths_to_offsets(
        sections.value_lengths().fill_null(0).to_numpy()
    )
    names, starts, ends = sections.flatten().flatten()
    doc_indices = offsets_to_segment_ids(section_offsets)
    doc_lengths = np.diff(doc_offsets)[doc_indices]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, doc_lengths)
    ends = np.clip(ends.fill_null(doc_offsets[-1]).to_numpy(), starts, doc_lengths)

    # For each boundary, count the complete tokens before it and the fraction of the next
    # token that precedes it.
    bounds = np.stack([starts, ends])
    batch_bounds = bounds + doc_offsets[doc_indices]
    n_complete = np.where(
        bounds > 0, np.searchsorted(token_ends, batch_bounds, "right"), 0
    )
    n_complete = np.clip(
        n_complete, token_offsets[doc_indices], token_offsets[doc_indices + 1]
    )
    token_lengths = np.maximum(token_ends[n_complete] - token_starts[n_complete], 1)
    fraction = np.maximum(batch_bounds - token_starts[n_complete], 0) / token_lengths

    n_attributed = n_complete + ATTRIBUTION_RULES[rule](fraction)
    is_crossing = (fraction > 0) & (starts < ends)
    section_counts = struct_array(
        name=names,
        start=starts,
        end=ends,
        n_tokens=n_attributed[1] - n_attributed[0],
        n_crossing=is_crossing.sum(axis=0)
        - (is_crossing.all(axis=0) & (n_complete[0] == n_complete[1])),
        token_share=(n_complete[1] - n_complete[0]) + (fraction[1] - fraction[0]),
    )
    return struct_array(
        n_tokens=np.diff(token_offsets),
        sections=list_array(section_offsets, section_counts),
    )
