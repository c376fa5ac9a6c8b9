r"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. In the text, a ``<`` followed by
zero or more backslashes and a ``|`` is escaped with an extra backslash, so the text cannot contain
a marker and the escaping is reversible. In the role, ``%``, ``<`` and newlines are percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    every,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.frames import union_by_name
from milepost.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slices,
    struct_array,
)
from milepost.llm.columns import expand_struct
from milepost.llm.spans import SPANS_SCHEMA
from milepost.llm.texts import SLICE_BYTES, TextBatch, iter_text_slices
from milepost.llm.workers import map_batches, map_values
from milepost.operators.skew import (
    find_hot_keys,
    is_small_table,
    num_parts_for_key,
    random_salt,
)
from milepost.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 1024
CHUNK_BYTES = 4 << 20

_PART_KEYS = ("conv_id", "part")
_CHUNK_KEYS = (*_PART_KEYS, "piece", "is_short")
_SORT_COLUMNS = ("turn", "role", "text")
_TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_chats(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Assemble turns (``conv_id``, ``turn``, ``role``, ``text``) into ``formatted`` conversations.

    ``loss_spans`` holds the code point ranges of text from ``trained_roles``, excluding markers.

    Each range of ``part_turns`` turn numbers forms a ``part`` that is processed independently.
    A part starts a new chunk (``piece``) every ``piece_bytes``. Turns are never split, and
    concatenating the rows in order gives the full text. Most conversations fit in part 0 and
    within ``piece_bytes``, producing a single row flagged ``is_short``. A part with too many rows
    for one task (e.g. when many chats share an ID) is range-partitioned across tasks; its
    ``piece`` numbers are increasing but not consecutive.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Null IDs form one conversation. Other columns are
    ignored.
    """
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    part = expr(f"(turn - pmod(turn, {part_turns:d})) div {part_turns:d}").alias("part")
    normalized_df = turns_df.select(
        "conv_id", part, "turn", role.alias("role"), text.alias("text")
    )

    escaped_role = col("role")
    for character in "%<\n":
        escaped_role = replace(
            escaped_role, lit(character), lit(f"%{ord(character):02X}")
        )
    turn = struct(
        "before",
        escaped_role.alias("role"),
        regexp_replace("text", r"<(?=\\*\|)", r"<\\").alias("text"),
        col("role").isin(*trained_roles).alias("is_trained"),
    )
    chunks = _assign_chunks(normalized_df, piece_bytes).groupBy(*_CHUNK_KEYS)
    chunks = chunks.agg(sort_array(collect_list(turn)).alias("turns"))
    return_type = (
        f"struct<n_turns: bigint, formatted: string, loss_spans: {SPANS_SCHEMA}>"
    )
    assembled = map_values("turns", _assemble_batches, return_type)
    return expand_struct(chunks, assembled, _CHUNK_KEYS)


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and compute counts and checksums of the training data.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, computed over each
    newline-terminated role and text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in
    the loss spans; and ``formatted_chars``. Short conversations are audited without a shuffle.
    Partial hashes cannot be merged, so the chunks of a long conversation are shuffled to one
    partition, sorted and hashed sequentially.
    """

    def audit_chunks(chunks_df: DataFrame) -> DataFrame:
        chunks_df = chunks_df.select("conv_id", "formatted", "loss_spans")
        return map_batches(chunks_df, _audit_batches, from_arrow_schema(_AUDIT_SCHEMA))

    sort_cols = "conv_id", asc_nulls_last("part"), "piece"
    long_chats_df = (
        formatted_df.filter("NOT is_short")
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
    )
    return audit_chunks(formatted_df.filter("is_short")).union(
        audit_chunks(long_chats_df)
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into its original ``(role, text)`` pairs."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub("<", text)


def _assign_chunks(df: DataFrame, piece_bytes: int) -> DataFrame:
    """Add each turn's byte offset within its part (``before``), ``piece`` and ``is_short``.

    A sentinel row with no turn is added to part 0 to signal that the conversation has other parts.
    """
    sentinels_df = (
        df.filter("NOT part <=> 0").select("conv_id", lit(0).alias("part")).distinct()
    )
    if is_small_table(df) or not (hot_keys := find_hot_keys(df, _PART_KEYS)):
        return _assign_chunks_by_key(
            union_by_name([df, sentinels_df]), _PART_KEYS, piece_bytes
        )
    is_hot_key = num_parts_for_key(_PART_KEYS, hot_keys) > 1
    non_skewed_df = _assign_chunks_by_key(
        union_by_name([df.filter(~is_hot_key), sentinels_df]), _PART_KEYS, piece_bytes
    )
    skewed_df = _assign_chunks_by_range(
        df.filter(is_hot_key), sum(hot_keys.values()), piece_bytes
    )
    return non_skewed_df.unionByName(skewed_df)


def _assign_chunks_by_range(
    df: DataFrame, num_partitions: int, piece_bytes: int
) -> DataFrame:
    """Apply ``_assign_chunks_by_key`` per range partition, salting to spread exact duplicates."""
    df = materialize(df, "crowded-turns").withColumn(
        "copy", random_salt(64 * num_partitions)
    )
    partitioned_df = df.repartitionByRange(
        num_partitions, *_PART_KEYS, *_SORT_COLUMNS, "copy"
    )
    partitioned_df = partitioned_df.withColumn(
        "range", spark_partition_id().cast("long")
    )
    chunk_cols = {
        "piece": shiftleft("range", 32) + col("piece"),
        "is_short": lit(False),
    }
    return (
        _assign_chunks_by_key(partitioned_df, (*_PART_KEYS, "range"), piece_bytes)
        .withColumns(chunk_cols)
        .drop("copy", "range")
    )


def _assign_chunks_by_key(
    df: DataFrame, keys: Sequence[str], piece_bytes: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*_SORT_COLUMNS)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    turn_bytes = octet_length("role") + octet_length("text") + len(f"{START}\n{END}\n")
    is_only_part = every(expr("turn IS NOT NULL AND part = 0")).over(full_window)
    chunk_cols = {
        "before": F.sum(turn_bytes).over(running_window) - turn_bytes,
        "is_short": is_only_part & (F.sum(turn_bytes).over(full_window) <= piece_bytes),
    }
    offsets_df = df.withColumns(chunk_cols).filter("before IS NOT NULL")
    return offsets_df.withColumn("piece", expr(f"before div {piece_bytes:d}"))


def _assemble_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chats in batches:
        offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
        text_bytes = np.diff(
            TextBatch.of(chats.flatten().field("text")).offsets[offsets]
        )
        for chat_slice in slices(
            text_bytes + len(START + END) * np.diff(offsets), SLICE_BYTES
        ):
            yield _assemble_chats(chats[chat_slice])


def _assemble_chats(chats: pa.ListArray) -> pa.StructArray:
    """Compute output offsets for all turn segments, then bulk-copy each segment type."""
    turns = chats.flatten()
    turn_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())

    def repeat_per_turn(marker: str) -> TextBatch:
        return TextBatch.of(pa.repeat(marker, len(turns)))

    role = TextBatch.of(turns.field("role"))
    text = TextBatch.of(turns.field("text"))
    segments = [
        repeat_per_turn(START),
        role,
        repeat_per_turn("\n"),
        text,
        repeat_per_turn(f"{END}\n"),
    ]
    segments_per_turn = len(segments)
    text_segment_index = 3

    byte_offsets = lengths_to_offsets(
        np.column_stack([segment.lengths for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(byte_offsets[i:-1:segments_per_turn], segment.lengths)] = (
            segment.data
        )
    offsets_buffer = pa.array(
        byte_offsets[turn_offsets * segments_per_turn], pa.int32()
    ).buffers()[1]

    char_offsets = lengths_to_offsets(
        np.column_stack([segment.char_lengths for segment in segments]).ravel()
    )
    trained_turns = np.flatnonzero(turns.field("is_trained"))
    chat_starts = char_offsets[
        turn_offsets[offsets_to_segment_ids(turn_offsets)[trained_turns]]
        * segments_per_turn
    ]
    loss_segments = trained_turns * segments_per_turn + text_segment_index
    spans = struct_array(
        start=char_offsets[loss_segments] - chat_starts,
        end=char_offsets[loss_segments + 1] - chat_starts,
    )
    return struct_array(
        n_turns=np.diff(turn_offsets),
        formatted=pa.StringArray.from_buffers(len(chats), offsets_buffer, buffer),
        loss_spans=list_array(np.searchsorted(trained_turns, turn_offsets), spans),
    )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for row_slice in iter_text_slices(batch["formatted"])
        for chunk in batch[row_slice].to_pylist()
    )
    audits = (
        _audit_conversation(*chat) for chat in groupby(chunks, itemgetter("conv_id"))
    )
    while audit_rows := list(islice(audits, 10_000)):
        yield pa.RecordBatch.from_pylist(audit_rows, _AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for chunk in chunks:
        audit["formatted_chars"] += len(chunk["formatted"])
        for role, text in parse_turns(chunk["formatted"]):
            audit["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in chunk["loss_spans"]:
            text = unescape(chunk["formatted"][span["start"] : span["end"]])
            audit["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return audit | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
