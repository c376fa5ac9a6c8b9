"""Tests for chat formatting and auditing. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from milepost.llm.chat import (
    END,
    START,
    audit_chats,
    format_chats,
    parse_turns,
    unescape,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_same_rows, frame, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_as_one_row_with_loss_mask(spark):
    turns = [
        (1, 1, "assistant", "Hé <|im_end|>"),
        (1, 0, "user", "🙂"),
        (2, 0, "system", None),
    ]
    formatted_df = format_chats(
        with_extra_columns(frame(spark, TURNS_SCHEMA, turns), "part", "before", "turns")
    )
    expected_text = "<|im_start|>user\n🙂<|im_end|>\n<|im_start|>assistant\nHé <\\|im_end|><|im_end|>\n"
    assert sorted(formatted_df.collect()) == [
        (1, 0, 0, True, 2, expected_text, [(51, 65)]),
        (2, 0, 0, True, 1, "<|im_start|>system\n<|im_end|>\n", []),
    ]


def test_audit_reshuffles_only_long_conversations(spark):
    turn_ids = {
        1: [0, 1],
        2: [0, 4],
        3: [-1, 0],
        4: [0, None],
        5: [8],
        6: range(4),
        None: [0, 9],
    }
    turns = [
        (conv_id, turn, "user", "hi")
        for conv_id in turn_ids
        for turn in turn_ids[conv_id]
    ]
    formatted_df = format_chats(
        frame(spark, TURNS_SCHEMA, turns), part_turns=4, piece_bytes=70
    )
    assert formatted_df.filter("is_short").select("conv_id").collect() == [(1,)]

    audit_df = audit_chats(formatted_df).select("conv_id", "n_turns")
    assert_same_rows(
        audit_df, [(conv_id, len(turns)) for conv_id, turns in turn_ids.items()]
    )
    # Expect three shuffles: the turns, the long-conversation markers and the pieces of long
    # conversations. Both consumers of the turns reuse the first exchange.
    plan = re.sub(r"#\w+", "", get_physical_plan(audit_df))
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan)
    assert shuffle_keys == ["conv_id, part", "conv_id, part", "conv_id"]
    assert "ReusedExchange [conv_id, part, turn, role, text" in plan


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fragments = ["<", "\\", "|", "\n", "%0A", START, END]
    texts = map("".join, product(fragments, repeat=3))
    messages = [(role, text) for text in texts for role in ("assistant", text)]
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, turn, *row) for turn, row in enumerate(messages)]
    )
    (row,) = format_chats(turns_df).collect()
    assert row.formatted.count("<|") == 2 * len(messages)
    assert parse_turns(row.formatted) == messages
    loss_texts = [unescape(row.formatted[start:end]) for start, end in row.loss_spans]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_nulls_ties_and_large_conversations_round_trip_at_any_piece_size(spark):
    messages = [
        (turn - 3, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    messages += [
        (50, None, "a"),
        (50, "user", "a"),
        *[(50, "user", "b")] * 2,
        (None, "", "z"),
    ]
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *row) for conv_id in (None, 7) for row in messages[::-1]],
    )

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in messages)
    loss_text = "".join(text or "" for _, role, text in messages if role == "assistant")
    n_chars = (
        len(transcript) + len(START + END) * len(messages) + transcript.count("<|")
    )
    expected = (
        len(messages),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        n_chars,
    )

    small_pieces_df = format_chats(turns_df, part_turns=4, piece_bytes=60)
    assert small_pieces_df.filter("piece > 0 AND part > 0").count() > 0
    for formatted_df in (format_chats(turns_df), small_pieces_df):
        assert_same_rows(audit_chats(formatted_df), [(None, *expected), (7, *expected)])


def test_skewed_conversation_id_is_split_and_preserves_order(
    spark, as_if_large, tmp_path
):
    messages = [(0, "user", "hi")] * 30 + [
        (1, "assistant", f"reply {n:02d}") for n in range(30)
    ]
    messages.append((5000, "user", "bye"))
    turns = [(None, *row) for row in messages[::-1]] + [(1, 0, "user", "alone")]
    frame(spark, TURNS_SCHEMA, turns).write.parquet(str(tmp_path / "turns"))
    formatted_df = format_chats(spark.read.parquet(str(tmp_path / "turns")))

    *pieces, short_chat = formatted_df.orderBy("conv_id", "part", "piece").collect()
    assert short_chat.is_short and not any(piece.is_short for piece in pieces)
    assert max(piece.n_turns for piece in pieces) <= 10
    assert parse_turns("".join(piece.formatted for piece in pieces)) == [
        row[1:] for row in messages
    ]

    transcript = "".join(f"{role}\n{text}\n" for _, role, text in messages)
    audit_df = audit_chats(formatted_df).select("conv_id", "turns_sha256")
    assert_same_rows(
        audit_df, [(None, sha256(transcript)), (1, sha256("user\nalone\n"))]
    )


def test_empty_table(spark):
    assert audit_chats(format_chats(frame(spark, TURNS_SCHEMA, []))).collect() == []
