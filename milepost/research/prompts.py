"""The chat template: system message, chat history, question and scratchpad, in that order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from milepost.functions.values import present
from milepost.registry import query
from milepost.sources.tables import read_table

HISTORY = "chat_history"
SCRATCHPAD = "agent_scratchpad"

# Each slot's turns are sorted in chunks of 2^10 turn numbers.
_CHUNK_BITS = 10


def message(speaker: Column, text: Column) -> Column:
    """Build a chat message struct."""
    return struct(speaker.alias("speaker"), text.alias("turn_text"))


def build_conversations(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Return ``run_id`` and the ordered ``messages`` array for each run that has a question.

    Each conversation must be aggregated into one row. To limit skew from long runs, turns are
    deduplicated and sorted in chunks, so the final aggregation only concatenates the chunks.
    """
    turn = struct("turn_no", message(col("speaker"), col("turn_text")).alias("message"))
    chunks = (
        turns.filter(col("slot").isin(HISTORY, SCRATCHPAD))
        .filter(present("turn_no", "speaker", "turn_text"))
        .groupBy("run_id", "slot", shiftright("turn_no", _CHUNK_BITS).alias("piece"))
        .agg(sort_array(collect_set(turn))["message"].alias("messages"))
    )

    def collect_slot_messages(name: str) -> Column:
        chunk = when(col("slot") == name, struct("piece", "messages"))
        return flatten(sort_array(collect_list(chunk))["messages"])

    def build_optional_message(speaker: str, column: str) -> Column:
        text = any_value(column)
        return when(text.isNull(), array()).otherwise(
            array(message(lit(speaker), text))
        )

    template = concat(
        build_optional_message("system", "system_text"),
        collect_slot_messages(HISTORY),
        build_optional_message("human", "question"),
        collect_slot_messages(SCRATCHPAD),
    )
    run_chunks = runs.filter(present("question")).join(chunks, "run_id", "left")
    return run_chunks.groupBy("run_id").agg(template.alias("messages"))


@query
def render_agent_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run's prompt as one ``speaker: text`` per message, without truncation or escaping."""
    runs, turns = (
        read_table(spark, data_dir, name) for name in ("agent_runs", "agent_turns")
    )
    lines = transform(
        "messages", lambda msg: concat_ws(": ", msg.speaker, msg.turn_text)
    )
    return build_conversations(runs, turns).select(
        "run_id",
        size("messages").alias("messages"),
        array_join(lines, "\n").alias("prompt"),
    )
