"""Batch LLM inference on DataFrames, producing an answer or tool calls for each conversation.

A model is any picklable callable from a list of messages to a ``Reply``. A message is a dict of
``speaker`` (system, human, ai or tool), ``turn_text`` and ``tool_name``. An ai message with a
tool name is a tool call, and the tool message immediately after it holds the result.
"""

from __future__ import annotations

import json
import math
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    now,
    row_number,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from milepost.sources.scratch import materialize

# Tool names used in model tool calls and logged turns.
SEARCH = "search"
WIKI = "wiki"
SAVE = "save_txt_to_file"
TOOL_DESCRIPTIONS = {
    SEARCH: "Find the articles whose text best fits some keywords.",
    WIKI: "Get the start of the encyclopedia article whose title fits best.",
    SAVE: "Add a text to the research log.",
}

_REPLY_SCHEMA = "answer string, calls array<struct<tool_name string, turn_text string>>, error string"
_RETRYABLE_HTTP_STATUSES = (408, 429, 500, 502, 503, 504)

# Serialize models by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Reply(NamedTuple):
    """A model response: a final ``answer``, ``calls`` as (tool name, input) pairs, or an ``error``."""

    answer: str | None = None
    calls: tuple[tuple[str, str], ...] = ()
    error: str | None = None


Model = Callable[[list[dict]], Reply]


class Responder(Protocol):
    def respond(self, conversations: DataFrame, step: int, count: int) -> DataFrame:
        """Add ``reply`` and ``replied_at`` to ``count`` conversations for a 1-based ``step``.

        Each has a ``run_id``, its initial ``messages`` and a ``scratchpad`` of tool turns.
        """


@dataclass(frozen=True)
class LiveResponder:
    """Calls a live model. Calls are latency-bound, so partitions are sized by call count, not bytes."""

    model: Model
    requests_per_task: int = 1
    calls_per_task: int = 200

    def respond(self, conversations: DataFrame, step: int, count: int) -> DataFrame:
        parallelism = conversations.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(count / self.calls_per_task), min(parallelism, count), 1
        )
        no_tool = lit(None).cast("string")
        messages = concat(
            transform(
                "messages", lambda message: message.withField("tool_name", no_tool)
            ),
            transform("scratchpad", lambda turn: turn.dropFields("said_at")),
        )
        repartitioned = conversations.withColumn("shown", messages).repartition(
            num_partitions, "run_id"
        )
        reply = call_model(self.model, col("shown"), self.requests_per_task)
        return repartitioned.withColumns({"reply": reply, "replied_at": now()}).drop(
            "shown"
        )


class ReplayResponder:
    """Replays recorded ``model_replies``, one per run per step, in ``step_no`` order."""

    def __init__(self, replies: DataFrame):
        step = (
            row_number()
            .over(Window.partitionBy("run_id").orderBy("step_no"))
            .alias("step")
        )
        calls = expr(
            "transform(tool_calls, call -> struct(call.tool_name, call.tool_input))"
        )
        reply = (
            struct("reply_text", calls, lit(None))
            .cast(f"struct<{_REPLY_SCHEMA}>")
            .alias("reply")
        )
        # Rebalance so a small step is written as one file and a large one is split across tasks.
        numbered = replies.select("run_id", step, reply, "replied_at").hint(
            "rebalance", "step"
        )
        self._replies = materialize(numbered, "replies", partition_by="step")

    def respond(self, conversations: DataFrame, step: int, count: int) -> DataFrame:
        step_replies = self._replies.filter(col("step") == step).drop("step")
        error_reply = expr("struct(NULL, NULL, 'the recording has no further reply')")
        reply = coalesce("reply", error_reply.cast(f"struct<{_REPLY_SCHEMA}>"))
        return conversations.join(step_replies, "run_id", "left").withColumn(
            "reply", reply
        )


def call_model(model: Model, messages: Column, requests_per_task: int = 1) -> Column:
    """Return the model's ``Reply`` to each conversation, capturing exceptions as per-row errors."""
    reply_type = to_arrow_type(StructType.fromDDL(_REPLY_SCHEMA))

    def invoke_model(conversation: list[dict]) -> Reply:
        try:
            reply = model(conversation)
            pa.scalar(reply, reply_type)
            return reply
        except Exception as error:
            return Reply(error=f"{type(error).__name__}: {error!a}")

    def invoke_batch(conversations: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(requests_per_task) as pool:
            map_fn = pool.map if requests_per_task > 1 else map
            return pa.array(
                list(map_fn(invoke_model, conversations.to_pylist())), reply_type
            )

    return arrow_udf(invoke_batch, _REPLY_SCHEMA).asNondeterministic()(messages)


@dataclass(frozen=True)
class HostedModel:
    """Client for an HTTP chat-completions endpoint, which most model servers provide.

    The API key is read on the executor from the environment variable named by ``key_variable``,
    so it never appears in a query plan.
    """

    url: str
    name: str
    key_variable: str = "MILEPOST_MODEL_KEY"
    timeout_seconds: float = 120.0
    retry_pauses: tuple[float, ...] = (1.0, 4.0, 16.0)

    def __call__(self, messages: list[dict]) -> Reply:
        message = self._post(self._request(messages))["choices"][0]["message"]
        functions = [call["function"] for call in message.get("tool_calls") or ()]
        calls = tuple(
            (f["name"], json.loads(f["arguments"])["input"]) for f in functions
        )
        return Reply(calls=calls) if calls else Reply(answer=message.get("content"))

    def _request(self, messages: list[dict]) -> dict:
        input_schema = {
            "type": "object",
            "properties": {"input": {"type": "string"}},
            "required": ["input"],
        }
        functions = [
            {"name": name, "description": description, "parameters": input_schema}
            for name, description in TOOL_DESCRIPTIONS.items()
        ]
        return {
            "model": self.name,
            "messages": [
                _to_api_message(index, message)
                for index, message in enumerate(messages)
            ],
            "tools": [
                {"type": "function", "function": function} for function in functions
            ],
        }

    def _post(self, body: dict) -> dict:
        request = urllib.request.Request(self.url, json.dumps(body).encode())
        request.add_header("Content-Type", "application/json")
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")

        retry_delays = list(self.retry_pauses)
        while True:
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except OSError as error:
                is_http_error = isinstance(error, urllib.error.HTTPError)
                if not retry_delays or (
                    is_http_error and error.code not in _RETRYABLE_HTTP_STATUSES
                ):
                    raise
            time.sleep(retry_delays.pop(0))


def _to_api_message(index: int, message: dict) -> dict:
    speaker = message["speaker"]
    tool = message["tool_name"]
    text = message["turn_text"]
    if tool and speaker == "ai":
        function = {"name": tool, "arguments": json.dumps({"input": text})}
        call = {"id": f"call_{index}", "type": "function", "function": function}
        return {"role": "assistant", "content": None, "tool_calls": [call]}
    if tool:
        return {"role": "tool", "tool_call_id": f"call_{index - 1}", "content": text}
    return {
        "role": {"system": "system", "ai": "assistant"}.get(speaker, "user"),
        "content": text,
    }
