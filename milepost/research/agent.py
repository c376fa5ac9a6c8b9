"""Batch execution of the research agent over a table of questions.

All conversations advance one step at a time. The model is called once per active conversation,
in parallel. Tool calls are then batched by tool, executed as joins against the stored articles,
and their results appended to the conversations. Each step's replies are persisted before use, so
executor loss or a restart does not repeat the model calls of a completed step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from milepost.frames import union_by_name
from milepost.registry import query
from milepost.research import answers, chat, notes, prompts
from milepost.research.retrieval import SEARCH_HITS, ArticleIndex, snippet
from milepost.sources.scratch import (
    RollingCheckpoint,
    materialize,
    create_scratch_folder,
)
from milepost.sources.storage import Location, published
from milepost.sources.tables import read_table
from milepost.sources.versioned import VersionedTable

SYSTEM_PROMPT = (
    "Research the question with the tools and keep your answer short. When you are done, reply "
    "with one JSON object and no other text. It has the strings "
    f"{' and '.join(answers.TEXT_FIELDS)} and the lists of strings "
    f"{' and '.join(answers.LIST_FIELDS)}."
)
# Tool results returned to the model for a save, and for a call with an unknown tool or no input.
SAVE_SUCCESS_MESSAGE = "Data successfully saved to research_output.txt"
INVALID_CALL_MESSAGE = "Invalid call"

_SCRATCHPAD_SCHEMA = "array<struct<speaker string, turn_text string, tool_name string, said_at timestamp>>"
_NO_TOOL = "none"


@dataclass(frozen=True)
class Agent:
    """A tool-calling agent. ``root`` stores its state and output for one table of questions.

    A search returns the full bodies of up to ``search_hits`` articles. ``most_steps`` caps the
    number of steps in case the model keeps calling tools; if unset, there is no step limit.
    """

    articles: DataFrame
    root: str
    model: chat.Responder
    most_steps: int | None = None
    search_hits: int = SEARCH_HITS

    def research(self, runs: DataFrame, turns: DataFrame) -> DataFrame:
        """Answer each run's ``question``, given its ``system_text`` and its chat history.

        Writes the tables ``agent_runs`` and ``agent_turns``, with the schemas the audits expect,
        the decoded ``answers`` and ``errors``, and the ``log`` of saved notes. Returns one row
        per run. In addition to the values from ``answers.decode_answers``, ``status`` can be
        ``no_question``, ``model_error`` or ``step_limit``.
        """
        system_text = concat_ws("\n", "system_text", lit(SYSTEM_PROMPT))
        history = turns.filter(col("slot") == prompts.HISTORY)
        initial = prompts.build_conversations(
            runs.withColumn("system_text", system_text), history
        )
        finished = self._converse(
            initial.withColumn("scratchpad", array().cast(_SCRATCHPAD_SCHEMA))
        )

        tool_turns = finished.select(
            "run_id", posexplode("scratchpad").alias("turn_no", "turn")
        )
        fields = (
            f"turn.{name}" for name in ("said_at", "speaker", "tool_name", "turn_text")
        )
        slot = lit(prompts.SCRATCHPAD).alias("slot")
        self._replace(
            "agent_turns", tool_turns.select("run_id", slot, "turn_no", *fields)
        )

        # Count only the speaker field so column pruning skips the large turn texts.
        tool_calls = expr("array_size(scratchpad.speaker) div 2").alias("tool_calls")
        finished = finished.select("run_id", "reply", "steps", tool_calls)
        questions = runs.select("run_id", "asked_at", "system_text", "question")
        finished = materialize(questions.join(finished, "run_id", "left"), "ended-runs")
        error_status = (
            when(isnull("question"), "no_question")
            .when(isnotnull("reply.error"), "model_error")
            .when(size("reply.calls") > 0, "step_limit")
        )
        finished = finished.withColumn(
            "raw_response", when(error_status.isNull(), _raw_response())
        )
        run_records = finished.select(
            "run_id", "asked_at", "system_text", "question", "raw_response"
        )
        self._replace("agent_runs", run_records)

        decoded = answers.decode_answers(
            finished, when(error_status.isNull(), col("reply.answer"))
        )
        outcomes = decoded.select(
            "run_id",
            coalesce(error_status, "status").alias("status"),
            zeroifnull("steps").alias("steps"),
            zeroifnull("tool_calls").alias("tool_calls"),
            *answers.ANSWER_FIELDS,
            "faults",
            coalesce("raw_response", "reply.error").alias("raw_response"),
        )
        return answers.store_answers(outcomes, self.root)

    def _converse(self, conversations: DataFrame) -> DataFrame:
        """Run the agent loop and return each conversation with its last ``reply`` and ``steps`` count."""
        spark, finished = conversations.sparkSession, []
        has_calls = coalesce(size("reply.calls") > 0, lit(False))
        call_counts = {
            name: count_if(col("tool") == name) for name in chat.TOOL_DESCRIPTIONS
        }
        callers = count_if(col("pos") == 0)
        checkpoint = RollingCheckpoint(partition_by="tool")
        active_count = conversations.count()
        for step in count(1):
            replies = self.model.respond(conversations, step, active_count)
            table = VersionedTable(spark, f"{self.root}/steps/{step}", replies.schema)
            if not table.folders():
                table.replace(replies)
            replies = table.read().withColumn("steps", lit(step))

            calls, metrics = checkpoint.advance(
                _explode_tool_calls(replies), "calls", callers=callers, **call_counts
            )
            active_count = metrics["callers"]
            if step == self.most_steps or not active_count:
                return union_by_name([*finished, replies]).drop("messages")
            finished.append(replies.filter(~has_calls))
            called_tools = {name for name in chat.TOOL_DESCRIPTIONS if metrics[name]}
            conversations = self._with_results(
                replies.filter(has_calls), calls, called_tools, step
            )

    def _with_results(
        self, replies: DataFrame, calls: DataFrame, called_tools: set[str], step: int
    ) -> DataFrame:
        """Execute the tool calls and append each call, followed by its result, to the scratchpad.

        ``calls`` is partitioned by tool, so each tool reads only its own partition.
        """
        tool = col("tool")
        if chat.SAVE in called_tools:
            self._save(calls.filter(tool == chat.SAVE), step)

        retrievers = {chat.SEARCH: self._search, chat.WIKI: self._look_up}
        retrieved = [
            retrievers[name](calls.filter(tool == name))
            for name in called_tools & retrievers.keys()
        ]
        other_calls = calls.filter(~tool.isin(*retrievers))
        result = when(tool == chat.SAVE, SAVE_SUCCESS_MESSAGE).otherwise(
            INVALID_CALL_MESSAGE
        )

        def build_turn(speaker: str, text_col: str) -> Column:
            fields = (
                lit(speaker).alias("speaker"),
                col(text_col).alias("turn_text"),
                "tool_name",
            )
            return struct(*fields, col("replied_at").alias("said_at"))

        exchange = array(
            build_turn("ai", "turn_text"), build_turn("tool", "result")
        ).alias("exchange")
        sorted_exchanges = sort_array(collect_list(struct("pos", exchange)))["exchange"]
        results = union_by_name([*retrieved, other_calls.withColumn("result", result)])
        new_turns = results.groupBy("run_id").agg(
            flatten(sorted_exchanges).alias("added")
        )
        return replies.join(new_turns, "run_id").select(
            "run_id", "messages", concat("scratchpad", "added").alias("scratchpad")
        )

    @cached_property
    def _bodies(self) -> ArticleIndex:
        return ArticleIndex(self.articles, "body")

    @cached_property
    def _titles(self) -> ArticleIndex:
        return ArticleIndex(self.articles, "title")

    def _search(self, calls: DataFrame) -> DataFrame:
        matches = self._bodies.with_articles(
            calls, "turn_text", self.search_hits, col("body")
        )
        return matches.withColumn("result", concat_ws("\n", "articles.body")).drop(
            "articles"
        )

    def _look_up(self, calls: DataFrame) -> DataFrame:
        matches = self._titles.with_articles(calls, "turn_text", 1, snippet())
        return matches.withColumn("result", concat_ws("", "articles.snippet")).drop(
            "articles"
        )

    def _save(self, calls: DataFrame, step: int) -> None:
        """Write a step's notes to their own log directory, atomically and idempotently."""
        spark = calls.sparkSession
        log = f"{self.root}/log"
        name = f"step-{step:04d}"
        if not Location(spark, f"{log}/{name}").exists():
            note = notes.note(col("replied_at"), col("turn_text")).alias("note")
            with published(spark, log, name) as folder:
                notes.append_notes(calls.select(note), folder)

    def _replace(self, name: str, df: DataFrame) -> None:
        VersionedTable(df.sparkSession, f"{self.root}/{name}", df.schema).replace(df)


def _explode_tool_calls(replies: DataFrame) -> DataFrame:
    """Return one row per call, with its ``pos`` in the reply and the ``tool`` that handles it."""
    calls = replies.select("run_id", "replied_at", posexplode("reply.calls"))
    calls = calls.select("run_id", "replied_at", "pos", "col.*")
    is_valid = isnotnull("turn_text") & col("tool_name").isin(*chat.TOOL_DESCRIPTIONS)
    return calls.withColumn(
        "tool", when(is_valid, col("tool_name")).otherwise(_NO_TOOL)
    )


def _raw_response() -> Column:
    item = expr("struct(reply.answer AS text, 'text' AS type, 0 AS index)")
    return to_json(struct(col("question").alias("query"), array(item).alias("output")))


def _replay(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    names = "agent_runs", "agent_turns", "articles", "model_replies"
    runs, turns, articles, replies = (
        read_table(spark, data_dir, name) for name in names
    )
    return Agent(articles, root, chat.ReplayResponder(replies)).research(runs, turns)


@query
def run_research_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent on every stored question using recorded model replies, and store the answers."""
    return _replay(spark, data_dir, create_scratch_folder(spark, "agent")).drop(
        "faults", "raw_response"
    )


@query
def store_agent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent on the recorded replies and return its stored tool calls and results."""
    root = create_scratch_folder(spark, "agent")
    _replay(spark, data_dir, root)
    return read_table(spark, root, "agent_turns")
