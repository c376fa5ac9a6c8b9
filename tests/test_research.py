"""Test the research agent and its log. All questions, chat turns, replies and keys are synthetic."""

from __future__ import annotations

import io
import json
import re
from unittest.mock import patch
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import inline, lit

from milepost.functions.words import spaced_words
from milepost.operators.search import Ranking, search
from milepost.registry import get_reference_sql
from milepost.research import answers, chat, notes
from milepost.research.agent import Agent, run_research_agent
from milepost.research.retrieval import ArticleIndex
from milepost.session import temporary_setting
from milepost.sources.tables import read_table
from tests.awkward import SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)

ANSWER = {
    "topic": "Ferns",
    "summary": "Green.",
    "sources": ["u1", "u1"],
    "tools_used": [],
}


@pytest.fixture
def articles(spark):
    rows = [
        (1, "Ridge Fern", "u1", "It is green. " * 20),
        (2, "Harbour", "u2", "Boats, one fern."),
    ]
    return frame(spark, SCHEMAS["articles"], rows)


def create_agent_runs_df(spark, *questions):
    rows = [
        {"run_id": n, "asked_at": at(), "question": text}
        for n, text in enumerate(questions)
    ]
    return frame(spark, SCHEMAS["agent_runs"], rows)


def turns(spark, *rows):
    return frame(spark, SCHEMAS["agent_turns"], rows)


def create_recording(spark, *steps) -> chat.ReplayResponder:
    """Build a replay responder for run 0. Each step is a list of tool calls or an answer."""
    rows = [
        (
            0,
            10 * n,
            at(n),
            *((step, None) if isinstance(step, list) else (None, json.dumps(step))),
        )
        for n, step in enumerate(steps)
    ]
    return chat.ReplayResponder(frame(spark, SCHEMAS["model_replies"], rows))


@pytest.mark.parametrize("most_bytes", [0, 10_000])
def test_agent_writes_auditable_trace(
    spark, articles, tmp_path, monkeypatch, most_bytes
):
    monkeypatch.setattr("milepost.research.retrieval._MOST_BROADCAST_BYTES", most_bytes)
    calls = [
        (chat.SEARCH, "FERN, one green"),
        (chat.WIKI, "fern"),
        (chat.WIKI, "?"),
        ("Wiki", "x"),
    ]
    model = create_recording(
        spark, calls, ANSWER | {"tools_used": [chat.WIKI, chat.SAVE]}
    )
    runs_df = create_agent_runs_df(spark, "Ferns?", "Unrecorded?", None)
    actual = Agent(articles, str(tmp_path), model).research(runs_df, turns(spark))
    assert to_sorted_tuples(
        actual.select("run_id", "status", "steps", "tool_calls", "topic")
    ) == [
        (0, "ok", 2, 4, "Ferns"),
        (1, "model_error", 1, 0, None),
        (2, "no_question", 0, 0, None),
    ]

    fern_body = "It is green. " * 20
    tool_results = read_table(spark, str(tmp_path), "agent_turns").filter(
        "speaker = 'tool'"
    )
    assert to_sorted_tuples(tool_results.select("turn_no", "turn_text")) == [
        (1, f"Boats, one fern.\n{fern_body}"),
        (3, fern_body[:100]),
        (5, ""),
        (7, "Invalid call"),
    ]
    assert to_sorted_tuples(answers.tool_usage_audit(spark, str(tmp_path))) == [
        ("Wiki", 0, 1, 0, 1),
        (chat.SAVE, 1, 0, 1, 0),
        (chat.SEARCH, 0, 1, 0, 1),
        (chat.WIKI, 1, 1, 0, 0),
    ]


def test_restart_skips_completed_steps_and_does_not_duplicate_notes(
    spark, articles, tmp_path
):
    save_steps = [
        [(chat.SAVE, text)] for text in ("first", "second", "never asked for")
    ]
    inputs = create_agent_runs_df(spark, "Ferns?"), turns(spark)
    Agent(
        articles, str(tmp_path), create_recording(spark, *save_steps), most_steps=2
    ).research(*inputs)
    divergent_model = create_recording(spark, save_steps[2], save_steps[2], ANSWER)
    actual = Agent(articles, str(tmp_path), divergent_model).research(*inputs)

    assert to_sorted_tuples(actual.select("status", "steps")) == [("ok", 3)]
    saved_notes = notes.read_log(spark, f"{tmp_path}/log").select("saved_at", "body")
    assert to_sorted_tuples(saved_notes) == [(at(0), "first"), (at(1), "second")]
    assert read_table(spark, str(tmp_path), "agent_turns").count() == 4


def test_replay_prunes_partitions_by_step(spark):
    model = create_recording(spark, [(chat.WIKI, "fern")], ANSWER)
    replies_df = model.respond(
        create_agent_runs_df(spark, "Ferns?").select("run_id"), 2, 1
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(step#\d+ = 2\)", get_physical_plan(replies_df)
    )
    assert to_sorted_tuples(replies_df.select("reply.answer")) == [
        (json.dumps(ANSWER),)
    ]


def test_tools_and_decoding_do_not_rescan_conversations(spark, articles, tmp_path):
    plans = []
    original_with_articles = ArticleIndex.with_articles

    def spy_with_articles(index, calls, *args):
        plans.append(get_physical_plan(calls))
        return original_with_articles(index, calls, *args)

    model = create_recording(spark, [(chat.WIKI, "fern"), (chat.SAVE, "note")], ANSWER)
    with (
        patch.object(ArticleIndex, "with_articles", spy_with_articles),
        patch.object(
            answers, "store_answers", wraps=answers.store_answers
        ) as store_spy,
    ):
        Agent(articles, str(tmp_path), model).research(
            create_agent_runs_df(spark, "Ferns?"), turns(spark)
        )
    assert re.search(r"PartitionFilters: \[[^\]]*\(tool#\d+ = wiki\)", *plans)
    assert not any(
        "/steps/" in file for file in store_spy.call_args.args[0].inputFiles()
    )


def test_search_reads_one_index_row_per_word(spark):
    rows = [(n, "Ridge Fern", None, None) for n in range(50)]
    title_index = ArticleIndex(frame(spark, SCHEMAS["articles"], rows), "title")
    actual = title_index.with_articles(
        create_agent_runs_df(spark, "fern"), "question", 2
    )
    assert to_sorted_tuples(actual.select("articles.article_id")) == [([0, 1],)]
    assert spark.read.parquet(*actual.inputFiles()).count() == 2


def test_large_index_tokenizes_articles_once_across_searches(
    spark, articles, monkeypatch
):
    monkeypatch.setattr("milepost.research.retrieval._MOST_BROADCAST_BYTES", 0)
    body_index = ArticleIndex(articles, "body")
    with patch(
        "milepost.operators.search.spaced_words", wraps=spaced_words
    ) as tokenize_spy:
        for query, expected_id in (("green", 1), ("boats", 2)):
            actual = body_index.with_articles(
                create_agent_runs_df(spark, query), "question", 1
            )
            assert to_sorted_tuples(actual.select("articles.article_id")) == [
                ([expected_id],)
            ]
    assert tokenize_spy.call_count == 1


def test_ranking_handles_null_and_duplicate_article_ids(spark):
    rows = [(None, "Fern"), (1, "Fern"), (2, "Fern"), (2, "Fern"), (3, None), (4, "")]
    title_index = ArticleIndex(
        frame(spark, "article_id long, title string", rows), "title"
    )
    actual = title_index.with_articles(
        create_agent_runs_df(spark, "fern", "", None), "question", 3
    )
    hits = actual.select("run_id", "articles.article_id", "articles.hit_rank")
    assert to_sorted_tuples(hits) == [
        (0, [2, 2, 1], [1, 1, 3]),
        (1, None, None),
        (2, None, None),
    ]


def test_invalid_calls_and_duplicate_runs_preserve_turns_and_outcomes(
    spark, articles, tmp_path
):
    invalid = [
        None,
        (None, "fern"),
        (chat.SEARCH, None),
        ("none", "fern"),
        ("../wiki", "fern"),
    ]
    model = create_recording(
        spark, [*invalid, (chat.WIKI, ""), *[(chat.WIKI, "harbour")] * 2], []
    )
    runs_df = create_agent_runs_df(spark, "Ferns?")
    runs_df = runs_df.union(runs_df).union(runs_df.withColumn("run_id", lit(None)))
    actual = Agent(articles, str(tmp_path), model).research(runs_df, turns(spark))
    outcomes = actual.select("run_id", "status", "steps", "tool_calls")
    assert to_sorted_tuples(outcomes) == [
        (None, "no_text", 0, 0),
        *[(0, "no_text", 2, 8)] * 2,
    ]

    tool_results = read_table(spark, str(tmp_path), "agent_turns").filter(
        "speaker = 'tool'"
    )
    texts = [
        text
        for _, text in to_sorted_tuples(tool_results.select("turn_no", "turn_text"))
    ]
    assert texts == ["Invalid call"] * 5 + [""] + ["Boats, one fern."] * 2


def test_model_calls_are_spread_across_tasks_and_receive_full_tool_results(
    spark, articles, tmp_path
):
    def fake_model(messages):
        if messages[-1]["speaker"] == "human":
            return chat.Reply(calls=((chat.SEARCH, "green"),))
        observed = {
            "topic": str(TaskContext.get().partitionId()),
            "summary": messages[-1]["turn_text"],
        }
        return chat.Reply(answer=json.dumps(ANSWER | observed))

    agent = Agent(
        articles, str(tmp_path), chat.LiveResponder(fake_model, calls_per_task=5)
    )
    actual = agent.research(
        create_agent_runs_df(spark, *["Ferns?"] * 60).coalesce(1), turns(spark)
    ).collect()
    assert len({row.topic for row in actual}) > 8
    assert {row.summary for row in actual} == {"It is green. " * 20}


def test_model_failures_are_isolated_per_run(spark, articles, tmp_path):
    def fake_model(messages):
        question = [m["turn_text"] for m in messages if m["speaker"] == "human"][-1]
        if question == "crash":
            raise TimeoutError("no reply")
        if question == "loop":
            return chat.Reply(calls=(("telepathy", "?"),))
        if question == "nonsense":
            return 42
        return chat.Reply(answer=" ".join(m["speaker"] for m in messages))

    turn = {
        "run_id": 2,
        "slot": "chat_history",
        "turn_no": 0,
        "speaker": "ai",
        "turn_text": "Hi",
    }
    turns_df = turns(spark, turn, {**turn, "slot": "agent_scratchpad"})
    agent = Agent(
        articles,
        str(tmp_path),
        chat.LiveResponder(fake_model, requests_per_task=2),
        most_steps=2,
    )
    agent.research(
        create_agent_runs_df(spark, "crash", "loop", "chat", "nonsense"), turns_df
    )

    errors = to_sorted_tuples(read_table(spark, str(tmp_path), "errors"))
    assert [row[:4] for row in errors] == [
        (0, "model_error", 1, 0),
        (1, "step_limit", 2, 1),
        (2, "not_json", 1, 0),
        (3, "model_error", 1, 0),
    ]
    assert "no reply" in errors[0][-1]
    assert json.loads(errors[2][-1])["output"][0]["text"] == "system ai human"


def test_every_stored_run_gets_an_outcome(spark, data_dirs):
    actual = run_research_agent(spark, data_dirs["awkward"])
    expected_sql = f"""
        SELECT run_id, question IS NULL, count(turn_no) // 2
        FROM agent_runs LEFT JOIN ({get_reference_sql("store_agent_trace")}) USING (run_id) GROUP BY ALL
    """
    outcomes = actual.selectExpr("run_id", "status = 'no_question'", "tool_calls")
    assert_same_rows(
        outcomes, to_sorted_tuples(run_sql(expected_sql, data_dirs["awkward"]))
    )


def make_http_response(message: dict) -> io.BytesIO:
    return io.BytesIO(json.dumps({"choices": [{"message": message}]}).encode())


def make_http_error(code: int) -> HTTPError:
    return HTTPError("https://models.example", code, "", {}, None)


def test_hosted_model_sends_conversation_and_retries_on_rate_limit(monkeypatch):
    monkeypatch.setenv("MILEPOST_MODEL_KEY", "made-up-key")
    model = chat.HostedModel("https://models.example/chat", "small", retry_pauses=(0,))
    history = [
        ("human", None, "Ferns?"),
        ("ai", chat.WIKI, "fern"),
        ("tool", chat.WIKI, "[]"),
    ]
    messages = [
        dict(zip(("speaker", "tool_name", "turn_text"), turn)) for turn in history
    ]
    call = {"function": {"name": chat.SEARCH, "arguments": '{"input": "ferns"}'}}

    responses = [
        make_http_error(429),
        make_http_response({"tool_calls": [call]}),
        make_http_response({"content": "{}"}),
    ]
    with patch("urllib.request.urlopen", side_effect=responses) as mock_urlopen:
        assert model(messages) == chat.Reply(calls=((chat.SEARCH, "ferns"),))
        assert model(messages) == chat.Reply(answer="{}")
    request = mock_urlopen.call_args.args[0]
    user, assistant, tool = json.loads(request.data)["messages"]
    assert user == {"role": "user", "content": "Ferns?"}
    assert assistant["tool_calls"][0]["id"] == tool["tool_call_id"]
    assert request.get_header("Authorization") == "Bearer made-up-key"


@pytest.mark.parametrize("code, attempts", [(401, 1), (503, 3)])
def test_hosted_model_raises_on_non_retryable_error_or_exhausted_retries(
    code, attempts
):
    model = chat.HostedModel(
        "https://models.example/chat", "small", retry_pauses=(0, 0)
    )
    with patch(
        "urllib.request.urlopen", side_effect=make_http_error(code)
    ) as mock_urlopen:
        with pytest.raises(HTTPError):
            model([])
    assert mock_urlopen.call_count == attempts


def test_answers_and_errors_are_written_to_separate_tables(spark, tmp_path):
    item = json.dumps({"text": f"```json\n{json.dumps(ANSWER)}\n```"})
    responses = [
        f'{{"output": [{item}, 5, {{"a": 1, "a": 2}}]}}',
        '{"output": [{"text": "Hm."}]}',
    ]
    responses_df = frame(
        spark, "run_id long, raw_response string", enumerate(responses)
    )
    answers.store_answers(answers.decode_responses(responses_df), str(tmp_path))

    answers_df, errors_df = (
        read_table(spark, str(tmp_path), name) for name in ("answers", "errors")
    )
    assert to_sorted_tuples(answers_df.select("run_id", *ANSWER)) == [
        (0, *ANSWER.values())
    ]
    assert to_sorted_tuples(errors_df.select("run_id", "status", "raw_response")) == [
        (1, "not_json", responses[1])
    ]


def test_decode_answers_reports_all_validation_errors(spark):
    text = (
        '{"Topic": "x", "summary": null, "sources": ["a", 1, null], "tools_used": "[]"}'
    )
    decoded = answers.decode_answers(spark.range(1), lit(text))
    assert to_sorted_tuples(decoded.select(inline("faults"))) == [
        ("sources.1", "not_string"),
        ("sources.2", "not_string"),
        ("summary", "not_string"),
        ("tools_used", "not_list"),
        ("topic", "missing"),
    ]


def test_large_log_is_read_in_splits(spark, tmp_path):
    header = "--- Research Output ---\nTimestamp: 20250310_000000\n\n"
    bodies = [f"note {number} " + "-" * (number % 50) for number in range(2000)]
    (tmp_path / "log.txt").write_text(
        "preface\n" + "".join(f"{header}{b}\n\n" for b in bodies)
    )
    (tmp_path / "crlf.txt").write_text(f"{header}a\n\n{header}b\n\n", newline="\r\n")
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "9999"):
        actual = notes.read_log(spark, str(tmp_path)).drop("file_path")
        assert_same_rows(actual, [(at(), True, body) for body in [*bodies, "a", "b"]])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_log_is_parsed_per_note_regardless_of_line_endings(spark, tmp_path, line_end):
    header = "--- Research Output ---\nTimestamp: 20250310_000000\n\n"
    bodies = [
        f"note {number} quotes --- Research Output --- in a line"
        for number in range(500)
    ]
    log = "".join(f"{header}{body}\n\n" for body in bodies)
    (tmp_path / "my 100% log.txt").write_text(log, newline=line_end)
    with patch.object(notes, "parse_notes", wraps=notes.parse_notes) as parse_spy:
        actual = notes.read_log(spark, str(tmp_path)).drop("file_path")
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "9999"):
        assert_same_rows(actual, [(at(), True, body) for body in bodies])
    assert parse_spy.call_args.args[0].filter("length(file_text) > 200").isEmpty()


def test_save_calls_append_complete_notes_and_preserve_existing_files(spark, tmp_path):
    existing_file = tmp_path / "earlier.txt"
    existing_file.write_text("written by hand")
    call = {"run_id": 1, "said_at": at(0.9), "speaker": "ai", "tool_name": chat.SAVE}
    calls = turns(
        spark, *[{**call, "turn_text": text} for text in ("", "é\n\nb\n", "é\n\nb\n")]
    )
    notes.execute_save_calls(calls, str(tmp_path))

    header = "--- Research Output ---\nTimestamp: 20250310_000000\n\n"
    empty_note = f"{header}\n\n"
    multiline_note = f"{header}é\n\nb\n\n\n"
    written = b"".join(file.read_bytes() for file in tmp_path.glob("part-*")).decode()
    assert written in (empty_note + multiline_note, multiline_note + empty_note)
    assert existing_file.read_text() == "written by hand"


@pytest.mark.parametrize("ranking", Ranking)
@pytest.mark.parametrize("first_wave", [1, 100])
def test_search_scans_full_text_and_breaks_ties_by_id(
    spark, monkeypatch, ranking, first_wave
):
    monkeypatch.setattr("milepost.operators.search._FIRST_WAVE_FILES", first_wave)
    texts = ["hay"] * 300 + ["hay " * 50_000 + "İğne"]
    corpus = frame(spark, "doc_id long, text string", enumerate(texts)).repartition(12)
    queries = frame(
        spark, "query string, text string", [("rare", "İĞNE!"), ("tied", "x HAY")]
    )
    actual = search(queries, corpus.filter("doc_id > 0"), 3, ranking).drop("score")
    ties = [1, 2, 3] if ranking is Ranking.SHARED_WORDS else [300, 1, 2]
    assert_same_rows(
        actual, [("rare", 1, 300), *(("tied", *hit) for hit in enumerate(ties, 1))]
    )
