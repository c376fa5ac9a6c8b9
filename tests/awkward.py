"""Small edge-case tables that every query is tested against.

All data is synthetic, including the chat turns and the deliberately corrupted messages. Values
are sampled from short lists of boundary cases, so ties, duplicates and gaps exactly at a
threshold are common. The data is skewed: one device holds about a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from milepost.feeds import FEEDS, Feed
from milepost.sources.broker import MESSAGE_SCHEMA
from tests.support import at, message, write_rows


def _schema(**column_types) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type())
    return schema


_TEXT = StringType
SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "feed_messages": MESSAGE_SCHEMA,
    "agent_runs": _schema(
        run_id=LongType,
        asked_at=TimestampType,
        system_text=_TEXT,
        question=_TEXT,
        raw_response=_TEXT,
    ),
    "agent_turns": _schema(
        run_id=LongType,
        slot=_TEXT,
        turn_no=IntegerType,
        said_at=TimestampType,
        speaker=_TEXT,
        tool_name=_TEXT,
        turn_text=_TEXT,
    ),
    "model_replies": _schema(
        run_id=LongType,
        step_no=LongType,
        replied_at=TimestampType,
        tool_calls=lambda: ArrayType(_schema(tool_name=_TEXT, tool_input=_TEXT)),
        reply_text=_TEXT,
    ),
    "dead_letters": MESSAGE_SCHEMA,
    "topic_routes": _schema(topic=_TEXT, feed=_TEXT),
    "note_files": _schema(file_path=_TEXT, file_text=_TEXT),
    "articles": _schema(article_id=LongType, title=_TEXT, url=_TEXT, body=_TEXT),
    "documents": _schema(doc_id=LongType, text=_TEXT),
    "benchmark": _schema(item_id=LongType, text=_TEXT),
}

_DEVICE_IDS = ["hot", "hot", "hot", "a", "A", "a ", "", "é🚗", None]
_GAP_SECONDS = [
    0,
    1e-6,
    29.999999,
    30,
    30,
    45,
    60,
    60,
    60.000001,
    120,
    300,
    600,
    1800,
    1800.000001,
]
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Clock resets, a US DST transition, two midnights and the end of the training period.
_TRIP_STARTS = [
    _EPOCH - timedelta(hours=5),
    _EPOCH - timedelta(minutes=5),
    datetime(2000, 1, 1, tzinfo=UTC),
    datetime(2025, 3, 9, 5, tzinfo=UTC),
    at(-600),
    at(-600),
    at(days=3, minutes=-40),
    at(days=4),
]
_EDGE_CASE_LOCATIONS = [
    *(
        "[0.0,0.0]",
        "[-0.12,51.5]",
        "[90,180]",
        "[90,-20]",
        "[-90,-180]",
        "[-52.0,179.0]",
    ),
    *(
        "[10,179.999]",
        "[10,-179.999]",
        "[52.4862,-1.8904]",
        "[52.4862,-1.8903]",
        "[52.2,-0.4]",
    ),
    *(
        " [ 5.2e1 ,\n-1E0 ] ",
        "[90.01,0]",
        "[0,-180.5]",
        "[1e999,0]",
        "[51.5]",
        "[1,2,3]",
        "[]",
    ),
    *(
        "[null,null]",
        '["51.5","0"]',
        "[NaN,0]",
        "[01,2]",
        "[1.,2]",
        "[+1,2]",
        "[1,2]x",
        "no fix",
    ),
    *('{"lat":51.5}', "", None),
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 999.9, -99.0]
_SPEEDS = [0.0, 0.0, 0.0, 0.5, 0.5, 1.0, 10.0, 25.0, 40.0, 40.000001]
_TEXTS = {
    "direction": ["North", "South"],
    "make": ["Ash"] * 6 + ["Ébène"],
    "model": ["One"] * 6 + ["one"],
    "model_year": [2020] * 9 + [2024],
    "fuel_type": ["Electric"],
    "vehicle_type": ["private", "taxi", "bus"],
    "camera_id": ["cam-1", "cam-2", "CAM-1"],
    "snapshot": [
        "QUJD",
        "QUJD",
        "QUI=",
        "QQ==",
        "Q===",
        "====",
        "QUJ",
        "QUJ\n",
        "QU J",
        "QUé",
        "",
    ],
    "description": [
        "Incident of type Fire reported.",
        "type None reported, then type Fire reported",
        "type Feué reported; prototype A_1 reported",
        "Type Fire reported",
        "type  reported",
    ],
}
_EDGE_CASE_MESSAGES = [
    *(
        None,
        b"",
        b" \n\t",
        b"\xff\xd8\xfe{",
        "rebooting",
        "null",
        "7",
        "{}",
        "{'id': 'quotes'}",
    ),
    *(
        '[{"id": "listed"}]',
        '{"id": "cut", "speed": "x", "make": "As',
        '{"id": "a"}{"id": "b"}',
    ),
]
_EDGE_CASE_FIELDS = [
    *({"id": value} for value in (None, 7, True, {"k": [1, "}"]})),
    *(
        {"speed": v, "humidity": v}
        for v in ("12.5", "NaN", "", True, [1], {"mph": 3}, 12)
    ),
    *({"year": value} for value in (2020.0, "2020", 2**31, -(2**31), None)),
    *(
        {"timestamp": v}
        for v in (1741564800, "1741564800", 1741564800.5, "2025", "", None, [1])
    ),
    *(
        {"timestamp": f"2025-03-{end}"}
        for end in ("10T01:00:00.5+01:00", "10T00:00:00Z", "10")
    ),
    *({"timestamp": value} for value in ("2025-02-30T00:00:00", "10/03/2025 08:15")),
    *({"location": value} for value in ({"lat": 1.5}, [None, None], "no fix")),
    {"DEVICEID": "shout", "extra": {"id": "nested"}, 'quo"te\\': "é"},
]
_WORDS = "the the The of Fern FERN élan Élan elan 山谷 42 x1 ridge".split()


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Generate all edge-case tables and write them to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    tables = _generate_feeds(rng)
    tables["feed_messages"] = _generate_messages(rng, tables)
    tables |= _generate_dead_letter_tables(rng, tables["feed_messages"])
    for name, rows in {**tables, **_generate_research_tables(rng)}.items():
        rng.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", SCHEMAS[name], rows)


def write_empty_tables(output_dir: Path) -> None:
    """Write an empty Parquet table for each schema to ``output_dir``."""
    for name, schema in SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", schema, [])


def _generate_feeds(rng: random.Random) -> dict[str, list[dict]]:
    tables = {feed.name: [{}, {}] for feed in FEEDS}
    for _ in range(40):
        device = rng.choice(_DEVICE_IDS)
        ts = rng.choice(_TRIP_STARTS)
        progress = rng.uniform(0.8, 1)
        for _ in range(rng.randint(1, 40)):
            ts += timedelta(
                seconds=rng.choice(_GAP_SECONDS if rng.random() < 0.4 else [30, 60])
            )
            progress += rng.choice([0, 0.004, 0.01, 0.01, -0.01])
            location = (
                f"[{51.5074 + 0.9788 * progress:.4f},{-0.1278 - 1.7626 * progress:.4f}]"
            )
            for feed in FEEDS:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                    base_row = {"device_id": device, "ts": ts, "location": location}
                    tables[feed.name] += [_record(rng, feed, base_row)] * rng.choice(
                        [1, 1, 1, 2]
                    )
    for rows in tables.values():
        rows += [{**row, "ts": _EPOCH} for row in rng.sample(rows, 20)]
        rows += [{**row, "device_id": "twin"} for row in rng.sample(rows, 10)]
    return tables


def _record(rng: random.Random, feed: Feed, base_row: dict) -> dict:
    record = {}
    for field in feed.fields:
        is_edge_case = rng.random() < 0.12
        if field.column == "location" and is_edge_case:
            value = rng.choice(_EDGE_CASE_LOCATIONS)
        elif field.column in base_row:
            value = base_row[field.column]
        elif field.column in ("id", "incident_id"):
            value = f"{rng.randrange(10**6 if field.column == 'id' else 250):x}"
        elif field.bounds:
            typical_values = [round(rng.uniform(*field.bounds), 1) for _ in range(6)]
            boundaries = (
                _SPEEDS if field.column == "speed" else map(float, field.bounds)
            )
            value = rng.choice(
                _EDGE_CASE_NUMBERS if is_edge_case else [*typical_values, *boundaries]
            )
        elif field.allowed:
            value = rng.choice(
                ["", "none", "High ", "ACTIVE"] if is_edge_case else field.allowed
            )
        else:
            value = rng.choice(_TEXTS[field.column])
        record[field.column] = None if rng.random() < 0.04 else value
    return record


def _generate_messages(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    messages = [
        message("other", 5, {"id": "x", "timestamp": at()}),
        message("silent", 0, None),
    ]
    for feed in FEEDS:
        values = list(_EDGE_CASE_MESSAGES)
        for row, overrides in zip(
            rng.sample(tables[feed.name], 120), _EDGE_CASE_FIELDS + [{}] * 120
        ):
            payload = {field.wire_name: row.get(field.column) for field in feed.fields}
            payload["id"] = rng.choice([payload["id"], f"new-{rng.randrange(40)}"])
            if rng.random() < 0.9:
                payload["timestamp"] = at(
                    days=5, seconds=rng.choice([0, -1e-6, 60, 120])
                )
            values.append({**payload, **overrides})
        rng.shuffle(values)
        offset = 0
        for value in values:
            offset += rng.choice([1, 1, 2, 40_000])
            metadata = {
                "partition_no": rng.choice([0, 3]),
                "broker_ts": at(offset % 300, days=5),
            }
            messages.append(message(feed.name, offset, value, **metadata))
    return messages


def _generate_dead_letter_tables(
    rng: random.Random, messages: list[dict]
) -> dict[str, list[dict]]:
    dead_letters = [
        row | {"topic": row["topic"] + rng.choice(["", ".v2", " "])} for row in messages
    ]
    routes = {f"{feed.name}.v2": feed.name for feed in FEEDS}
    routes |= {
        "gps_data": None,
        "gps_data ": "gps_data.v2",
        "traffic_data": "vehicle_data",
    }
    return {
        "dead_letters": dead_letters + dead_letters[::7],
        "topic_routes": [
            {"topic": topic, "feed": feed} for topic, feed in routes.items()
        ],
    }


def _generate_research_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_text(max_words: int) -> str | None:
        words = rng.choices(_WORDS, k=rng.randint(0, max_words))
        text = "".join(
            word + rng.choice([" ", " ", "-", "_", "?\n", "🙂"]) for word in words
        )
        return None if rng.random() < 0.08 else text

    def make_turn() -> dict:
        return {
            "run_id": rng.choice([1, 1, rng.randrange(140)]),
            "slot": rng.choice(
                ["chat_history", "agent_scratchpad", "agent_scratchpad", "aside"]
            ),
            "turn_no": rng.choice([-1, 0, 1, 2, 10, 1023, 1024, 5000, None]),
            "said_at": rng.choice([at(0.999999), at(days=-1, hours=6), None]),
            "speaker": rng.choice(["ai", "ai", "AI", "human", "tool", None]),
            "tool_name": rng.choice(
                ["search", "wiki", "Wiki", "save_txt_to_file", None]
            ),
            "turn_text": rng.choice(
                ["", "{x} 100%s", "two\nlines\n", "￿", "🙂", make_text(3)]
            ),
        }

    def make_reply(run_id: int, step_no: int) -> dict:
        tools = ["search", "wiki", "save_txt_to_file", "Wiki", None]
        calls = [
            {"tool_name": rng.choice(tools), "tool_input": make_text(3)}
            for _ in range(2)
        ]
        return {
            "run_id": run_id,
            "step_no": step_no,
            "replied_at": at(step_no),
            "tool_calls": rng.choice(
                [None, [], calls, calls[:1] * 2, [None, calls[0]]]
            ),
            "reply_text": make_text(2),
        }

    marker = "--- Research Output ---"
    timestamps = ("20250309_023000", "20250230_000000", "20250310_240000", "soon", "")
    note_parts = [
        *(f"{marker}\nTimestamp: {timestamp}\n\n" for timestamp in timestamps),
        f"{marker}\r\nTimestamp: 20240229_235959\r\n\r\n",
        f"{marker}\nTimestamp: 20250310_000000\n",
        *(f"{marker}\n", marker, "body é", "\n", "\n\n", "\r"),
    ]
    return {
        "agent_runs": [
            {
                "run_id": run_id,
                "asked_at": at(run_id),
                "system_text": rng.choice(["Be brief. {}", "", None]),
                "question": rng.choice(
                    [make_text(5), make_text(5), "Find the fern and save it", "  "]
                ),
                "raw_response": _generate_response(rng),
            }
            for run_id in range(120)
        ],
        "agent_turns": [make_turn() for _ in range(700)],
        "model_replies": [
            make_reply(run_id, step_no)
            for run_id in range(130)
            for step_no in rng.sample(range(1, 9), rng.randint(0, 3))
        ],
        "note_files": [
            {
                "file_path": f"log-{n}",
                "file_text": "".join(rng.choices(note_parts, k=n % 12)),
            }
            for n in range(60)
        ],
        "articles": [
            {
                "article_id": n - 3,
                "title": make_text(3),
                "url": rng.choice(["u1", "u2", f"u{n}", None]),
                "body": make_text(50),
            }
            for n in range(30)
        ],
        "documents": [
            {"doc_id": 7 * n, "text": make_text(12) if n % 3 else "the fern"}
            for n in range(90)
        ],
        "benchmark": [
            {"item_id": n, "text": make_text(6) if n else "unheard"} for n in range(25)
        ],
    }


def _generate_response(rng: random.Random) -> str | None:
    answer = {
        "topic": rng.choice(["Ferns", "", "7"]),
        "summary": 'é "quoted" ```\n',
        "sources": rng.choices(
            ["u1", "u2", "U1", "u1 ", "elsewhere", ""], k=rng.randint(0, 4)
        ),
        "tools_used": rng.choices(["search", "wiki", "guess"], k=rng.randint(0, 3)),
    }
    overrides = [
        *({"topic": 7}, {"summary": None}, {"topic": ["Ferns"]}, {"sources": '["u1"]'}),
        *(
            {"sources": [None]},
            {"sources": ["u1", 2]},
            {"tools_used": [["wiki"]]},
            {"extra": 0.5},
        ),
        *(
            {"sources": {"s": "u1"}, "topic": None},
            {"tools_used": None},
            {"sources": [{}, True]},
        ),
    ]
    if rng.random() < 0.05:
        del answer[rng.choice(list(answer))]
    text = json.dumps(
        {**answer, **rng.choice(overrides + [{}] * 20)}, indent=rng.choice([None, 1])
    )
    text_variants = [
        *(
            f"\n```json\n{text}\n```\n",
            f"```{text}```",
            f"```json\n{text}",
            f"``````{text}``````",
        ),
        *(
            f"{text} Done.",
            f"{text}{text}",
            f"{text},1",
            f"[{text}]",
            text[:-1],
            "",
            "null",
            "```",
        ),
    ]
    text = rng.choice(text_variants + [text] * 20)
    outputs = [
        *(
            [],
            text,
            {"text": text},
            [{"text": answer}],
            [{"text": None}],
            [{}, {"text": text}],
        ),
        *(
            [json.dumps({"text": text})],
            [{"text": text}, 5, "x"],
            [{"Text": text}],
            [None],
        ),
    ]
    response = json.dumps(
        {"output": rng.choice(outputs + [[{"text": text, "index": 0}]] * 40)}
    )
    return rng.choice(
        [
            None,
            "prose",
            response[:-1],
            f"{response} x",
            f"[{response}]",
            *[response] * 40,
        ]
    )
