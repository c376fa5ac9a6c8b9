from __future__ import annotations

import json
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, inline, lit

from milepost.feeds import FEEDS, GPS, VEHICLE, WEATHER
from milepost.functions import json_text
from milepost.operators import codec
from milepost.plans import publishing
from milepost.sources.broker import MESSAGE_SCHEMA, FileBroker
from tests.support import assert_same_rows, at, frame, message, run_sql

NOT_JSON = {"flaw": "not_json"}
WRONG_TYPE = {"flaw": "wrong_type"}

# Synthetic, deliberately corrupted payloads mapped to their expected non-null decoded fields.
MESSAGES = {
    b'{"id":"a","speed":12,"year":2020}': {
        "id": "a",
        "speed": 12.0,
        "model_year": 2020,
    },
    b'{"id":7,"location":[51.5, -0.12]}': {"id": "7", "location": "[51.5,-0.12]"},
    b'{"ID":"a","extra":{"id":"b"}}': {},
    b' {"id":"a"}{"id":"b"} and prose': {"id": "a"},
    b'{"id":"a","id":"b"}': {"id": "b"},
    b'{"speed":-Infinity}': {"speed": -math.inf},
    b'{"speed":"NaN","make":"Ash"}': {"make": "Ash", **WRONG_TYPE},
    b'{"speed":{"mph":[1]},"make":"Ash"}': {"make": "Ash", **WRONG_TYPE},
    b'{"speed":"12"}': WRONG_TYPE,
    b'{"year":2020.0}': WRONG_TYPE,
    b'{"year":2147483648}': WRONG_TYPE,
    b'{"timestamp":"2025-03-10T00:00:00.000001"}': {"ts": at(microseconds=1)},
    b'{"timestamp":"2025-03-10T01:00:00+01:00"}': {"ts": at()},
    b'{"timestamp":"2025-03-09T02:30:00"}': {"ts": at(hours=-21.5)},
    b'{"timestamp":1741564800}': {"ts": at()},
    b'{"timestamp":"1741564800"}': WRONG_TYPE,
    b'{"timestamp":99999999999999999999}': WRONG_TYPE,
    b'{"timestamp":"2025-13-41T25:00:00"}': WRONG_TYPE,
    b'{"timestamp":"now"}': WRONG_TYPE,
    b'{"id":"a","speed":"x","make":"cu': NOT_JSON,
    b'[{"id":"a"}]': NOT_JSON,
    b"{'id':'a'}": NOT_JSON,
    b"\xff\xd8\xfe": NOT_JSON,
    b"": NOT_JSON,
    None: NOT_JSON,
}


@pytest.fixture(scope="module", params=["as columns", "as a struct"])
def decoded(spark, request):
    messages_df = frame(spark, "msg_value binary", [(value,) for value in MESSAGES])
    records_df = codec.decode(
        messages_df, VEHICLE.fields, ["msg_value"], with_flaw=True
    )
    if request.param == "as a struct":
        records_df = messages_df.withColumn(
            "record", codec.decoded_record(VEHICLE.fields)
        )
        records_df = records_df.select("msg_value", "record.*")
    return {row.pop("msg_value"): row for row in records_df.toArrow().to_pylist()}


@pytest.mark.parametrize("value", MESSAGES)
def test_decode_keeps_only_parseable_fields(decoded, value):
    assert {k: v for k, v in decoded[value].items() if v is not None} == MESSAGES[value]


def test_infer_field_types_uses_last_duplicate_key(spark):
    text = (
        '{"a":1,"a":"1","b":1e0,"c":NaN,"d":[{"x":null}],"e\\"":true,"f":null} trailing'
    )
    types_df = spark.range(1).select(inline(json_text.infer_field_types(lit(text))))
    expected = {
        "a": "string",
        "b": "float",
        "c": "float",
        "d": "array",
        'e"': "boolean",
    }
    assert_same_rows(types_df, [*expected.items(), ("f", "null")])


def test_parse_single_object_rejects_trailing_content_and_non_objects(spark):
    texts = [
        '{"a":"x"}',
        ' {"a":"x"}\n',
        '{"a":"x"}]',
        '{"a":"x"},{}',
        "{}{}",
        "[{}]",
        "null",
        "",
    ]
    input_df = frame(spark, "text string", [(text,) for text in texts])
    valid_df = input_df.filter(
        json_text.parse_single_object(col("text"), {}).isNotNull()
    )
    assert_same_rows(valid_df, [(text,) for text in texts[:2]])


def test_published_messages_preserve_source_values(spark, data_dir):
    messages = publishing.publish_feed_messages(spark, data_dir).collect()

    def parse_location(location):
        try:
            items = json.loads(location, parse_constant=str)
        except (TypeError, ValueError):
            return location
        is_numeric_array = isinstance(items, list) and all(
            type(i) in (int, float) for i in items
        )
        return items if is_numeric_array else location

    for feed in FEEDS:
        actual, expected = [], []
        for message in (m for m in messages if m.topic == feed.name):
            actual.append(json.loads(message.msg_value))
            assert actual[-1]["id"] == message.msg_key
        for row in run_sql(
            f"FROM {feed.name} WHERE id IS NOT NULL", data_dir
        ).to_pylist():
            row["ts"] = (
                row["ts"] and f"{row['ts'].astimezone(UTC):%Y-%m-%dT%H:%M:%S.%f}"
            )
            row["location"] = parse_location(row.get("location"))
            values = {field.wire_name: row[field.column] for field in feed.fields}
            expected.append(
                {name: value for name, value in values.items() if value is not None}
            )
        serialized = [
            sorted(json.dumps(r, sort_keys=True) for r in rows)
            for rows in (actual, expected)
        ]
        assert serialized[0] == serialized[1]


def test_publish_uses_configured_topics_and_reports_per_topic(spark, tmp_path):
    tables = {
        GPS: frame(spark, GPS.schema, [{"id": "a"}, {"id": "a"}, {"speed": 1.0}]),
        WEATHER: frame(spark, WEATHER.schema, []),
    }
    topics = {GPS: "pings", WEATHER: "sky"}
    report = publishing.publish(spark, tables, FileBroker(str(tmp_path)), topics)
    assert report == [
        publishing.DeliveryResult("pings", 2, 1),
        publishing.DeliveryResult("sky", 0, 0),
    ]
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "topic=pings",
        "topic=sky",
    }


def test_round_trip_preserves_extreme_values(spark):
    texts = ["", " ", "}", '"}', "\\", "\x00\n ", "🙂", "null", "[1.10, 2e0]"]
    numbers = [
        0.1,
        5e-324,
        1.7976931348623157e308,
        2e23,
        1e7,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    timestamps = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        None,
    ]
    records = [
        {
            "id": text,
            "location": text,
            "weather_condition": text,
            "humidity": number,
            "ts": ts,
        }
        for text, number, ts in zip(texts, numbers, timestamps * 3)
    ]
    input_df = frame(spark, WEATHER.schema, records)
    value_col = codec.encoded_value(WEATHER, location_as_text=True).alias("msg_value")
    decoded_df = codec.decode(input_df.select(value_col), WEATHER.fields)
    assert decoded_df.exceptAll(input_df).isEmpty() and decoded_df.count() == len(
        records
    )


def test_decode_accepts_hour_precision_timestamp_and_inf_literal(spark):
    input_message = message(
        GPS.name, 0, '{"timestamp": "2025-03-10T02+01", "speed": +INF}'
    )
    decoded_df = codec.decode(
        frame(spark, MESSAGE_SCHEMA, [input_message]), GPS.fields
    ).select("ts", "speed")
    assert_same_rows(decoded_df, [(at(hours=1), float("inf"))])
