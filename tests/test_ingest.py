"""Test ingestion across restarts, crashes and failures. Malformed messages are synthetic."""

from __future__ import annotations

import json
import shutil
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error
from pyspark.sql.types import IntegerType

from milepost.config import Settings
from milepost.feeds import FEEDS, GPS, VEHICLE, WEATHER, Field
from milepost.plans.publishing import publish
from milepost.session import connector_packages
from milepost.sources import catalog
from milepost.sources.broker import (
    MESSAGE_SCHEMA,
    FileBroker,
    JsonLinesBroker,
    KafkaBroker,
)
from milepost.streaming import evolution, ingest, lateness, monitoring, outbox
from milepost.streaming.runner import Store, supervise
from tests.support import (
    StreamInputFolder,
    assert_same_rows,
    at,
    frame,
    drop_last_commit,
    message,
    to_sorted_tuples,
)


@pytest.fixture
def log(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "log", MESSAGE_SCHEMA)


@pytest.fixture
def settings(log, store) -> Settings:
    return Settings(FileBroker(str(log.folder)), store, {GPS: GPS.name, WEATHER: "sky"})


def gps_message(offset: int, seconds: float = 0, **kwargs) -> dict:
    return message(
        GPS.name, offset, {"id": f"p{offset}", "timestamp": at(seconds)}, **kwargs
    )


def test_ingest_is_exactly_once_across_restarts_and_crash(spark, log, settings):
    def ingest_and_get_ids() -> list[tuple]:
        return to_sorted_tuples(ingest.ingest(spark, settings)[GPS].select("id"))

    log.deliver(
        gps_message(1, 3600),
        message("sky", 1, {"id": "w"}),
        message("unwanted", 1, {"id": "u"}),
    )
    assert ingest_and_get_ids() == [("p1",)]
    log.deliver(gps_message(2, 7200))
    ingest_and_get_ids()
    log.deliver(gps_message(3, 0), message(GPS.name, 4, "unreadable"))
    expected_ids = [(None,), ("p1",), ("p2",), ("p3",)]
    assert ingest_and_get_ids() == expected_ids
    drop_last_commit(settings.store, GPS.name)
    assert ingest_and_get_ids() == expected_ids

    root = Path(settings.store.root)
    folders = {str(path.relative_to(root)) for path in root.glob("*/*")}
    assert folders == {
        "data/gps_data",
        "data/sky",
        "checkpoints/gps_data",
        "checkpoints/sky",
    }


def test_readers_ignore_uncommitted_files(spark, log, settings):
    log.deliver(gps_message(1))
    job = ingest.start_feed(spark, settings, GPS)
    assert job.result().count() == 1
    part_file = next(Path(settings.store.folder(GPS.name)).glob("part-*"))
    shutil.copy(part_file, part_file.with_name("part-unfinished.parquet"))
    assert job.read().count() == 1


def test_progress_reports_watermark_and_per_batch_counts(spark, log, settings):
    log.deliver(gps_message(1, 600), message(GPS.name, 2, {"id": "timeless"}))
    log.deliver(gps_message(3, 600))
    single_file_settings = replace(
        settings, broker=FileBroker(str(log.folder), files_per_batch=1)
    )
    (job,) = supervise([ingest.start_feed(spark, single_file_settings, GPS)])
    batches = [json.loads(progress.json) for progress in job.stream.recentProgress]
    counts = [
        tuple(b["observedMetrics"][monitoring.DELIVERY_METRICS].values())
        for b in batches
    ]
    assert sorted(counts) == [(1, 0), (2, 1)]
    assert batches[1]["eventTime"]["watermark"] == "2025-03-10T00:08:00.000Z"


def test_supervisor_logs_each_batch(spark, log, settings, caplog):
    log.deliver(gps_message(1), message(GPS.name, 2, None))
    with caplog.at_level("INFO", "milepost"):
        ingest.ingest(spark, settings)
    (line,) = [text for text in caplog.messages if GPS.name in text]
    assert line.endswith("batch 0: {'read': 2, 'messages': 2, 'rejected': 1}")


def test_stream_failure_stops_other_streams(spark, log, tmp_path):
    store = Store(str(tmp_path), interval="1 second")
    messages_df = log.deliver(gps_message(1))
    healthy_job = store.append(messages_df, "healthy")
    failing_job = store.append(
        messages_df.selectExpr("string(raise_error('no space')) AS x"), "failing"
    )
    with pytest.raises(StreamingQueryException, match="no space"):
        supervise([healthy_job, failing_job])
    assert not healthy_job.stream.isActive


def test_startup_failure_stops_running_streams(log, tmp_path):
    running_job = Store(str(tmp_path), interval="1 second").append(
        log.deliver(), "running"
    )

    def start_jobs():
        yield running_job
        raise ConnectionError("no broker")

    with pytest.raises(ConnectionError):
        supervise(start_jobs())
    assert not running_job.stream.isActive


def test_delivery_totals_equal_sum_of_batches(spark, log, store):
    monitoring.start_delivery_report(
        log.deliver(gps_message(10), gps_message(12)), store
    ).result()
    drop_last_commit(store, monitoring.DELIVERY_BATCHES)
    job = monitoring.start_delivery_report(
        log.deliver(message(GPS.name, 15, None)), store
    )

    total_bytes = 2 * len(gps_message(10)["msg_value"])
    assert to_sorted_tuples(job.result()) == [
        (GPS.name, 0, 3, 1, total_bytes, 10, 15, 3)
    ]
    batch_table = store.table(
        spark, monitoring.DELIVERY_BATCHES, monitoring.DELIVERY_BATCH_SCHEMA
    )
    counts_df = batch_table.read().select("batch_id", "messages", "rejected")
    assert to_sorted_tuples(counts_df) == [(0, 2, 0), (1, 1, 1)]


def test_high_water_marks_persist_across_batches_restarts_and_crashes(
    spark, log, store
):
    lateness.start_late_split(
        log.deliver(gps_message(1, 0), gps_message(2, 600)), store
    ).result()
    lateness.start_late_split(
        log.deliver(gps_message(3, 480), gps_message(4, 9000)), store
    ).result()
    drop_last_commit(store, lateness.LATE_MESSAGES)
    max(
        (Path(store.folder(lateness.HIGH_WATER_MARKS)) / "_commits").glob("0*")
    ).unlink()
    last_batch = [
        gps_message(5, 8879.999999),
        message(GPS.name, 6, None),
        gps_message(7, 0, partition_no=1),
    ]
    job = lateness.start_late_split(log.deliver(*last_batch), store)

    on_time = [(offset, "on_time") for offset in (1, 2, 3, 4, 7)]
    result_df = job.result().select("msg_offset", "timeliness")
    assert_same_rows(result_df, [*on_time, (5, "late"), (6, "no_time")])
    late_df = store.table(spark, lateness.LATE_MESSAGES, "msg_value binary").read()
    assert_same_rows(late_df, [(last_batch[0]["msg_value"],), (None,)])


def test_publish_streams_resumes_each_topic_and_recovers_from_broker_error(
    spark, tmp_path, settings
):
    gps, weather = (
        StreamInputFolder(spark, tmp_path / feed.name, feed.schema)
        for feed in settings.topics
    )
    broker = JsonLinesBroker(str(tmp_path / "topics"))

    def fail_on_weather_topic(topic, messages_df):
        if topic == "sky":
            raise ConnectionError("no leader")
        broker.publish(topic, messages_df)

    def publish_ids(target_broker, *ids: str | None) -> list[tuple]:
        rows = [{"id": id} for id in ids]
        feeds = {GPS: gps.deliver(*rows), WEATHER: weather.deliver(*rows)}
        report_df = outbox.publish_streams(
            spark, feeds, replace(settings, broker=target_broker)
        )
        assert report_df.count() == 2 * outbox.DEFAULT_PARTITIONS
        return to_sorted_tuples(report_df.filter("delivered + undelivered > 0"))

    # CRC-32 modulo 4 maps key "a" to partition 3 and key "b" to partition 1.
    assert publish_ids(broker, "a", "a", None) == [
        (GPS.name, 3, 2, 0, None),
        ("sky", 3, 2, 0, None),
    ]
    drop_last_commit(settings.store, f"{GPS.name}_delivered")
    assert publish_ids(MagicMock(publish=fail_on_weather_topic), "b") == [
        (GPS.name, 1, 1, 0, None),
        ("sky", 1, 0, 1, "ConnectionError: no leader"),
    ]
    assert publish_ids(broker) == [("sky", 1, 1, 0, None)]
    values = [b'{"id":"a"}', b'{"id":"a"}', b'{"id":"b"}']
    result_df = broker.read(spark).select("topic", "msg_value")
    assert to_sorted_tuples(result_df) == [
        (topic, value) for topic in (GPS.name, "sky") for value in values
    ]


@pytest.mark.parametrize(
    "kind, partitions, passes",
    [(JsonLinesBroker, 4, 1), (FileBroker, 64, 1), (JsonLinesBroker, 65, 2)],
)
def test_messages_are_counted_during_publish(
    spark, tmp_path, store, kind, partitions, passes
):
    gps = StreamInputFolder(spark, tmp_path / GPS.name, GPS.schema)
    jobs = []
    settings = Settings(kind(str(tmp_path / "topics")), store)

    def supervise_and_capture_jobs(*args, **kwargs):
        jobs[:] = supervise(*args, **kwargs)
        return jobs

    def publish_ids(*ids: str | None) -> list[tuple]:
        feeds = {GPS: gps.deliver(*({"id": id} for id in ids))}
        with patch.object(outbox, "supervise", supervise_and_capture_jobs):
            report_df = outbox.publish_streams(spark, feeds, settings, partitions)
        return to_sorted_tuples(
            report_df.filter("delivered > 0").select("partition_no", "delivered")
        )

    ids = ["a", "a", "b", "", "é"]
    expected = sorted(
        Counter(zlib.crc32(id.encode()) % partitions for id in ids).items()
    )
    assert publish_ids(*ids) == expected
    assert jobs[0].stream.lastProgress.numInputRows == passes * len(ids)
    assert publish_ids(None) == []
    assert (
        to_sorted_tuples(jobs[0].read().select("partition_no", "messages")) == expected
    )


def test_mid_batch_failure_marks_entire_batch_undelivered(spark, tmp_path, store):
    def fail_after_first_message(topic, messages_df):
        messages_df.first()
        raise ConnectionError("no leader")

    feeds = {
        GPS: StreamInputFolder(spark, tmp_path / GPS.name, GPS.schema).deliver(
            *[{"id": "a"}] * 9, {}
        )
    }
    report_df = outbox.publish_streams(
        spark, feeds, Settings(MagicMock(publish=fail_after_first_message), store)
    )
    expected_row = (GPS.name, 3, 0, 9, "ConnectionError: no leader")
    assert to_sorted_tuples(report_df.filter("delivered + undelivered > 0")) == [
        expected_row
    ]


def test_kafka_messages_are_counted_without_reencoding(spark, tmp_path, store):
    feeds = {
        GPS: StreamInputFolder(spark, tmp_path / GPS.name, GPS.schema).deliver(
            {"id": "a"}, {"id": "a"}
        )
    }
    settings = Settings(KafkaBroker("kafka.example:9092"), store)
    with (
        patch.object(DataFrameWriter, "save"),
        patch(
            "milepost.operators.codec.encoded_value",
            return_value=raise_error("encoded"),
        ),
    ):
        report_df = outbox.publish_streams(spark, feeds, settings)
    assert to_sorted_tuples(report_df.filter("delivered > 0")) == [
        (GPS.name, 3, 2, 0, None)
    ]


def test_schema_evolution_allows_widening_and_new_columns_but_rejects_narrowing(
    spark, log, settings
):
    def ingest_with_field(field: Field):
        fields = evolution.merge_fields(WEATHER, field)
        return evolution.start_evolving_feed(spark, settings, WEATHER, fields).result()

    def make_weather_messages(*offsets: int) -> list[dict]:
        values = ({"humidity": humidity, "firmware": 2} for humidity in (41, 41.5))
        return [message("sky", *pair) for pair in zip(offsets, values)]

    int_humidity_field = Field("humidity", "humidity", IntegerType())
    log.deliver(*make_weather_messages(1, 2))
    ingest_with_field(int_humidity_field)
    old_files = {
        f: f.read_bytes() for f in Path(settings.store.folder("sky")).glob("part-*")
    }
    log.deliver(*make_weather_messages(3, 4))
    ingest_with_field(Field("firmware", "firmware"))

    catalog.crawl(spark, settings.store.data_root, "evolved")
    result_df = spark.sql(
        "SELECT msg_offset, schema_version, humidity, firmware FROM evolved.sky"
    )
    expected = [
        (1, 1, 41.0, None),
        (2, 1, None, None),
        (3, 2, 41.0, "2"),
        (4, 2, 41.5, "2"),
    ]
    assert to_sorted_tuples(result_df) == expected
    assert old_files and all(
        file.read_bytes() == content for file, content in old_files.items()
    )
    with pytest.raises(ValueError, match="humidity is stored as double"):
        ingest_with_field(int_humidity_field)


def test_settings_load_from_environment():
    defaults = Settings.from_environment({})
    assert defaults.broker == KafkaBroker("localhost:9092")
    assert list(defaults.topics.values()) == [feed.name for feed in FEEDS]

    settings = Settings.from_environment(
        {
            "KAFKA_BOOTSTRAP_SERVERS": "kafka.example:9093",
            "VEHICLE_TOPIC": "fleet.vehicles",
            "MILEPOST_STORAGE_ROOT": "/lake/",
            "MILEPOST_CHECKPOINT_ROOT": "/state",
            "MILEPOST_BATCH_LIMIT": "1000",
        }
    )
    assert settings.broker == KafkaBroker(
        "kafka.example:9093", {"maxOffsetsPerTrigger": "1000"}
    )
    assert settings.topics[VEHICLE] == "fleet.vehicles"
    assert (settings.store.folder("t"), settings.store.checkpoint("t")) == (
        "/lake/data/t",
        "/state/t",
    )
    with pytest.raises(ValueError, match="topic of its own"):
        Settings.from_environment({"GPS_TOPIC": VEHICLE.name})


def test_connector_packages_includes_only_required_connectors(spark):
    assert connector_packages(kafka=False, paths=["/lake", "hdfs:///lake"]) == {}
    (packages,) = connector_packages(kafka=True, paths=["s3a://example/lake"]).values()
    kafka, s3 = packages.split(",")
    assert kafka == f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
    assert s3.startswith("org.apache.hadoop:hadoop-aws:3.")


@pytest.mark.parametrize("kind", [FileBroker, JsonLinesBroker])
def test_running_stream_consumes_new_file_broker_messages(spark, tmp_path, store, kind):
    (tmp_path / "topics").mkdir()
    broker = kind(str(tmp_path / "topics"))
    store = replace(store, interval="100 milliseconds")
    records = [{"id": name, "ts": at(), "location": "[1.5,\n2.5]"} for name in "ab"]
    ingest_job = ingest.start_feed(spark, Settings(broker, store), VEHICLE)
    late_split_job = lateness.start_late_split(broker.stream(spark), store)
    for _ in range(2):
        publish(spark, {VEHICLE: frame(spark, VEHICLE.schema, records)}, broker)
    for job in (ingest_job, late_split_job):
        job.stream.processAllAvailable()
        job.stream.stop()

    assert_same_rows(
        ingest_job.read().select("id", "location"),
        [(name, "[1.5,2.5]") for name in "abab"],
    )
    assert (
        to_sorted_tuples(late_split_job.read().select("timeliness"))
        == [("on_time",)] * 4
    )
    offsets_df = (
        broker.read(spark, [VEHICLE.name])
        .select("partition_no", "msg_offset")
        .distinct()
    )
    assert offsets_df.count() == (4 if kind is FileBroker else 1)


def test_kafka_source_reads_from_earliest_offset_into_message_schema(spark):
    columns = "key binary, value binary, topic string, partition int, offset long"
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = frame(
        spark, f"{columns}, timestamp timestamp", [(b"k", b"{}", "a", 2, 7, at())]
    )
    messages_df = KafkaBroker("kafka.example:9092").stream(mock_spark, ["a", "b"])

    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "kafka.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    assert messages_df.schema == MESSAGE_SCHEMA
    assert to_sorted_tuples(messages_df) == [(2, 7, at(), "k", b"{}", "a")]


def test_kafka_sink_writes_key_and_value_to_topic(spark):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        KafkaBroker("kafka.example:9092").publish(
            "pings", frame(spark, MESSAGE_SCHEMA, [])
        )
    assert mock_save.call_args.args[0]._df.columns == ["key", "value"]
    assert mock_save.call_args.kwargs["topic"] == "pings"
    assert mock_save.call_args.kwargs["kafka.bootstrap.servers"] == "kafka.example:9092"
