"""Tests for stateful streaming queries, restarted from their checkpoints between input files."""

from __future__ import annotations

import pytest

from milepost.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from milepost.session import temporary_setting
from milepost.streaming import alerts, live, repeats, windows
from milepost.streaming.runner import Job, Store
from tests.support import (
    StreamInputFolder,
    at,
    frame,
    drop_last_commit,
    run_sql,
    to_sorted_tuples,
)

IN_BOUNDS_LOCATION = "[52.5,-1.9]"
SEVERE_INCIDENT = {"incident_type": "Fire", "severity": "High"}
JOIN_STATE_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@pytest.fixture
def inbox(spark, tmp_path):
    def create_input_folder(feed: Feed) -> StreamInputFolder:
        return StreamInputFolder(spark, tmp_path / feed.name, feed.schema)

    return create_input_folder


def row(minutes: float, id: str = "r", device_id: str = "d", **fields) -> dict:
    return {"id": id, "device_id": device_id, "ts": at(minutes=minutes), **fields}


def get_state_row_counts(job: Job) -> list[int]:
    return [
        operator.numRowsTotal for operator in job.stream.lastProgress.stateOperators
    ]


def test_hourly_window_is_emitted_once_after_watermark_passes(inbox, store):
    gps = inbox(GPS)

    def run_stream(*rows: dict) -> list[tuple]:
        hourly_df = windows.start_hourly_speed(gps.deliver(*rows), store).result()
        return to_sorted_tuples(
            hourly_df.select("window_start", "readings", "mean_speed")
        )

    assert run_stream(row(0, speed=10.0), row(61.9, speed=30.0)) == []
    assert run_stream(row(59, speed=20.0), row(62)) == [(at(), 2, 15.0)]
    drop_last_commit(store, "hourly_speed")
    assert run_stream(row(5, speed=99.0), row(200)) == [
        (at(), 2, 15.0),
        (at(hours=1), 2, 30.0),
    ]


def test_reading_is_counted_in_two_sliding_windows(inbox, store):
    weather = inbox(WEATHER)
    for rows in ([row(40, air_quality_index=50.0), row(62)], [row(92)], []):
        windowed_df = windows.start_sliding_air_quality(
            weather.deliver(*rows), store
        ).result()
    actual_df = windowed_df.select("window_start", "readings", "max_air_quality")
    assert to_sorted_tuples(actual_df) == [(at(), 1, 50.0), (at(minutes=30), 2, 50.0)]


def test_open_session_window_survives_restart(inbox, store):
    vehicle = inbox(VEHICLE)
    assert (
        windows.start_device_sessions(vehicle.deliver(row(0)), store).result().isEmpty()
    )
    for rows in ([row(30, speed=20.0)], [row(62)], []):
        sessions_df = windows.start_device_sessions(
            vehicle.deliver(*rows), store
        ).result()
    assert to_sorted_tuples(sessions_df) == [("d", at(), at(minutes=60), 2, 20.0)]


def test_merged_ticks_wait_for_feed_lagging_by_ten_minutes(inbox, store):
    gps, traffic = inbox(GPS), inbox(TRAFFIC)

    def run_stream(pings: list[dict], frames: list[dict]) -> list[tuple]:
        feeds = {GPS: gps.deliver(*pings), TRAFFIC: traffic.deliver(*frames)}
        return to_sorted_tuples(windows.start_merged_ticks(feeds, store).result())

    assert (
        run_stream([row(0, speed=20.0), row(1), row(10)], [row(-1, device_id="e")])
        == []
    )
    assert run_stream([row(11)], []) == []
    assert run_stream([row(13)], [row(0, camera_id="c"), row(3)]) == [
        ("d", at(), 2, 20.0, None, "c"),
        ("d", at(minutes=1), 1, None, None, None),
        ("e", at(minutes=-1), 1, None, None, None),
    ]


def test_deduplication_state_survives_restart_and_then_expires(inbox, store):
    gps = inbox(GPS)
    repeats.start_dedup(
        gps.deliver(row(0, "a"), row(0, "a"), row(0, "b")), store
    ).result()
    job = repeats.start_dedup(
        gps.deliver(row(0, "a"), row(1, "a"), row(60, "c")), store
    )
    actual_df = job.result().select("id", "ts")
    assert to_sorted_tuples(actual_df) == [
        ("a", at()),
        ("a", at(60)),
        ("b", at()),
        ("c", at(3600)),
    ]
    assert get_state_row_counts(job) == [1]


def test_local_deduplication_reduces_rows_before_shuffle(spark):
    duplicates_df = spark.range(0, 30_000, 1, 2).selectExpr("id % 2 AS key", "id")
    assert repeats.deduplicate_locally(duplicates_df, ["key"]).count() == 8


def test_deduplication_keeps_one_source_row_per_key(spark, data_dir):
    deduped_rows = to_sorted_tuples(repeats.stream_dedup_records(spark, data_dir))
    source_rows = to_sorted_tuples(
        run_sql("FROM gps_data WHERE id IS NOT NULL AND ts IS NOT NULL", data_dir)
    )
    assert [
        record[:3:2] for record in sorted(deduped_rows, key=lambda r: r[:3:2])
    ] == sorted({record[:3:2] for record in source_rows})
    row_sets = [
        {(*record[:3], repr(record[3:])) for record in rows}
        for rows in (deduped_rows, source_rows)
    ]
    assert row_sets[0] <= row_sets[1]


def test_reports_join_frames_regardless_of_arrival_order(inbox, store):
    emergency = inbox(EMERGENCY)
    traffic = inbox(TRAFFIC)
    severe = {"incident_type": "Fire", "severity": "High"}

    def run_join(reports: list[dict], frames: list[dict]) -> Job:
        streams = emergency.deliver(*reports), traffic.deliver(*frames)
        job = alerts.start_incident_frames(*streams, store)
        job.result()
        return job

    run_join([row(10, "early", **severe)], [row(11, "f1")])
    run_join(
        [row(13, "late", **severe), row(10, "early", **severe)],
        [row(12, "f2"), row(11, "f1")],
    )
    final_job = run_join(
        [row(90, incident_type="None")], [row(50, "f3"), row(90, "f4")]
    )

    expected = [
        (report_id, frame_id)
        for report_id in ("early", "late")
        for frame_id in ("f1", "f2")
    ]
    assert (
        to_sorted_tuples(final_job.read().select("report_id", "frame_id")) == expected
    )
    assert max(get_state_row_counts(final_job)) == 1


@pytest.fixture
def match_as_on_a_cluster(inbox, tmp_path, monkeypatch):
    monkeypatch.setattr("milepost.streaming.runner.on_one_machine", lambda _: False)
    emergency = inbox(EMERGENCY)
    traffic = inbox(TRAFFIC)
    store = Store(f"file://{tmp_path}/store")

    def run_join(reports: list[dict], frames: list[dict]) -> Job:
        streams = emergency.deliver(*reports), traffic.deliver(*frames)
        job = alerts.start_incident_frames(*streams, store)
        job.result()
        return job

    return run_join


def test_join_uses_one_state_store_per_partition_without_row_tracking(
    spark, match_as_on_a_cluster
):
    null_overrides = [{"id": None}, {"device_id": None}, {"ts": None}]
    reports = [
        row(10, "early", **SEVERE_INCIDENT) | override
        for override in ({}, {}, *null_overrides)
    ]
    frames = [row(11, "f1") | override for override in ({}, {}, *null_overrides)]
    first_job = match_as_on_a_cluster(reports, frames)
    for operator in first_job.stream.lastProgress.stateOperators:
        assert operator.numStateStoreInstances == operator.numShufflePartitions
    assert get_state_row_counts(first_job) == [0, 0, 0]
    assert [
        spark.conf.get(key, None)
        for key in (JOIN_STATE_FORMAT_KEY, TRACK_STATE_ROWS_KEY)
    ] == [None, None]

    match_as_on_a_cluster(
        [row(13, "late", **SEVERE_INCIDENT), *reports], [row(12, "f2"), *frames]
    )
    final_job = match_as_on_a_cluster([row(90, incident_type="None")], [row(90, "f3")])
    expected = [
        (report_id, frame_id)
        for report_id in ("early", "late")
        for frame_id in ("f1", "f2")
    ]
    assert (
        to_sorted_tuples(final_job.read().select("report_id", "frame_id")) == expected
    )
    # The join evicts six state rows: two frames, plus two reports in two time buckets each.
    assert final_job.stream.lastProgress.stateOperators[0].numRowsRemoved == 6


def test_join_resumes_from_state_format_v2_checkpoint(spark, match_as_on_a_cluster):
    with (
        temporary_setting(spark, JOIN_STATE_FORMAT_KEY, "2"),
        temporary_setting(spark, TRACK_STATE_ROWS_KEY, "true"),
    ):
        first_job = match_as_on_a_cluster(
            [row(10, "early", **SEVERE_INCIDENT)], [row(11, "f1")]
        )
    assert get_state_row_counts(first_job) == [3, 1, 1]

    resumed_job = match_as_on_a_cluster(
        [row(13, "late", **SEVERE_INCIDENT)], [row(11, "f1"), row(12, "f2")]
    )
    expected = [
        (report_id, frame_id)
        for report_id in ("early", "late")
        for frame_id in ("f1", "f2")
    ]
    assert (
        to_sorted_tuples(resumed_job.read().select("report_id", "frame_id")) == expected
    )


def test_restart_does_not_duplicate_speeding_alerts(spark, inbox, store, as_if_large):
    gps = inbox(GPS)
    fleet_df = frame(
        spark, VEHICLE.schema, [row(n, make=f"make-{n}") for n in range(9)]
    )
    alerts.start_speeding_alerts(
        gps.deliver(row(9, "a", speed=41.0)), fleet_df, store
    ).result()
    drop_last_commit(store, "speeding_alerts")
    gps_stream = gps.deliver(
        row(0, "b", "stranger", speed=50.0), row(0, "c", speed=40.0)
    )
    alerts_df = alerts.start_speeding_alerts(gps_stream, fleet_df, store).result()
    assert to_sorted_tuples(alerts_df.select("id", "make")) == [
        ("a", "make-8"),
        ("b", None),
    ]


def test_late_event_updates_earliest_arrival_time(spark, inbox, store):
    vehicle = inbox(VEHICLE)
    initial_stream = vehicle.deliver(
        row(600, location=IN_BOUNDS_LOCATION), row(0, device_id="idle")
    )
    live.start_device_states(initial_stream, store).result()
    drop_last_commit(store, live.DEVICE_STATES)
    job = live.start_device_states(
        vehicle.deliver(row(1, location=IN_BOUNDS_LOCATION), row(0)), store
    )

    assert to_sorted_tuples(job.result()) == [
        ("d", at(), at(36000), at(60)),
        ("idle", at(), at(), None),
    ]
    changelog_df = store.table(
        spark, live.DEVICE_STATES, "device_id string, batch_id bigint"
    ).read()
    assert to_sorted_tuples(changelog_df.select("device_id", "batch_id")) == [
        ("d", 0),
        ("d", 1),
        ("idle", 0),
    ]


def test_incident_totals_do_not_double_count_replayed_rows(inbox, store):
    emergency = inbox(EMERGENCY)
    live.start_incident_counts(
        emergency.deliver(row(5, severity="Low"), {}), store
    ).result()
    drop_last_commit(store, live.INCIDENT_COUNTS)
    job = live.start_incident_counts(emergency.deliver(row(0, severity="Low")), store)
    totals_df = job.result().select("severity", "reports", "last_ts")
    assert to_sorted_tuples(totals_df) == [(None, 1, None), ("Low", 2, at(300))]


def test_incident_states_handle_late_and_replayed_reports(spark, inbox, store):
    emergency = inbox(EMERGENCY)

    def make_report(incident_id: str, minutes: float, status: str) -> dict:
        return row(
            minutes,
            incident_id=incident_id,
            incident_type="Fire",
            incident_status=status,
        )

    initial_stream = emergency.deliver(
        make_report("i", 10, "Active"), make_report("old", -9000, "Active")
    )
    live.start_incident_states(initial_stream, store).result()
    drop_last_commit(store, live.INCIDENT_STATES)
    live.start_incident_states(
        emergency.deliver(row(0, incident_type="None")), store
    ).result()
    late_stream = emergency.deliver(
        make_report("i", -5, "Active"), make_report("i", 5, "Resolved")
    )
    states_df = (
        live.start_incident_states(late_stream, store)
        .result()
        .drop("severity", "incident_type")
    )

    assert to_sorted_tuples(states_df) == [
        ("i", at(-300), at(600), "Active", 600.0),
        ("old", at(minutes=-9000), at(minutes=-9000), "Active", None),
    ]
    changelog_df = store.table(
        spark, live.INCIDENT_STATES, "incident_id string, batch_id bigint"
    ).read()
    assert to_sorted_tuples(changelog_df) == [("i", 0), ("i", 2), ("old", 0)]


def test_hot_key_only_in_gps_feed_is_distributed_across_tasks(
    spark, inbox, store, as_if_large
):
    fleet_df = frame(spark, VEHICLE.schema, [row(0, make="Ash")])
    gps_stream = inbox(GPS).deliver(*[row(0, device_id=None, speed=50.0)] * 600)
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        alerts_df = alerts.start_speeding_alerts(gps_stream, fleet_df, store).result()
    rows_per_file_df = (
        alerts_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 600 and max(row_counts) < 400


def test_local_disk_store_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("milepost.streaming.runner.on_one_machine", lambda _: False)
    Store("file:///mnt/shared").check_shared(spark)
    with pytest.raises(ValueError, match="local disk"):
        Store("milepost-storage").check_shared(spark)
