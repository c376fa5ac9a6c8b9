"""Hand-computed test cases that catch logic errors shared by a job and its reference SQL."""

from __future__ import annotations

import json
import math

import pytest

from milepost.feeds import FEEDS_BY_NAME
from milepost.registry import all_queries
from tests.awkward import SCHEMAS, write_empty_tables
from tests.support import assert_same_rows, at, write_rows

DESTINATION_ZONE_LOCATION = "[52.5,-1.9]"
MONDAY = at().date()
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        write_empty_tables(tmp_path)
        for table, rows in tables.items():
            write_rows(tmp_path / f"{table}.parquet", SCHEMAS[table], rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def tick(minutes: float | None, **more) -> dict:
    return {
        "device_id": "d",
        "ts": None if minutes is None else at(minutes=minutes),
        **more,
    }


def report(incident_id: str, minutes: float, status: str = "Active", **more) -> dict:
    return (
        tick(
            minutes,
            incident_id=incident_id,
            incident_type="Fire",
            incident_status=status,
        )
        | more
    )


def test_active_incidents(run):
    reports = [
        *(
            report("reopened", 0),
            report("reopened", 1, "Resolved"),
            report("reopened", 2),
        ),
        *(report("closed at once", 5), report("closed at once", 5, "Resolved")),
        *(report("open", 0), report("open", 3), report("open", 4, "resolved")),
        report("no incident", 0, incident_type="None"),
    ]
    result_df = run("active_incidents", emergency_data=reports).select(
        "incident_id", "ts"
    )
    assert_same_rows(result_df, [("reopened", at(120)), ("open", at(180))])


def test_publish_until_arrival_accounts_for_every_row(run):
    vehicle = [
        tick(0, id="a"),
        tick(1),
        tick(2, id="b", location=DESTINATION_ZONE_LOCATION),
        tick(None, id="c"),
    ]
    gps = [tick(1, id="d"), tick(3, id="e"), tick(3, id="f", device_id="other")]
    result_df = run("publish_until_arrival", vehicle_data=vehicle, gps_data=gps).filter(
        "withheld > 0"
    )
    assert_same_rows(result_df, [("vehicle_data", 1, 1, 2), ("gps_data", 2, 0, 1)])


def test_tool_usage_audit(run):
    # The responses and turns are synthetic test data.
    def make_agent_run(run_id: int, *tools: str) -> dict:
        text = json.dumps(
            {"topic": "", "summary": "", "sources": [], "tools_used": tools}
        )
        return {
            "run_id": run_id,
            "raw_response": json.dumps({"output": [{"text": text}]}),
        }

    turns = [
        (1, "ai", "wiki"),
        (1, "ai", "wiki"),
        (2, "ai", "wiki"),
        (2, "tool", "search"),
    ]
    turns += [(3, "ai", "search")]
    result_df = run(
        "tool_usage_audit",
        agent_runs=[
            make_agent_run(1, "wiki", "wiki"),
            make_agent_run(2, "search"),
            {"run_id": 3},
        ],
        agent_turns=[
            dict(zip(("run_id", "speaker", "tool_name"), turn)) for turn in turns
        ],
    )
    assert_same_rows(result_df, [("wiki", 1, 2, 0, 1), ("search", 1, 0, 1, 0)])


def test_stop_episodes(run):
    speeds = {
        0: 0.0,
        1: float("nan"),
        2: 0.99,
        3: 1.0,
        4: 0.0,
        34: 0.0,
        65: 0.0,
        66: -1.0,
    }
    vehicle = [tick(minutes, speed=speed) for minutes, speed in speeds.items()]
    result_df = run(
        "stop_episodes", vehicle_data=[*vehicle, tick(3, speed=0.0), tick(0, speed=0.0)]
    )
    assert_same_rows(
        result_df, [("d", at(), at(120), 2, 120.0), ("d", at(240), at(2040), 2, 1800.0)]
    )


def test_device_attribute_history(run):
    makes = [
        (0, "Ash"),
        (1, "Ash"),
        (2, "Ash"),
        (2, "Oak"),
        (3, None),
        (4, "Oak"),
        (5, "Ash"),
    ]
    fixed_attrs = {"model": "One", "model_year": 2020, "fuel_type": "Electric"}
    vehicle = [tick(minutes, make=make, **fixed_attrs) for minutes, make in makes]
    result_df = run("device_attribute_history", vehicle_data=vehicle).drop(
        "device_id", *fixed_attrs
    )
    expected = [
        (at(), at(120), "Ash"),
        (at(120), at(300), "Oak"),
        (at(300), None, "Ash"),
    ]
    assert_same_rows(result_df, expected)


def test_incident_hotspots(run):
    counts = {
        "[0.005,0.005]": 2,
        "[0.015,-0.005]": 3,
        "[0.025,0.005]": 1,
        "[0.035,0.005]": 2,
    }
    reports = [
        report(f"{location}{n}", 0, location=location)
        for location in counts
        for n in range(counts[location])
    ]
    location_update = report("[0.005,0.005]0", 1, location="[0.025,0.005]")
    result_df = run("incident_hotspots", emergency_data=[*reports, location_update])
    assert_same_rows(
        result_df, [(0, 0, 2, 0, 0, 5), (1, -1, 3, 0, 0, 5), (3, 0, 2, 3, 0, 2)]
    )


def test_geofence_arrivals(run):
    locations = [
        DESTINATION_ZONE_LOCATION,
        "no fix",
        DESTINATION_ZONE_LOCATION,
        "[52.4862,-1.8903]",
        "[52.4862,-1.8904]",
    ]
    vehicle = [
        tick(minutes, location=location) for minutes, location in enumerate(locations)
    ]
    result_df = run("geofence_arrivals", vehicle_data=vehicle).select(
        "arrival_no", "ts"
    )
    assert_same_rows(result_df, [(1, at()), (2, at(240))])


def test_cadence_gaps(run):
    result_df = run(
        "cadence_gaps", vehicle_data=list(map(tick, (0, 0, 0.5, 1.5, 1.75, 20)))
    )
    assert_same_rows(
        result_df.select("gap_seconds", "gap_kind"), [(15.0, "short"), (1095.0, "long")]
    )


def test_weather_asof_gps(run):
    weather = [tick(1, temperature=5.0), tick(1, temperature=7.0), tick(100), tick(900)]
    result_df = run(
        "weather_asof_gps",
        gps_data=list(map(tick, (0, 1, 99, 500))),
        weather_data=weather,
    )
    assert_same_rows(
        result_df.select("weather_ts", "temperature"),
        [(None, None), (at(60), 7.0), (at(60), 7.0), (at(6000), None)],
    )


def test_incident_cube(run):
    reports = [report("a", 0, severity="Low")] * 2 + [
        report("a", 1, device_id=None),
        {},
    ]
    assert_same_rows(
        run("incident_cube", emergency_data=reports),
        [
            ("type_severity", "Fire", "Low", 1, 1, 1),
            ("type_severity", "Fire", None, 1, 1, 0),
            ("type_severity", None, None, 1, 0, 0),
            ("type", "Fire", None, 2, 1, 1),
            ("type", None, None, 1, 0, 0),
            ("severity", None, "Low", 1, 1, 1),
            ("severity", None, None, 2, 1, 0),
            ("total", None, None, 3, 1, 1),
        ],
    )


def test_incident_severity_pivot(run):
    reports = [
        report("a", 0, severity=severity)
        for severity in ("Low", "Low", "High", "high", None)
    ]
    reports += [
        report("a", 1, severity="Low"),
        report("b", None),
        tick(0, incident_type="None"),
    ]
    result_df = run("incident_severity_pivot", emergency_data=reports)
    assert_same_rows(result_df, [(MONDAY, "Fire", 2, 0, 1, 2)])


def test_incident_free_days(run):
    vehicle = list(map(tick, (-1, 0, 0, 1, None)))
    reports = [
        report("a", -5, "Resolved"),
        report("b", None),
        tick(0, incident_type="None"),
    ]
    result_df = run("incident_free_days", vehicle_data=vehicle, emergency_data=reports)
    assert_same_rows(result_df, [("d", MONDAY, 2)])


def test_incident_description_mismatch(run):
    descriptions = [
        "type Fire reported, type X reported",
        "type fire reported",
        "Type X reported",
        None,
    ]
    reports = [report("a", 0, description=text) for text in descriptions]
    reports += [{"description": "Incident of type None reported."}] * 2
    result_df = run("incident_description_mismatch", emergency_data=reports)
    expected = [("Fire", "fire"), (None, "None"), (None, "None")]
    assert_same_rows(result_df.select("incident_type", "described_type"), expected)


def test_duplicate_record_report(run):
    gps = [tick(None, id="resent", speed=float("nan"))] * 3 + [tick(0)] * 2
    gps += [tick(0, id="clash"), tick(1, id="clash"), tick(0, id="shared")]
    result_df = run(
        "duplicate_record_report", gps_data=gps, vehicle_data=[tick(0, id="shared")]
    )
    expected = [
        ("gps_data", "resent", 3, 1, None, None),
        ("gps_data", "clash", 2, 2, at(), at(60)),
    ]
    assert_same_rows(result_df, expected)


def test_feed_completeness_and_devices_in_all_feeds(run):
    feeds = {
        name: [tick(0), tick(None, device_id="timeless")] for name in FEEDS_BY_NAME
    }
    feeds["gps_data"] += [tick(1), tick(1), tick(0, device_id="d ")]
    expected = [("d", MONDAY, 2, 1, 2, 1, 1, 1, 1), ("d ", MONDAY, 1, 0, 1, 0, 0, 0, 0)]
    assert_same_rows(run("feed_completeness", **feeds), expected)
    assert_same_rows(run("devices_in_all_feeds", **feeds), [("d",), ("timeless",)])


def test_ticks_missing_from_gps(run):
    vehicle = list(map(tick, (0, 0, 0, 1, 2, None)))
    gps = list(map(tick, (0, 2, 2, 3)))
    result_df = run("ticks_missing_from_gps", vehicle_data=vehicle, gps_data=gps)
    assert_same_rows(result_df, [("d", at(), 2, False), ("d", at(60), 1, True)])


def test_speed_sensor_disagreement(run):
    vehicle = [
        tick(0, speed=5.0),
        tick(0, speed=10.0),
        tick(1, speed=30.0),
        tick(2, speed=1.0),
    ]
    gps = [tick(0, speed=16.0), tick(1, speed=28.0), tick(2, speed=float("inf"))]
    vehicle.append(tick(0, device_id="parked", speed=0.0))
    gps.append(tick(0, device_id="parked", speed=3.0))
    result_df = run("speed_sensor_disagreement", vehicle_data=vehicle, gps_data=gps)
    assert_same_rows(
        result_df, [("d", 2, 4.0, 6.0, 1.1), ("parked", 1, 3.0, 3.0, None)]
    )


def test_latest_device_state(run):
    vehicle = [tick(1, id="a"), tick(1, id="B", speed=9.0), tick(1, speed=7.0)]
    vehicle += [tick(0, id="z", location=DESTINATION_ZONE_LOCATION), tick(None, id="z")]
    result_df = run("latest_device_state", vehicle_data=vehicle)
    assert_same_rows(result_df, [("d", at(60), "a", None, None, None)])


def test_speed_percentiles(run):
    gps = [
        tick(0, speed=speed, vehicle_type="bus")
        for speed in (10.0, 10.0, 20.0, 30.0, None)
    ]
    result_df = run(
        "speed_percentiles", gps_data=[*gps, {"speed": -99.0}, {"speed": float("nan")}]
    )
    expected_bus_row = ("bus", 3, 1, 20.0, 10.0, 20.0, 27.0, 29.0)
    assert_same_rows(
        result_df, [expected_bus_row, (None, 1, 0, -99.0, None, -99.0, -99.0, -99.0)]
    )


def test_rank_daily_top_speeds(run):
    speeds = [("a", 5.0), ("a", 30.0), ("b", 30.0), ("c", 20.0), ("c", float("inf"))]
    vehicle = [tick(0, device_id=device, speed=speed) for device, speed in speeds]
    result_df = run(
        "rank_daily_top_speeds", vehicle_data=[*vehicle, tick(-1, speed=1.0)]
    )
    expected = [
        ("a", 30.0, 1, 1),
        ("b", 30.0, 1, 1),
        ("c", 20.0, 3, 2),
        ("d", 1.0, 1, 1),
    ]
    assert_same_rows(result_df.drop("event_date"), expected)


def test_gps_speed_by_vehicle_model(run):
    vehicle = [
        tick(0, make="Oak", model="One"),
        tick(1, make="Ash"),
        tick(2, model="Two"),
    ]
    gps = [tick(0, speed=10.0)] * 2 + [tick(5, speed=20.0), {"speed": 3.0}]
    gps.append(tick(0, device_id="unknown", speed=5.0))
    result_df = run("gps_speed_by_vehicle_model", vehicle_data=vehicle, gps_data=gps)
    assert_same_rows(
        result_df, [("Ash", None, 2, 1, 15.0, 20.0), (None, None, 2, 1, 4.0, 5.0)]
    )


def test_incident_joins_match_on_device_and_timestamp(run):
    records = [tick(0, id="hit")] * 2 + [tick(1, id="calm"), tick(None, id="timeless")]
    reports = [
        report("a", 0),
        report("a", 0, "Resolved"),
        report("b", 0),
        report("c", None),
    ]
    reports.append(report("d", 1, incident_type="None"))
    weather_df = run(
        "weather_at_incidents", weather_data=records, emergency_data=reports
    )
    assert_same_rows(weather_df.select("id"), [("hit",)] * 2)
    vehicle_df = run(
        "vehicle_rows_with_incidents", vehicle_data=records, emergency_data=reports
    )
    expected = [("hit", "a"), ("hit", "b")] * 2 + [("calm", None), ("timeless", None)]
    assert_same_rows(vehicle_df.select("id", "incident_id"), expected)


def test_speed_around_incidents(run):
    speeds = {-10.5: 99.0, -10: 30.0, 0: 10.0, 10: 0.0, 10.5: 99.0}
    gps = [tick(minutes, speed=speed) for minutes, speed in speeds.items()] + [
        tick(0, speed=2.0)
    ]
    reports = [report("a", 0), report("a", 5), report("b", 100)]
    result_df = run(
        "speed_around_incidents", gps_data=gps, emergency_data=reports
    ).drop("device_id")
    assert_same_rows(
        result_df, [("a", at(), 1, 30.0, 2, 5.0), ("b", at(6000), 0, None, 0, None)]
    )


def test_traffic_by_weekday_hour(run):
    frames = [
        tick(minutes, camera_id="c") for minutes in (-1, 0, 0, 59, 7 * 24 * 60, None)
    ]
    result_df = run("traffic_by_weekday_hour", traffic_data=frames)
    assert_same_rows(
        result_df, [("c", 7, 23, 1, 1, 1, 0.25), ("c", 1, 0, 3, 1, 2, 0.75)]
    )


def test_camera_snapshot_health(run):
    # The malformed snapshots are synthetic test data.
    snapshots = ["QQ==", "QQ==", "QUJD", None, "", "QQ=", "Q===", "QUJ\n"]
    frames = [
        tick(minutes, camera_id="c", snapshot=snapshot)
        for minutes, snapshot in enumerate(snapshots)
    ]
    result_df = run("camera_snapshot_health", traffic_data=[*frames, frames[0]])
    assert_same_rows(result_df, [("c", MONDAY, 8, 2, 3, 2, 5)])


def test_split_location(run):
    cases = {
        " [9e1, -180] ": (90.0, -180.0, "ok"),
        "[90.1,0]": (None, None, "out_of_range"),
        None: (None, None, "missing"),
    }
    cases |= dict.fromkeys(
        ('["1",2]', "[1,2,3]", "[NaN,0]", "[1,2]x"), (None, None, "malformed")
    )
    result_df = run(
        "split_location",
        vehicle_data=[{"id": text, "location": text} for text in cases],
    )
    assert_same_rows(
        result_df.drop("device_id", "ts"), [(text, *cases[text]) for text in cases]
    )


def test_journey_summary_splits_on_gaps_over_30_minutes(run):
    latitudes = [(0, 51), (30, 53), (30, 54), (40, 52), (71, 50), (80, 91), (None, 50)]
    vehicle = [
        tick(minutes, location=f"[{latitude},-2]") for minutes, latitude in latitudes
    ]
    expected = [
        ("d", at(), at(minutes=40), 3, 3 * KM_PER_DEGREE, at(minutes=30)),
        ("d", at(minutes=71), at(minutes=71), 1, 0.0, None),
    ]
    assert_same_rows(run("journey_summary", vehicle_data=vehicle), expected)


def test_take_until_arrival(run):
    vehicle = [
        tick(0, id="a"),
        tick(0, id="a"),
        tick(2, id="b", location=DESTINATION_ZONE_LOCATION),
        tick(3, id="c"),
    ]
    gps = [
        tick(1, id="d"),
        tick(2, id="e"),
        tick(None, id="f"),
        tick(9, id="g", device_id="other"),
    ]
    expected = [("vehicle_data", "a", "d", at())] * 2
    expected += [("gps_data", "d", "d", at(60)), ("gps_data", "g", "other", at(540))]
    assert_same_rows(
        run("take_until_arrival", vehicle_data=vehicle, gps_data=gps), expected
    )


def test_weather_rollup_averages_readings_not_hourly_means(run):
    humidities = [
        (0, 10.0),
        (0, 10.0),
        (1, 20.0),
        (60, 60.0),
        (61, math.nan),
        (None, 99.0),
    ]
    result_df = run(
        "weather_rollup", weather_data=[tick(m, humidity=h) for m, h in humidities]
    )
    expected = [(MONDAY, 0, 2, 15.0), (MONDAY, 1, 2, 60.0)]
    expected += [(MONDAY, None, 4, 30.0), (None, None, 4, 30.0)]
    columns = "event_date", "event_hour", "readings", "mean_humidity"
    assert_same_rows(result_df.select(*columns), expected)


def test_worst_air_readings(run):
    aqi_values = [
        (2, 500.0),
        (1, 500.0),
        (1, 500.0),
        (3, 0.0),
        (4, 500.5),
        (5, math.nan),
        (None, 9.0),
    ]
    readings = [tick(minutes, air_quality_index=aqi) for minutes, aqi in aqi_values]
    result_df = run("worst_air_readings", weather_data=readings).select(
        "reading_rank", "ts"
    )
    assert_same_rows(result_df, [(1, at(60)), (2, at(120)), (3, at(180))])


def test_speed_by_weather(run):
    speeds = [(0, 10.0), (0, 30.0), (1, 20.0), (2, math.inf), (3, 40.0)]
    conditions = [(0, "Rainy"), (0, "Sunny"), (1, "Sunny"), (2, "Snowy"), (3, None)]
    result_df = run(
        "speed_by_weather",
        vehicle_data=[tick(minutes, speed=speed) for minutes, speed in speeds],
        weather_data=[
            tick(minutes, weather_condition=condition)
            for minutes, condition in conditions
        ],
        emergency_data=[
            report("a", 0),
            report("b", 0),
            report("c", 1, incident_type="None"),
        ],
    )
    assert_same_rows(result_df, [("Sunny", 2, 25.0, 1, 0.5)])


def test_fleet_grouping_sets_keeps_null_groups(run):
    van = {"make": "A", "model": "van", "model_year": 2020}
    rows = [tick(0, speed=10.0, fuel_type="Gas", **van)] * 2 + [
        tick(1, speed=30.0, **van)
    ]
    rows += [
        tick(2, speed=math.nan, device_id="other", **van),
        tick(3, device_id=None, **van),
    ]
    expected = [
        ("model", "A", "van", None, None, 3, 2, 20.0),
        ("fuel", None, None, "Gas", None, 1, 1, 10.0),
        ("fuel", None, None, None, None, 2, 2, 30.0),
        ("year", None, None, None, 2020, 3, 2, 20.0),
    ]
    assert_same_rows(run("fleet_grouping_sets", vehicle_data=rows), expected)


def test_validate_ranges(run):
    speeds = [10.0, 40.0, 40.0, None, math.nan, 9.9, -math.inf, math.inf]
    results = run(
        "validate_ranges", gps_data=[{"speed": speed} for speed in speeds]
    ).collect()
    assert len(results) == 7
    assert [row for row in results if any(row[2:])] == [
        ("gps_data", "speed", 3, 1, 1, 2, 1)
    ]


def test_validate_domains(run):
    weather = [
        {"weather_condition": value}
        for value in ("Sunny", "sunny", "sunny", "Sunny ", "", None)
    ]
    results = run("validate_domains", weather_data=weather).collect()
    assert len(results) == 4
    assert [row[1:] for row in results if any(row[2:])] == [
        ("weather_condition", 1, 1, 4, 3)
    ]


def test_cited_source_ranking(run):
    # The responses are synthetic test data.
    def make_agent_run(run_id: int, sources: str) -> dict:
        text = json.dumps(
            {"topic": "", "summary": "", "sources": list(sources), "tools_used": []}
        )
        return {
            "run_id": run_id,
            "raw_response": json.dumps({"output": [{"text": text}]}),
        }

    result_df = run(
        "cited_source_ranking",
        agent_runs=[make_agent_run(1, "aab"), make_agent_run(2, "abA"), {"run_id": 3}],
        articles=[{"article_id": 8, "url": "a"}, {"article_id": 7, "url": "a"}],
    )
    assert_same_rows(result_df, [("a", 2, 1, 7), ("b", 2, 1, None), ("A", 1, 2, None)])
