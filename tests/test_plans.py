"""Check physical plans for performance problems that run times on small inputs would not reveal."""

from __future__ import annotations

import re

import pytest

from milepost.feeds import VEHICLE
from milepost.registry import all_queries
from milepost.route import with_nearest_waypoint
from milepost.session import TASK_ROWS_SETTING, temporary_setting
from milepost.sources.tables import read_feed
from milepost.telemetry import filter_valid_locations
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_dirs, as_if_large):
    def explain_query(name: str) -> str:
        with temporary_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            return get_physical_plan(all_queries()[name](spark, data_dirs["sample"]))

    return explain_query


@pytest.mark.parametrize(
    "name, scans",
    [
        ("cadence_gaps", 1),
        ("step_distance", 1),
        ("moving_average_speed", 1),
        # One scan per feed for the timeline, plus one to join the matches back to the GPS records.
        ("weather_asof_gps", 3),
    ],
)
def test_slices_and_their_summaries_share_one_scan(plan, name, scans):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == scans
    assert not re.search(r"windowspecdefinition\(device_id#\d+, ts#", plan_text)


def test_reassemble_ticks_shuffles_each_feed_once_and_prunes_large_text_columns(plan):
    plan_text = plan("reassemble_ticks")
    assert plan_text.count("Exchange hashpartitioning") == 5
    assert "snapshot" not in plan_text and "description" not in plan_text


def test_filters_are_pushed_down_and_unused_feeds_are_not_scanned(plan):
    plan_text = plan("ticks_missing_from_gps")
    assert re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema: (\S+)", plan_text
    ) == 2 * [
        ("IsNotNull(ts), IsNotNull(device_id)", "struct<device_id:string,ts:timestamp>")
    ]


@pytest.mark.parametrize(
    "name", ["nearest_waypoint", "vehicles_near_incidents", "speed_around_incidents"]
)
def test_range_queries_avoid_cross_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))


def test_filter_on_decoded_fields_does_not_reparse_json(plan):
    filters = re.findall(r"Filter .*", plan("approx_delivery_lag"))
    assert filters and not any("from_json" in line for line in filters)


def test_filter_after_parsing_is_pushed_down(spark, data_dirs):
    positions = filter_valid_locations(read_feed(spark, data_dirs["sample"], VEHICLE))
    with temporary_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan_text = get_physical_plan(
            with_nearest_waypoint(positions).filter("model_year = 2020")
        )
    assert "EqualTo(model_year,2020)" in plan_text


def test_cube_shuffles_only_aggregates_after_exploding_rows(plan):
    downstream_plan, generate_node, _ = plan("incident_cube").partition("Generate")
    assert generate_node and re.findall(r"Exchange \w+\((\w+)", downstream_plan) == [
        "grain"
    ]


def test_lookup_uses_no_python_udfs(plan):
    assert not re.search("Python|Arrow", plan("answer_questions_by_lookup"))


def test_search_shuffles_only_its_hits(spark, plan):
    with temporary_setting(spark, TASK_ROWS_SETTING, "500"):
        assert set(re.findall(r"Exchange \w+\((\w+)", plan("keyword_search"))) == {
            "query"
        }
