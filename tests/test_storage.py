"""Tests for versioned tables, the catalog, scratch storage and table maintenance jobs."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from milepost.feeds import EMERGENCY, GPS, VEHICLE
from milepost.plans import upkeep
from milepost.registry import get_reference_sql
from milepost.session import HOT_KEY_SETTING, temporary_setting
from milepost.sources import catalog, scratch
from milepost.sources.broker import MESSAGE_SCHEMA
from milepost.sources.storage import SUPERSEDED_MARKER, OwnedLocation
from milepost.sources.tables import read_feed, read_table
from milepost.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    frame,
    message,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
    write_rows,
)


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2))
    with pytest.raises(Exception, match="cut short"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('cut short')) AS id")
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_append_is_idempotent_and_rejects_batch_from_another_checkpoint(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(spark.range(1), batch_id=0)


def test_cleanup_removes_only_versions_written_by_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(4):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert to_sorted_tuples(table.read()) == [(4,)]
    retained_versions = sorted(
        int(path.name[8:20]) for path in tmp_path.glob("version=*")
    )
    assert retained_versions == [0, 3, 4]
    with pytest.raises(FileExistsError):
        OwnedLocation(spark, str(tmp_path))


def test_rolling_checkpoint_retains_only_latest_successful_write(spark):
    checkpoint_root = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    checkpoint = scratch.RollingCheckpoint()
    df = spark.range(3)
    for _ in range(3):
        df, metrics = checkpoint.advance(
            df.selectExpr("2 * id AS id"), "doubled", top=F.max("id")
        )
    assert metrics == {"rows": 3, "top": 16}
    assert len(list(checkpoint_root.glob("milepost-doubled-*"))) == 1

    with pytest.raises(Exception, match="cut short"):
        checkpoint.advance(
            df.selectExpr("if(id < 9, id, raise_error('cut short')) AS id"), "failed"
        )
    assert to_sorted_tuples(df) == [(0,), (8,), (16,)]


def test_materialize_writes_under_checkpoint_root(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in file for file in files
    )


def test_checkpoint_root_is_required_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(session)


def test_recrawl_discovers_new_tables_files_and_columns(spark, tmp_path):
    write_rows(tmp_path / "Fleet.gps-1" / "a.parquet", GPS.schema, [{"id": "a"}])
    (tmp_path / "nothing_yet").mkdir()
    assert catalog.crawl(spark, str(tmp_path), "crawled") == ["fleet_gps_1"]
    assert spark.table("crawled.fleet_gps_1").count() == 1

    evolved_schema = GPS.schema.add("altitude", "double")
    write_rows(
        tmp_path / "Fleet.gps-1" / "b.parquet",
        evolved_schema,
        [{"id": "b", "altitude": 5.0}],
    )
    write_rows(tmp_path / "by_day" / "day=1" / "a.parquet", GPS.schema, [{"id": "c"}])
    assert catalog.crawl(spark, str(tmp_path), "crawled") == ["by_day", "fleet_gps_1"]
    actual_df = spark.sql("SELECT id, altitude FROM crawled.fleet_gps_1")
    assert to_sorted_tuples(actual_df) == [("a", None), ("b", 5.0)]
    assert to_sorted_tuples(
        spark.sql("SELECT id FROM crawled.by_day WHERE day = 1")
    ) == [("c",)]


def test_uncommitted_first_write_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "young"), "id bigint")
    table.append(spark.range(2))
    next((tmp_path / "young" / "_commits").glob("0*")).unlink()
    assert read_table(spark, str(tmp_path), "young").collect() == []
    assert catalog.crawl(spark, str(tmp_path), "unfinished") == []


def test_append_compacts_version_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("milepost.sources.versioned._MERGED_AT_ONCE", 2)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch_id in (*range(7), 6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert to_sorted_tuples(table.read()) == [(n,) for n in range(7)]
    assert len(table.folders()) == len(list(tmp_path.glob("version=*"))) == 3
    table.append(spark.range(7), condense=lambda df: df.distinct())
    assert (table.read().count(), len(table.folders())) == (7, 1)


def test_catalog_exposes_all_rows_and_columns_of_versioned_tables(spark, tmp_path):
    root = tmp_path / "data"
    catalog_path = str(tmp_path / "catalog")
    append_table = VersionedTable(spark, str(root / "grown"), "id bigint")
    partitioned_table = VersionedTable(
        spark, str(root / "daily"), "id bigint, day string", "day"
    )
    write_rows(root / "passing" / "a.parquet", GPS.schema, [{}])
    append_table.append(spark.range(2))
    partitioned_table.replace_partitions(
        frame(spark, "id bigint, day string", [(1, "it's a/b")])
    )
    assert catalog.crawl(spark, str(root), "versions", catalog_path) == [
        "daily",
        "grown",
        "passing",
    ]
    assert to_sorted_tuples(spark.table("versions.daily")) == [(1, "it's a/b")]

    append_table.append(spark.range(3))
    for rows in ([(2, None), (3, "b")], [(4, "b")]):
        partitioned_table.replace_partitions(
            frame(spark, "id bigint, day string", rows)
        )
    (root / "passing").rename(root / "_hidden")
    assert catalog.crawl(spark, str(root), "versions", catalog_path) == [
        "daily",
        "grown",
    ]
    assert not spark.catalog.tableExists("versions.passing")

    new_session = spark.newSession()
    assert catalog.load(new_session, catalog_path, "loaded") == ["daily", "grown"]
    for session, database in ((spark, "versions"), (new_session, "loaded")):
        assert to_sorted_tuples(session.table(f"{database}.grown")) == [
            (0,),
            (0,),
            (1,),
            (1,),
            (2,),
        ]
        assert to_sorted_tuples(session.table(f"{database}.daily")) == [
            (1, "it's a/b"),
            (2, None),
            (4, "b"),
        ]


def test_register_table_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    definition = catalog.TableDefinition("precious", str(tmp_path), "id string")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, "default", definition)


def test_recompaction_hides_superseded_files_from_glob_readers(spark, tmp_path):
    rows = [{"id": "a", "ts": at()}] * 2 + [
        {"id": "a", "ts": at(-1)},
        {"speed": float("nan")},
        {},
    ]
    tables = {GPS: frame(spark, GPS.schema, rows)}
    table_dir = tmp_path / GPS.name
    for _ in range(2):
        upkeep.compact(spark, tables, str(tmp_path))
        tables = {GPS: read_feed(spark, str(tmp_path), GPS)}
        assert tables[GPS].count() == len(list(table_dir.rglob("*.parquet"))) == 3

    glob_result = run_sql(f"SELECT id, ts FROM '{table_dir}/**/*.parquet'", tmp_path)
    assert to_sorted_tuples(glob_result) == [(None, None), ("a", at(-1)), ("a", at())]
    assert (table_dir / "event_date=2025-03-09").is_dir()
    assert len(list((tmp_path / SUPERSEDED_MARKER).rglob("*.parquet"))) == 3


@pytest.mark.parametrize("hot_key_rows, shuffles", [("100000", 1), ("3", 2)])
def test_compaction_adds_second_shuffle_only_for_hot_keys(
    spark, hot_key_rows, shuffles
):
    readings = [(-1, 0.0), (-1, -0.0), *[(-2, float("nan"))] * 2]
    rows = [{"id": "a", "ts": at(days=day), "speed": speed} for day, speed in readings]
    rows += [{"id": "stuck", "ts": at()}] * 500 + [{"id": "b"}, {}]
    with temporary_setting(spark, HOT_KEY_SETTING, hot_key_rows):
        sorted_df = upkeep.deduplicate_and_sort(frame(spark, GPS.schema, rows))
    assert [row.id for row in sorted_df.collect()] == ["b", "a", "a", "stuck"]
    assert get_physical_plan(sorted_df).count("- Exchange") == shuffles


def test_compaction_refuses_to_overwrite_unowned_directory(spark, tmp_path):
    write_rows(tmp_path / GPS.name / "a.parquet", GPS.schema, [{"id": "a"}])
    with pytest.raises(FileExistsError):
        upkeep.compact(
            spark, {GPS: read_feed(spark, str(tmp_path), GPS)}, str(tmp_path)
        )
    assert [path.name for path in tmp_path.rglob("*")] == [GPS.name, "a.parquet"]


def test_merge_replay_is_idempotent(spark, tmp_path):
    stored_df = frame(spark, GPS.schema, [{"id": "old"}, {"id": "old"}, {}])
    payloads = [
        {"id": "old", "speed": 1},
        {"id": "new", "speed": 2},
        {"id": "new", "speed": 3},
        {},
    ]
    replay_df = frame(
        spark,
        MESSAGE_SCHEMA,
        [message(GPS.name, *pair) for pair in enumerate(payloads)],
    )
    for _ in range(2):
        merged_df = upkeep.merge_replay(stored_df, replay_df, GPS, str(tmp_path)).read()
        assert_same_rows(
            merged_df.select("id", "speed", "origin"),
            [(None, None, "stored"), ("new", 2.0, "inserted")]
            + [("old", None, "stored")] * 2,
        )


def test_daily_summary_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    summary = upkeep.DailySummary(spark, str(tmp_path))
    stored_rows = [
        {"device_id": "d", "ts": at(days=day), "speed": 10.0} for day in (0, 1)
    ]
    summary.fold_in(frame(spark, VEHICLE.schema, stored_rows))
    unaffected_dir, affected_dir = summary.days.folders()

    payloads = [
        {"deviceId": "d", "timestamp": at(s, days=1), "speed": 10 + s} for s in (0, 30)
    ]
    messages_df = frame(
        spark,
        MESSAGE_SCHEMA,
        [message(VEHICLE.name, *pair) for pair in enumerate(payloads)],
    )
    for batch_df in (messages_df, messages_df, messages_df.limit(0)):
        summary.fold_in_messages(batch_df)
        assert to_sorted_tuples(summary.days.read().select("ticks", "mean_speed")) == [
            (1, 10.0),
            (2, 25.0),
        ]
        assert set(summary.days.folders()) & {unaffected_dir, affected_dir} == {
            unaffected_dir
        }


def test_stable_ids_are_deterministic_and_fresh_ids_are_unique_uuids(spark, data_dir):
    ids = upkeep.assign_record_ids(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT DISTINCT feed, device_id, ts, sha256(concat_ws(
            '|', device_id, strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f'), feed
        )) AS stable_id
        FROM ({get_reference_sql("all_records")})
        WHERE device_id IS NOT NULL AND ts IS NOT NULL
    """
    assert_same_rows(ids.select(range(4)), run_sql(expected_sql, data_dir))

    rows = ids.to_pylist()
    assert all(
        bool(r["fresh_incident_id"]) == (r["feed"] == EMERGENCY.name) for r in rows
    )
    fresh_ids = [
        r[column]
        for r in rows
        for column in ("fresh_id", "fresh_incident_id")
        if r[column]
    ]
    assert len(set(fresh_ids)) == len(fresh_ids) >= len(rows)
    assert all(fresh_id == str(UUID(fresh_id, version=4)) for fresh_id in fresh_ids)
