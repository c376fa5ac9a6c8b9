"""End-to-end CLI tests that run commands in the order an operator would."""

from __future__ import annotations

from pathlib import Path

import pytest

from milepost.cli import STREAMS, main
from milepost.registry import all_queries, get_reference_sql
from milepost.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, sample_data_dir, to_sorted_tuples


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Publish and ingest the smallest sample dataset, then yield the storage root."""
    root = tmp_path_factory.mktemp("lake")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("MILEPOST_MESSAGE_LOG", str(root / "messages"))
        monkeypatch.setenv("MILEPOST_STORAGE_ROOT", str(root))
        monkeypatch.setenv("GPS_TOPIC", "fleet.pings")
        main(["publish", "--data", sample_data_dir("sf0.001")])
        main(["ingest"])
        yield root


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_published_records_can_be_ingested_and_queried_in_sql(spark, lake, tmp_path):
    main(["crawl"])
    catalog_args = "--catalog", str(lake / "catalog"), "--database", "later"
    main(
        [
            "sql",
            "SELECT * FROM fleet_pings",
            *catalog_args,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    spark.catalog.setCurrentDatabase("default")
    expected = run_sql("FROM gps_data WHERE id IS NOT NULL", sample_data_dir("sf0.001"))
    assert_same_rows(read_table(spark, str(tmp_path), "out"), expected)


def test_queries_run_on_compacted_tables(spark, lake, tmp_path):
    compacted_dir = str(tmp_path / "copy")
    output_dir = str(tmp_path / "out")
    main(["compact", "--target", compacted_dir])
    main(
        ["run", "devices_in_all_feeds", "--data", compacted_dir, "--output", output_dir]
    )
    expected = run_sql(
        get_reference_sql("devices_in_all_feeds"), sample_data_dir("sf0.001")
    )
    assert_same_rows(spark.read.parquet(output_dir), expected)


def test_all_streams_run_concurrently_on_ingested_tables(spark, lake: Path):
    main(["stream", *STREAMS])
    assert len(list((lake / "checkpoints").iterdir())) == 5 + len(STREAMS)
    total_df = read_table(spark, str(lake / "data"), "incident_counts").selectExpr(
        "sum(reports)"
    )
    expected = run_sql(
        "SELECT count(id) FROM emergency_data", sample_data_dir("sf0.001")
    )
    assert to_sorted_tuples(total_df) == to_sorted_tuples(expected)


def test_replaying_ingested_topics_adds_no_rows(spark, lake, tmp_path):
    main(["merge", "gps_data", "--target", str(tmp_path)])
    origins_df = (
        read_table(spark, str(tmp_path), "gps_data").select("origin").distinct()
    )
    assert to_sorted_tuples(origins_df) == [("stored",)]

    main(["summarize", "--target", str(tmp_path)])
    ticks_df = read_table(spark, str(lake / "data"), "vehicle_data").select(
        "device_id", "ts"
    )
    total_df = read_table(spark, str(tmp_path), "days").selectExpr("sum(ticks)")
    assert to_sorted_tuples(total_df) == [(ticks_df.dropna().distinct().count(),)]


def test_research_writes_parseable_log(spark, tmp_path, capsys):
    data_dir = sample_data_dir("sf0.001")
    main(
        ["research", "--data", data_dir, "--target", str(tmp_path), "--most-steps", "4"]
    )
    main(["notes", str(tmp_path / "log")])
    stdout = capsys.readouterr().out
    assert "tools_used" in stdout and "true" in stdout.split("is_complete")[1]


def test_logged_runs_can_be_decoded_and_their_notes_saved(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    main(["decode", "--data", data_dir, "--target", str(tmp_path)])
    row_count = sum(
        read_table(spark, str(tmp_path), name).count() for name in ("answers", "errors")
    )
    assert row_count == read_table(spark, data_dir, "agent_runs").count()

    main(["save", str(tmp_path / "log"), "--data", data_dir])
    main(["notes", str(tmp_path / "log"), "--output", str(tmp_path / "notes")])
    result_df = read_table(spark, str(tmp_path), "notes").drop("file_path", "note_no")
    assert_same_rows(
        result_df, run_sql(get_reference_sql("research_log_roundtrip"), data_dir)
    )


def test_forward_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("MILEPOST_MESSAGE_LOG", str(tmp_path / "messages"))
    monkeypatch.setenv("MILEPOST_STORAGE_ROOT", str(tmp_path))
    data_dir = sample_data_dir("sf0.001")
    for _ in range(2):
        main(["forward", "--data", data_dir])
    keys_sql = f"SELECT id AS msg_key FROM ({get_reference_sql('whole_records')}) WHERE id IS NOT NULL"
    result_df = read_table(spark, str(tmp_path), "messages").select("msg_key")
    assert_same_rows(result_df, run_sql(keys_sql, data_dir))
