"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
import uuid
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from milepost.session import HOT_KEY_SETTING, TASK_ROWS_SETTING
from milepost.sources.tables import stream_parquet
from milepost.streaming.runner import Store

START = datetime(2025, 3, 10, tzinfo=UTC)

# Settings that force small inputs through the code paths for hot keys and large tables.
LARGE_DATA_SETTINGS = {
    HOT_KEY_SETTING: "3",
    TASK_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(base_dir, scale_factor)


def at(seconds: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **kwargs)


def message(
    topic: str, offset: int, value: Mapping | str | bytes | None, **overrides
) -> dict:
    """Build a broker log row. Mappings are serialized as JSON with naive ISO timestamps."""
    if isinstance(value, Mapping):
        value = json.dumps(
            value, default=lambda ts: ts.replace(tzinfo=None).isoformat()
        )
    encoded = value.encode() if isinstance(value, str) else value
    row = {
        "topic": topic,
        "partition_no": 0,
        "msg_offset": offset,
        "broker_ts": at(offset),
    }
    return {**row, "msg_value": encoded, **overrides}


def write_rows(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class StreamInputFolder:
    """An input directory for a streaming Parquet file source."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, *rows: Mapping) -> DataFrame:
        """Write any rows to a new file and return a streaming DataFrame over the directory."""
        if rows:
            write_rows(self.folder / f"{uuid.uuid4().hex}.parquet", self.schema, rows)
        return stream_parquet(self.spark, str(self.folder), self.schema)


def drop_last_commit(store: Store, name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a batch."""
    commits_dir = Path(store.checkpoint(name)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with the Parquet files in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(
    found: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance.

    If ``expected`` is an Arrow table, column names and types must also match.
    """
    found = found.toArrow() if isinstance(found, DataFrame) else found
    if isinstance(expected, pa.Table):
        schemas = [
            from_arrow_schema(table.schema).simpleString()
            for table in (found, expected)
        ]
        assert schemas[0] == schemas[1], schemas
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(found)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def haversine_km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(min(half_chord, 1))


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors do not misalign compared rows."""

    def get_exact_key(value: object) -> tuple:
        if value is None or isinstance(value, float):
            return (isinstance(value, float),)
        return (2, repr(value) if isinstance(value, (list, dict)) else value)

    float_keys = [
        (v != v, 0 if v != v else round(v, 6)) for v in row if isinstance(v, float)
    ]
    return [get_exact_key(value) for value in row], float_keys


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
