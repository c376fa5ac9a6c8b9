from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milepost.session import build_session, temporary_setting
from milepost.streaming.runner import Store
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_SETTINGS, sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Build a session whose time zone (half-hour offset, DST) must not affect any result."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in LARGE_DATA_SETTINGS.items():
            stack.enter_context(temporary_setting(spark, key, value))
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {
        "sample": sample_data_dir("sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def store(tmp_path: Path) -> Store:
    return Store(str(tmp_path / "store"))
