from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from milepost.llm import files
from tests.llm import crashing
from tests.support import assert_same_rows, sample_data_dir


def test_mid_task_worker_crashes_do_not_change_results(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    command = [sys.executable, "-m", crashing.__name__, data_dir, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)

    assert len(list((tmp_path / "deaths").iterdir())) >= 2 * len(crashing.JOBS)
    for job in crashing.JOBS:
        recovered_df = spark.read.parquet(str(tmp_path / job.__name__))
        assert_same_rows(recovered_df, job(spark, data_dir).toArrow())


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    target = tmp_path / "shard"
    with files.create(target.as_uri()) as file:
        file.write(b"whole")
    with pytest.raises(TimeoutError), files.create(target.as_uri()) as file:
        file.write(b"half")
        raise TimeoutError
    assert list(tmp_path.iterdir()) == [target]
    assert target.read_bytes() == b"whole"
