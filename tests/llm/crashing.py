"""Run the jobs that write files or iterate, in a session whose workers die in mid-task.

Tasks can only be retried in a session that was started for it, so this is a program of its own.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark import TaskContext

from milepost.llm import queries
from milepost.session import build_session, run_concurrently

JOBS = (
    queries.archived_pages,
    queries.stored_token_checksums,
    queries.near_duplicate_groups,
)


def crash_on_first_attempt(transform: Callable, deaths: Path) -> Callable:
    """``transform``, whose process ends in a task's first attempt, after one batch of input."""

    def cut_short(batches: Iterator) -> Iterator:
        task = TaskContext.get()
        for batch in batches:
            yield batch
            if task.attemptNumber() == 0:
                (deaths / str(task.taskAttemptId())).touch()
                os._exit(1)

    return lambda batches: transform(cut_short(batches))


def main(data: str, output: str) -> None:
    spark = build_session(
        {
            "spark.master": "local[4,3]",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
            "spark.checkpoint.dir": f"{output}/shared",
            "spark.log.level": "OFF",
        }
    )
    deaths = Path(output, "deaths")
    frames = type(spark.range(0))
    deaths.mkdir()
    sound = frames.mapInArrow
    frames.mapInArrow = lambda rows, work, schema: sound(
        rows, crash_on_first_attempt(work, deaths), schema
    )

    def store(job: Callable) -> None:
        job(spark, data).write.parquet(f"{output}/{job.__name__}")

    run_concurrently(spark, store, JOBS)


if __name__ == "__main__":
    main(*sys.argv[1:])
