"""Run Arrow UDFs on executors without requiring this package to be installed there."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import milepost


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_values(
    column: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF that returns one value per row."""
    _ship_library(SparkSession.active().sparkContext)
    return arrow_udf(func, return_type)(column)


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Zip the package and distribute it to executors, unless it was imported from an archive."""
    package_dir = Path(milepost.__file__).parent
    if package_dir.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{uuid.uuid4().hex}.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))
