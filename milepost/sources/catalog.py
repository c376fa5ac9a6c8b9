"""Register Parquet folders as catalog tables for SQL access in this and later sessions."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from milepost.frames import create_literal_df, union_by_name
from milepost.session import run_concurrently
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.storage import Location
from milepost.sources.versioned import (
    VersionedTable,
    is_versioned,
    list_current_folders,
)

log = logging.getLogger(__name__)

_CRAWLER_COMMENT = "crawled by milepost"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFINITION_SCHEMA = (
    "name string, location string, columns string, "
    "partition_columns array<string>, partitions array<string>"
)
_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, "
    "row_count bigint, null_count bigint"
)


@dataclass(frozen=True)
class TableDefinition:
    """Metadata needed to register a table: its ``columns`` as DDL, location and partitions."""

    name: str
    location: str
    columns: str
    partition_columns: Sequence[str] = ()
    partitions: Sequence[str] = ()


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
    if location:
        spark.sql(
            f"{statement} LOCATION :location",
            {"database": database, "location": location},
        )
    else:
        spark.sql(statement, {"database": database})


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in scratch storage, outside the warehouse, and return its name."""
    database = f"milepost_{uuid.uuid4().hex}"
    create_database(spark, database, create_scratch_folder(spark, "database"))
    return database


def register_table(
    spark: SparkSession, database: str, table: TableDefinition, comment: str = ""
) -> str:
    """Register an external table, leaving its data in place, and return its qualified name.

    An existing external table of the same name is replaced to pick up new files, partitions and
    columns. Any other table type raises ``ValueError``, because dropping it would lose data.
    """
    name = f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")

    def format_partition(folder: str) -> str:
        values = _partition_values(folder)
        spec = (
            f"{_quote_identifier(key)} = {_quote_literal(values[key])}"
            for key in table.partition_columns
        )
        return f"PARTITION ({', '.join(spec)}) LOCATION {_quote_literal(folder)}"

    keys = ", ".join(map(_quote_identifier, table.partition_columns))
    spark.sql(
        f"CREATE TABLE {name} ({table.columns}) USING parquet {keys and f'PARTITIONED BY ({keys})'}"
        f" LOCATION {_quote_literal(table.location)} COMMENT {_quote_literal(comment)}"
    )
    if table.partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(format_partition, table.partitions))}"
        )
    return name


def crawl(
    spark: SparkSession, root: str, database: str, save_path: str | None = None
) -> list[str]:
    """Register each Parquet subfolder of ``root`` as a table and return the table names.

    Schemas are inferred from the files. Characters that are invalid in table names, such as dots
    and dashes in topic names, become underscores. Previously crawled tables in the database are
    dropped if no longer found. If set, ``save_path`` stores the definitions for ``load``.
    """
    root = Location(spark, root).uri
    folders = Location(spark, root).folders()
    names = [re.sub(r"[^a-z0-9_]", "_", folder.lower()) for folder in folders]
    if len(set(names)) < len(names):
        raise ValueError(
            f"several subfolders of {root} would get the same table name: {folders}"
        )

    paths = {name: f"{root}/{folder}" for name, folder in zip(names, folders)}
    definitions = run_concurrently(
        spark, lambda name: _infer_table_definition(spark, name, paths[name]), names
    )
    tables = [table for table in definitions if table]
    if save_path:
        definitions_df = create_literal_df(
            spark, _DEFINITION_SCHEMA, *map(astuple, tables)
        )
        VersionedTable(spark, save_path, _DEFINITION_SCHEMA).replace(definitions_df)
    return _register_all(spark, database, tables)


def load(spark: SparkSession, catalog_path: str, database: str) -> list[str]:
    """Register the tables from the latest saved crawl without rescanning their folders."""
    definitions = VersionedTable(spark, catalog_path, _DEFINITION_SCHEMA)
    if not definitions.folders():
        raise FileNotFoundError(f"no catalog was saved at {catalog_path}")
    tables = [TableDefinition(*row) for row in definitions.read().collect()]
    return _register_all(spark, database, tables)


def _register_all(
    spark: SparkSession, database: str, tables: list[TableDefinition]
) -> list[str]:
    create_database(spark, database)
    names = sorted(table.name for table in tables)
    for existing in spark.catalog.listTables(database):
        if existing.description == _CRAWLER_COMMENT and existing.name not in names:
            spark.sql(
                f"DROP TABLE {_quote_identifier(database)}.{_quote_identifier(existing.name)}"
            )
    for table in tables:
        register_table(spark, database, table, _CRAWLER_COMMENT)
    return names


def _infer_table_definition(
    spark: SparkSession, name: str, path: str
) -> TableDefinition | None:
    """Infer a table definition. For versioned tables, use only committed, current folders."""
    current_folders = (
        list_current_folders(spark, path) if is_versioned(spark, path) else [path]
    )
    if not (schema := _infer_schema(spark, path, current_folders)):
        log.warning("skipping %s: it holds no finished Parquet files", path)
        return None

    partitions = [
        leaf for folder in current_folders for leaf in _list_leaf_folders(spark, folder)
    ]
    specs = [_partition_values(leaf.removeprefix(path)) for leaf in partitions]
    keys = [key for key in specs[0] if current_folders == [path] or key != "version"]
    # The catalog allows one location per partition, so add ``version`` if a partition spans several.
    if keys and len({tuple(map(spec.get, keys)) for spec in specs}) < len(specs):
        keys.append("version")
    if current_folders != [path] and "version" not in keys:
        schema = StructType([field for field in schema if field.name != "version"])

    if keys:
        return TableDefinition(name, path, schema.toDDL(), keys, partitions)
    versions = ",".join(folder.removeprefix(f"{path}/") for folder in current_folders)
    location = (
        current_folders[0] if len(current_folders) == 1 else f"{path}/{{{versions}}}"
    )
    return TableDefinition(name, location, schema.toDDL(), [], [])


def _list_leaf_folders(spark: SparkSession, folder: str) -> list[str]:
    names = [name for name in Location(spark, folder).folders() if "=" in name]
    leaves = [
        leaf for name in names for leaf in _list_leaf_folders(spark, f"{folder}/{name}")
    ]
    return leaves or [folder]


def _partition_values(path: str) -> dict[str, str | None]:
    pairs = (
        map(unquote, name.split("=", 1)) for name in path.split("/") if "=" in name
    )
    return {key: None if value == _NULL_PARTITION else value for key, value in pairs}


def _infer_schema(
    spark: SparkSession, base_path: str, folders: list[str]
) -> StructType | None:
    """Merge all file schemas, or use the latest file's if Spark cannot (e.g. a widened type)."""
    try:
        return spark.read.load(
            folders, "parquet", basePath=base_path, mergeSchema=True
        ).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    files = spark.read.load(folders, "binaryFile", basePath=base_path)
    latest_file = files.agg(max_by("path", "modificationTime")).first()[0]
    return spark.read.load(latest_file, "parquet", basePath=base_path).schema


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def describe_tables(
    spark: SparkSession, database: str, names: Iterable[str]
) -> DataFrame:
    """Return one row per table column with its ordinal, data type, row count and null count."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(f"{database}.`{name}`")
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(index + 1).alias("ordinal"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(f"`{column}`")).alias("null_count"),
            )
            for index, (column, data_type) in enumerate(df.dtypes)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_by_name(
        [create_literal_df(spark, _DESCRIPTION_SCHEMA), *map(profile_table, names)]
    )
