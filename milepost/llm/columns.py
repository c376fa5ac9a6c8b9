"""Helpers for adding expensive computed columns to DataFrames with arbitrary column names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, inline, lit


def quoted_columns(names: Iterable[str]) -> list[Column]:
    """Return quoted column references, so dots and backticks in names are treated literally."""
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def with_temp_column(
    df: DataFrame, prefix: str, value: Column
) -> tuple[DataFrame, Column]:
    """Add ``value`` as a temporary column and return the DataFrame and the new column.

    Wrapping the expression in a generator stops Catalyst from inlining it into downstream filters
    or lambdas, while still allowing predicate pushdown on the other columns.
    """
    name = temp_column_name(prefix)
    return df.select("*", explode(array(value)).alias(name)), col(name)


def expand_struct(
    df: DataFrame, struct_col: Column, keep_cols: Iterable[str] | None = None
) -> DataFrame:
    """Select ``keep_cols`` (all by default) and the fields of a struct, evaluating it only once.

    A struct field replaces any existing column with the same name.
    """
    expanded = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    passthrough_cols = (
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name.lower() not in field_names
    )
    return df.select(*quoted_columns(passthrough_cols), expanded)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))
