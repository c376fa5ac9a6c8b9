"""Skew-tolerant joins for a left side that may have hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, struct

from milepost.frames import union_by_name, is_broadcastable
from milepost.functions.values import present
from milepost.operators import ordered
from milepost.operators.skew import (
    find_hot_keys,
    is_small_table,
    num_parts_for_key,
    random_salt,
)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: Mapping[int, int] | None = None,
    condition: Column | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``condition``, salting the hot keys of ``facts``.

    Only the lookup rows of hot keys are replicated, once per salt value. A fact's salt is a hash
    of the whole row, or a ``random_salt`` if ``has_copies`` marks the facts as stored rows that
    may contain exact duplicates. Null keys are salted like any others. Join key types must
    match on both sides.

    ``facts`` is scanned once to detect hot keys, unless ``hot_keys`` is provided, its files are
    tiny, or the lookup can be broadcast so that the facts are not shuffled at all.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied lookup rows")
    if hot_keys is None:
        skip_salting = is_broadcastable(lookup) or is_small_table(facts)
        hot_keys = {} if skip_salting else find_hot_keys(facts, keys)
    suffix = uuid.uuid4().hex[:8]
    salt_col = f"salt_{suffix}"
    if hot_keys:
        num_salts = num_parts_for_key(keys, hot_keys)
        salt = (
            random_salt(num_salts)
            if has_copies
            else pmod(F.hash(*facts.columns), num_salts)
        )
        facts = facts.withColumn(salt_col, salt)
        lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
        keys = [*keys, salt_col]

    key_aliases = {key: f"{key}_{suffix}" for key in keys}
    keys_equal = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    join_condition = keys_equal if condition is None else keys_equal & condition
    return facts.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        salt_col, *key_aliases.values()
    )


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each stored fact to the latest ``history`` row for its key at or before its ``ts``.

    The matched row's ``ts`` and ``columns`` are added as the struct ``name``; timestamp ties
    resolve to the greatest struct. Null keys and timestamps never match. To avoid a range join,
    both sides are reduced to one timeline of distinct timestamps and the match is forward-filled.
    """
    join_keys = ["ts", *keys]
    history_records = history.select(*join_keys, struct("ts", *columns).alias("_known"))
    timeline = (
        union_by_name([facts.select(*join_keys), history_records])
        .filter(present(*join_keys))
        .groupBy(*join_keys)
        .agg(F.max("_known").alias("_known"))
    )
    matches = ordered.with_running_aggregate(
        timeline, ordered.order_by_time(*keys), ordered.LAST, {name: col("_known")}
    )
    return salted_join(
        facts, matches.drop("_known"), join_keys, "left", has_copies=True
    )
