"""Skew-tolerant window operations that never process a whole key in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, which fails when one device id
accounts for a large share of a feed. These operators split each key's rows into *slices*,
contiguous ranges of the sort order, and process them in parallel. State carried over from
earlier slices is computed from one summary row per slice. Results match the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    flatten,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    log1p,
    pmod,
    reverse,
    row_number,
    signum,
    struct,
    unix_micros,
    when,
)

from milepost.functions import clock
from milepost.functions.values import present
from milepost.operators.skew import find_hot_keys, is_small_table, num_parts_for_key

SLICE_SECONDS_KEY = "spark.milepost.sliceSeconds"

_DEFAULT_SLICE_SECONDS = 10 * clock.MINUTE
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A sort order by the ``position`` column within each key.

    Positions must be unique per key. Rows with a null key or position are dropped. ``slice_of``
    gives the slice index and must be non-decreasing in the position. If it is omitted, the
    position is a timestamp, bucketed by the session's ``SLICE_SECONDS_KEY`` setting; keys found
    to have too many rows in a bucket get shorter buckets.
    """

    keys: tuple[str, ...]
    position: str
    slice_of: Column | None = None
    descending: bool = False

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(
            self.sort_key(self.position)
        )

    def across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.sort_key(_SLICE_COLUMN))

    def sort_key(self, column: str) -> Column:
        return desc(column) if self.descending else asc(column)


def order_by_time(*keys: str, descending: bool = False) -> Ordering:
    """Order each key's rows by ``ts``, sliced into equal time buckets."""
    return Ordering(keys, "ts", descending=descending)


def order_by_value(*keys: str, value: str, descending: bool = False) -> Ordering:
    """Order each key's rows by the finite numeric column ``value``."""
    return Ordering(keys, value, value_slice(value), descending)


def value_slice(value: str) -> Column:
    """Return a log-scale slice index; a slice spans 1/4096 of its values' magnitude in any unit."""
    return floor(signum(value) * log1p(F.abs(value)) * 4096)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate and a function that merges its partial results for earlier and later rows."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)
)
MAX = MergeableAggregate(F.max, greatest)
LAST = MergeableAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda earlier, later: coalesce(later, earlier),
)


def with_running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    agg: MergeableAggregate,
    values: Mapping[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add a per-key running aggregate for each of ``values``, ignoring nulls."""
    slice_window = ordering.within_slice()
    key_window = ordering.across_slices()
    sliced = _with_time_slice(df, ordering)

    def aggregate_over(frame: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.aggregate(value).over(frame) for name, value in values.items()
        }

    summaries = _slice_summaries(
        sliced, ordering, aggregate_over(_cumulative_window(slice_window))
    )
    carry = {
        name: agg.aggregate(col(name)).over(_before(key_window)) for name in values
    }
    partials = sliced.withColumns(
        aggregate_over(
            _cumulative_window(slice_window)
            if include_current
            else _before(slice_window)
        )
    )
    return _with_carry(partials, summaries, ordering, carry).select(
        *df.columns,
        *[agg.combine(col(f"_carry.{name}"), col(name)).alias(name) for name in values],
    )


def with_previous_row(
    df: DataFrame, ordering: Ordering, columns: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct with ``columns`` from the key's previous row, or null for its first row."""
    return with_running_aggregate(
        df, ordering, LAST, {name: struct(*columns)}, include_current=False
    )


def with_recent_values(
    df: DataFrame, ordering: Ordering, value: str, count: int, name: str
) -> DataFrame:
    """Add an array of the non-null column ``value`` over the last ``count`` rows, newest first."""
    slice_window = ordering.within_slice()
    key_window = ordering.across_slices()
    sliced = _with_time_slice(df, ordering)
    lags = array(
        value, *[lag(value, offset).over(slice_window) for offset in range(1, count)]
    )
    recent_values = {name: F.slice(lags, 1, row_number().over(slice_window))}

    preceding_values = collect_list(name).over(key_window.rowsBetween(-count, -1))
    summaries = _slice_summaries(sliced, ordering, recent_values)
    carry = {name: F.slice(flatten(reverse(preceding_values)), 1, count)}
    return _with_carry(
        sliced.withColumns(recent_values), summaries, ordering, carry
    ).select(*df.columns, F.slice(concat(name, f"_carry.{name}"), 1, count).alias(name))


def with_running_total(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the key's ``previous`` row, the ``step`` from it and the running ``total`` of steps.

    ``step(prev, curr)`` takes two structs of the position and ``columns``, and must return null
    when ``prev`` is null. The total is 0 at a key's first row.
    """
    slice_window = ordering.within_slice()
    key_window = ordering.across_slices()
    row = struct(ordering.position, *columns)

    def zero_if_null(distance: Column) -> Column:
        return coalesce(distance, lit(0.0))

    partials = (
        _with_time_slice(df, ordering)
        .withColumn("previous", lag(row).over(slice_window))
        .withColumn("step", step(col("previous"), row))
        .withColumn(
            "total", zero_if_null(F.sum("step").over(_cumulative_window(slice_window)))
        )
    )
    summaries = _slice_summaries(
        partials,
        ordering,
        {"_first": first(row).over(_cumulative_window(slice_window))},
    )
    summaries = summaries.withColumns(
        {"previous": lag(row).over(key_window), "total": lag("total").over(key_window)}
    )
    boundary_step = step(col("previous"), col("_first"))
    carry = {
        "previous": col("previous"),
        "step": boundary_step,
        "total": zero_if_null(
            F.sum(col("total") + boundary_step).over(_cumulative_window(key_window))
        ),
    }
    return _with_carry(partials, summaries, ordering, carry).select(
        *df.columns,
        coalesce("previous", "_carry.previous").alias("previous"),
        coalesce("step", "_carry.step").alias("step"),
        (col("_carry.total") + col("total")).alias("total"),
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_time_slice(df: DataFrame, ordering: Ordering) -> DataFrame:
    # Unless it can infer that the keys and the slice are non-null, Catalyst adds a filter to
    # the summary side of the join, and the two sides no longer reuse the same shuffle.
    non_null = df.filter(present(*ordering.keys, ordering.position))
    slice_index = (
        time_slice(non_null, ordering)
        if ordering.slice_of is None
        else ordering.slice_of
    )
    return non_null.withColumn(_SLICE_COLUMN, coalesce(slice_index, lit(0)))


def time_slice(df: DataFrame, ordering: Ordering) -> Column:
    """Return a time slice index, sized per key so that even its largest slice fits in a task."""
    seconds = int(
        df.sparkSession.conf.get(SLICE_SECONDS_KEY, str(_DEFAULT_SLICE_SECONDS))
    )
    bucket = clock.time_bucket(ordering.position, seconds)
    if is_small_table(df) or not (
        hot_keys := find_hot_keys(df, ordering.keys, per=bucket)
    ):
        return bucket
    fractional_bucket = unix_micros(ordering.position) / (
        seconds * clock.MICROS_PER_SECOND
    )
    return floor(fractional_bucket * num_parts_for_key(ordering.keys, hot_keys))


def _slice_summaries(
    sliced: DataFrame, ordering: Ordering, window_exprs: dict[str, Column]
) -> DataFrame:
    """Return the last row of each slice, with ``window_exprs`` evaluated at that row."""
    is_last_in_slice = lead(ordering.position).over(ordering.within_slice()).isNull()
    return sliced.withColumns({**window_exprs, "_ends_slice": is_last_in_slice}).filter(
        "_ends_slice"
    )


def _with_carry(
    partials: DataFrame,
    summaries: DataFrame,
    ordering: Ordering,
    carry: dict[str, Column],
) -> DataFrame:
    """Add the struct ``_carry`` to each row, computed over its key's slice summaries.

    The join is on the columns that the rows are already partitioned and sorted by, so only
    the summaries are shuffled again.
    """
    slice_key = [_SLICE_COLUMN, *ordering.keys]
    carry_struct = struct(*[value.alias(name) for name, value in carry.items()])
    return partials.join(
        summaries.select(*slice_key, carry_struct.alias("_carry")), slice_key, "left"
    )


def get_changed_rows(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Return each key's first row and the rows whose ``columns`` differ from the previous row.

    Most rows are resolved within their slice. Only the first and last row of each slice go to a
    shared per-key partition, where a first row is compared with the previous slice's last row.
    """
    slice_window = ordering.within_slice()
    state = struct(*columns)
    prev_state = col("_before")
    is_interior = prev_state.isNotNull() & isnotnull("_after")
    boundary_window = Window.partitionBy("_lane", *ordering.keys).orderBy(
        ordering.sort_key(ordering.position)
    )
    return (
        _with_time_slice(df, ordering)
        .withColumns(
            {
                "_before": lag(state).over(slice_window),
                "_after": lead(_SLICE_COLUMN).over(slice_window),
            }
        )
        .filter(~is_interior | (prev_state != state))
        .withColumn("_lane", when(is_interior, col(_SLICE_COLUMN)))
        .withColumn("_before", coalesce(prev_state, lag(state).over(boundary_window)))
        .filter(~prev_state.eqNullSafe(state))
        .select(df.columns)
    )


def collapse_runs(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    step: Callable[[Column, Column], Column] = lambda prev, curr: lit(0.0),
    mark: Column | None = None,
) -> DataFrame:
    """Collapse each maximal run of a key's consecutive rows into one row (gaps and islands).

    ``is_same_run(prev, curr)`` tests whether two adjacent rows, as structs of their position and
    ``columns``, belong to the same run. Each output row has the keys, the run's ``first`` and
    ``last`` struct, its ``size``, its ``length`` (the sum of ``step`` over adjacent rows) and
    ``first_mark``, the smallest position among its rows that satisfy ``mark``.

    Runs are detected within each slice first. Only a slice's first and last partial run can
    cross a slice boundary, so only those two go to a shared per-key partition to be merged.
    """
    position = col(ordering.position)
    row = struct(position, *columns)
    sliced = _with_time_slice(df, ordering).select(
        *ordering.keys,
        _SLICE_COLUMN,
        row.alias("row"),
        when(lit(False) if mark is None else mark, position).alias("first_mark"),
    )

    def assign_run_ids(
        segments: DataFrame,
        partition_col: str,
        first_col: str,
        last_col: str,
        can_continue: Column,
    ):
        """Number each partition's runs; ``link`` is the step from the run's previous segment."""
        window = Window.partitionBy(partition_col, *ordering.keys).orderBy(
            ordering.sort_key(f"{first_col}.{ordering.position}")
        )
        prev, curr = col("before"), col(first_col)
        continues_run = can_continue & prev.isNotNull() & is_same_run(prev, curr)
        new_run_flag = when(continues_run, 0).otherwise(1)
        return segments.withColumn("before", lag(last_col).over(window)).withColumns(
            {
                "run": F.sum(new_run_flag).over(_cumulative_window(window)),
                "link": when(continues_run, step(prev, curr)).otherwise(0.0),
                "ends_lane": lead(lit(True)).over(window).isNull(),
            }
        )

    first_agg, last_agg = (F.max, F.min) if ordering.descending else (F.min, F.max)
    partial_runs = (
        assign_run_ids(sliced, _SLICE_COLUMN, "row", "row", lit(True))
        .groupBy(_SLICE_COLUMN, *ordering.keys, "run")
        .agg(
            first_agg("row").alias("first"),
            last_agg("row").alias("last"),
            F.count("*").alias("size"),
            F.sum("link").alias("length"),
            F.min("first_mark").alias("first_mark"),
            (col("run") == 1).alias("starts_slice"),
            F.max("ends_lane").alias("ends_slice"),
        )
        .withColumn(
            "lane", when(~col("starts_slice") & ~col("ends_slice"), col(_SLICE_COLUMN))
        )
    )
    return (
        assign_run_ids(partial_runs, "lane", "first", "last", col("starts_slice"))
        .groupBy(*ordering.keys, "lane", "run")
        .agg(
            first_agg("first").alias("first"),
            last_agg("last").alias("last"),
            F.sum("size").alias("size"),
            F.sum(col("length") + col("link")).alias("length"),
            F.min("first_mark").alias("first_mark"),
        )
        .drop("lane", "run")
    )


def with_trailing_totals(
    df: DataFrame, keys: Sequence[str], value: str, seconds: int
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_sum`` of ``value`` over ``[ts - seconds, ts)``.

    ``ts`` must be unique per key. Spark recomputes a sliding window frame for every row, which
    is quadratic for a dense key. With slices as long as the frame, every frame is a suffix of
    one slice plus a prefix of the next. This takes two running sums and avoids subtraction,
    where one very large value would cause precision loss in later frames.
    """
    is_current_slice = col("_slices_ahead") == 0
    offset_micros = pmod(unix_micros("ts"), lit(seconds * clock.MICROS_PER_SECOND))
    replicated = df.withColumn("_slices_ahead", explode(lit([0, 1]))).withColumns(
        {
            _SLICE_COLUMN: clock.time_bucket("ts", seconds) + col("_slices_ahead"),
            "_place": 2 * offset_micros + col("_slices_ahead"),
        }
    )
    slice_window = _before(Window.partitionBy(_SLICE_COLUMN, *keys))
    prefix_window = slice_window.orderBy("_place")
    suffix_window = slice_window.orderBy(desc("_place"))

    def aggregate_trailing(agg_func: Callable[[Column], Column]) -> Column:
        current = agg_func(when(is_current_slice, col(value))).over(prefix_window)
        previous = agg_func(when(~is_current_slice, col(value))).over(suffix_window)
        return coalesce(previous, lit(0)) + coalesce(current, lit(0))

    totals = {
        "trailing_count": aggregate_trailing(F.count),
        "trailing_sum": aggregate_trailing(F.sum),
    }
    return (
        replicated.withColumns(totals)
        .filter(is_current_slice)
        .select(*df.columns, *totals)
    )
