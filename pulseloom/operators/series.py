"""Window operations on series that are too large for a single task.

Partitioning a window by user or host alone would put that key's entire history into one task.
These helpers split each series into slices, evaluate windows within each slice, and exchange
only the required boundary data between slices.
"""

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseloom.functions.times import bucket_start, floor_div, micros
from pulseloom.operators.frames import with_column_evaluated_once
from pulseloom.runtime import get_parallelism

SLICE = "_slice"
IS_OWN_ROW = "_own"
DEFAULT_SLICE_WIDTH = timedelta(minutes=10)
RANGES_PER_TASK = 4


def slice_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window partitioned by slice and series keys."""
    return Window.partitionBy(SLICE, *keys).orderBy(*order)


def slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a series' slice summaries (one row per slice)."""
    return Window.partitionBy(*keys).orderBy(SLICE)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the running sum of the preceding rows, or 0 for the first row."""
    return F.coalesce(F.sum(value).over(preceding_frame(window)), F.lit(0))


def overlapping_slices(
    df: DataFrame,
    look_back: timedelta = timedelta(0),
    look_ahead: timedelta = timedelta(0),
    width: timedelta = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Slice rows by ``ts``, replicating into each slice the rows within ``look_back`` and ``look_ahead`` of it.

    ``SLICE`` is the slice's start time. ``IS_OWN_ROW`` is false for replicated rows, which the caller
    drops after evaluating its window functions.
    """
    ts_micros = F.unix_micros("ts")
    slice_indices = F.sequence(
        floor_div(ts_micros - micros(look_ahead), micros(width)),
        floor_div(ts_micros + micros(look_back), micros(width)),
    )
    return (
        df.withColumn(SLICE, F.explode(slice_indices))
        .withColumn(SLICE, F.timestamp_micros(F.col(SLICE) * micros(width)))
        .withColumn(IS_OWN_ROW, F.col(SLICE) == bucket_start("ts", width))
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    width: timedelta = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add a ``previous`` struct with the order and value columns of the series' preceding row, regardless of age.

    ``order`` is a time column followed by any tiebreakers. The last row of each slice is
    computed by aggregation and carried over to the next non-empty slice.
    """
    time_col, *tiebreakers = order
    sliced = df.withColumn(SLICE, bucket_start("ts", width))
    last_rows = sliced.groupBy(SLICE, *keys, *tiebreakers).agg(
        F.max(time_col).alias(time_col),
        *(F.max_by(name, time_col).alias(name) for name in value_cols),
    )
    if tiebreakers:
        last_row = F.max(F.struct(*order, *value_cols)).alias("last")
        last_rows = (
            last_rows.groupBy(SLICE, *keys).agg(last_row).select(SLICE, *keys, "last.*")
        )
    carryover = last_rows.withColumn(
        SLICE, F.lead(SLICE).over(slice_summary_window(keys))
    ).dropna(subset=SLICE)
    return (
        sliced.withColumn(IS_OWN_ROW, F.lit(True))
        .unionByName(carryover, allowMissingColumns=True)
        .withColumn(
            "previous",
            F.lag(F.struct(*order, *value_cols)).over(slice_window(keys, *order)),
        )
        .filter(IS_OWN_ROW)
        .drop(SLICE, IS_OWN_ROW)
    )


def with_position(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``n_before`` and ``n_total``: the preceding and total row counts within the series.

    ``sliced`` must have a ``SLICE`` column that is non-decreasing along ``order``. If ``weight``
    is given, each row contributes its weight instead of 1.
    """
    weight = F.lit(1) if weight is None else weight
    offsets = (
        sliced.groupBy(SLICE, *keys)
        .agg(F.sum(weight).alias("n"))
        .select(
            SLICE,
            *keys,
            sum_before("n", slice_summary_window(keys)).alias("n_before"),
            F.sum("n").over(Window.partitionBy(*keys)).alias("n_total"),
        )
    )
    offset_in_slice = sum_before(weight, slice_window(keys, *order))
    return sliced.join(offsets, [SLICE, *keys]).withColumn(
        "n_before", F.col("n_before") + offset_in_slice
    )


def slice_by_name(df: DataFrame, column: str) -> DataFrame:
    """Add a ``SLICE`` column that splits the rows into similar-sized ranges of a unique string column.

    Range boundaries are sampled from the column, a few per task. They only affect load balancing:
    any choice of boundaries gives the same results.
    """
    n_bounds = RANGES_PER_TASK * get_parallelism(df.sparkSession)
    bounds = sorted(
        row[0] for row in df.select(column).orderBy(F.xxhash64(column)).take(n_bounds)
    )
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
    strides = F.lit([1 << bit for bit in reversed(range(n_bounds.bit_length()))])

    def bisect(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= F.col(column), index + stride
        ).otherwise(index)

    return with_column_evaluated_once(df, SLICE, F.aggregate(strides, F.lit(0), bisect))
