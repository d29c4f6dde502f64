"""Split ordered series into runs (sessions, bouts, uptime periods) without a window over an entire series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import bucket_start
from pulseloom.operators.frames import AggregateSpec
from pulseloom.operators.series import (
    DEFAULT_SLICE_WIDTH,
    SLICE,
    slice_window,
    cumulative_frame,
)

Values = Mapping[str, Column]


@dataclass(frozen=True)
class RunRule:
    """Configuration for grouping consecutive rows into runs and aggregating them.

    keys: the columns that identify a series.
    order: sort columns that define a total order within a series, consistent with ``ts``.
    columns: the columns passed to ``continues``; returned as ``first_<name>`` and ``last_<name>``.
    continues: a predicate on the previous and current rows, true if they belong to the same run.
    totals: output name -> (``F.sum``, ``F.min`` or ``F.max``, input column).
    min_rows: the minimum number of rows in a returned run.
    """

    keys: Sequence[str]
    order: Sequence[str]
    columns: Sequence[str]
    continues: Callable[[Values, Values], Column]
    totals: Mapping[str, AggregateSpec] = field(default_factory=dict)
    min_rows: int = 1
    slice_width: timedelta = DEFAULT_SLICE_WIDTH


def find_runs(df: DataFrame, rule: RunRule) -> DataFrame:
    """Return one row per run with its keys, first and last values, totals and ``n_rows``.

    Unless ``min_rows`` exceeds 1, ``run_no`` numbers each series' runs from 1. Partial runs are first
    computed within time slices. Only a slice's first and last partial runs can cross a slice boundary,
    so the task that merges a series receives at most two rows per slice.
    """
    partial_runs = _pieces(
        df.withColumn(SLICE, bucket_start("ts", rule.slice_width)), rule
    )
    has_min_rows = F.col("n_rows") >= rule.min_rows
    runs = _merge_partial_runs(
        partial_runs.filter(F.col("_at_cut") | has_min_rows), rule
    )
    if rule.min_rows > 1:
        runs = runs.filter(has_min_rows)
    else:
        slice_offset = F.max(F.col("_stitched_no") - F.col("_piece")).over(
            Window.partitionBy(SLICE, *rule.keys)
        )
        runs = runs.withColumn("run_no", slice_offset + F.col("_piece"))
    return runs.drop(SLICE, "_piece", "_stitched_no")


def _pieces(sliced: DataFrame, rule: RunRule) -> DataFrame:
    """Compute the partial runs within each slice, numbered from 1 in ``_piece``."""
    window = slice_window(rule.keys, *rule.order)
    previous = {name: F.lag(name).over(window) for name in rule.columns}
    current = {name: F.col(name) for name in rule.columns}
    flagged = sliced.withColumns(
        {
            "_row": F.row_number().over(window),
            "_starts": ~F.coalesce(rule.continues(previous, current), F.lit(False)),
        }
    ).withColumns(
        {
            "_piece": F.count_if("_starts").over(cumulative_frame(window)),
            "_next_starts": F.lead("_starts").over(window),
        }
    )
    at_boundary = (F.col("_row") == 1) | F.col("_next_starts").isNull()
    if rule.min_rows > 1:
        flagged = flagged.filter(
            at_boundary | ~F.col("_starts") | ~F.col("_next_starts")
        )
    return flagged.groupBy(SLICE, *rule.keys, "_piece").agg(
        F.bool_or(at_boundary).alias("_at_cut"),
        F.count("*").alias("n_rows"),
        *(F.min_by(name, "_row").alias(f"first_{name}") for name in rule.columns),
        *(F.max_by(name, "_row").alias(f"last_{name}") for name in rule.columns),
        *(
            agg_func(source).alias(name)
            for name, (agg_func, source) in rule.totals.items()
        ),
    )


def _merge_partial_runs(partial_runs: DataFrame, rule: RunRule) -> DataFrame:
    """Merge partial runs across slice boundaries. Each run keeps the slice and number of its first partial run.

    A series' boundary runs share one window partition (null ``_lane``), which also yields their final
    ``_stitched_no``. Interior runs are partitioned by slice and pass through unchanged.
    """
    window = Window.partitionBy(*rule.keys, "_lane").orderBy(SLICE, "_piece")
    previous = {name: F.lag(f"last_{name}").over(window) for name in rule.columns}
    current = {name: F.col(f"first_{name}") for name in rule.columns}
    run_increment = (
        F.when(
            F.lag(SLICE).over(window) == F.col(SLICE),
            F.col("_piece") - F.lag("_piece").over(window),
        )
        .when(rule.continues(previous, current), 0)
        .otherwise(1)
    )
    return (
        partial_runs.withColumn("_lane", F.when(~F.col("_at_cut"), F.col(SLICE)))
        .withColumn("_step", run_increment)
        .withColumn("_run", F.sum("_step").over(cumulative_frame(window)))
        .groupBy(*rule.keys, "_lane", "_run")
        .agg(
            F.min(SLICE).alias(SLICE),
            F.min_by("_piece", SLICE).alias("_piece"),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.min_by(f"first_{name}", SLICE).alias(f"first_{name}")
                for name in rule.columns
            ),
            *(
                F.max_by(f"last_{name}", SLICE).alias(f"last_{name}")
                for name in rule.columns
            ),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in rule.totals.items()
            ),
        )
        .withColumn("_stitched_no", F.when(F.col("_lane").isNull(), F.col("_run")))
        .drop("_lane", "_run")
    )
