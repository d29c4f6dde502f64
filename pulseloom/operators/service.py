"""Database service metrics: counter rates, memory usage, errors and restarts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import SECOND, micros, micros_between
from pulseloom.operators.runs import RunRule, find_runs
from pulseloom.operators.series import with_previous


def counter_rate(
    readings: DataFrame,
    keys: Sequence[str],
    counter_col: str,
    output_col: str,
    unit: timedelta = SECOND,
) -> DataFrame:
    """Compute a cumulative counter's change per ``unit`` of time since its previous non-null reading.

    The first reading of each series produces no row, and a counter reset produces a negative rate.
    """
    non_null_readings = readings.filter(F.col(counter_col).isNotNull()).select(
        *keys, "ts", counter_col
    )
    delta = F.col(counter_col) - F.col("previous")[counter_col]
    elapsed = micros_between("previous.ts", "ts") / micros(unit)
    return (
        with_previous(non_null_readings, keys, ["ts"], [counter_col])
        .filter(F.col("previous").isNotNull())
        .select(*keys, "ts", F.try_divide(delta, elapsed).alias(output_col))
    )


def points_per_second(write_stats: DataFrame) -> DataFrame:
    """Compute the number of points each host receives per second."""
    return counter_rate(write_stats, ["host"], "point_req", "points_per_second")


def pause_per_second(runtime_stats: DataFrame) -> DataFrame:
    """Compute each host's garbage-collection pause time in nanoseconds per second."""
    return counter_rate(
        runtime_stats, ["host"], "pause_total_ns", "pause_ns_per_second"
    )


def memory_series(runtime_stats: DataFrame) -> DataFrame:
    """Return heap and system memory metrics, including fragmentation (heap in use minus heap allocated)."""
    fragmentation = (F.col("heap_in_use") - F.col("heap_alloc")).alias("fragmentation")
    return runtime_stats.dropna(
        how="all", subset=["heap_alloc", "heap_sys", "frees", "sys"]
    ).select("host", "ts", "heap_alloc", "heap_sys", fragmentation, "frees", "sys")


def error_total(write_stats: DataFrame) -> DataFrame:
    """Return the sum of all ``write_error`` readings and its dashboard display text.

    ``write_error`` is a cumulative counter, so the sum only indicates whether any errors occurred.
    Use ``find_lives`` for error counts.
    """
    total = F.sum("write_error")
    return write_stats.agg(
        total.alias("error_sum"),
        F.coalesce(total.cast("string"), F.lit("N/A")).alias("shown"),
    )


def find_lives(write_stats: DataFrame) -> DataFrame:
    """Split each host's history into uptime periods, treating a decrease in its point counter as a restart."""
    rule = RunRule(
        keys=["host"],
        order=["ts"],
        columns=["ts", "point_req"],
        continues=lambda previous, current: current["point_req"]
        >= previous["point_req"],
        totals={
            "least_errors": (F.min, "write_error"),
            "most_errors": (F.max, "write_error"),
        },
    )
    return find_runs(write_stats.filter(F.col("point_req").isNotNull()), rule).select(
        "host",
        F.col("run_no").alias("life_no"),
        "first_ts",
        "last_ts",
        F.col("n_rows").alias("n_readings"),
        (F.col("last_point_req") - F.col("first_point_req")).alias("n_points"),
        (F.col("most_errors") - F.col("least_errors")).alias("n_errors"),
    )
