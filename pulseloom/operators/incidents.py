"""Detect container health check incidents and correlate them with error logs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE, floor_div, micros, shift_timestamp
from pulseloom.operators.container_metrics import metric_readings
from pulseloom.operators.runs import RunRule, find_runs
from pulseloom.operators.series import DEFAULT_SLICE_WIDTH, SLICE

ERROR_LOOKBACK = MINUTE

_INCIDENT_COLUMNS = ("container_id", "start_ts", "end_ts", "recovered_ts", "n_checks")
_SLICES_PER_CHUNK = 1024


def find_incidents(events: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed checks per container, with its recovery time, if any."""
    is_valid = (
        (F.col("metric") == "failing_streak")
        & F.col("container_id").isNotNull()
        & F.col("reading").isNotNull()
    )
    readings = metric_readings(events, ["healthcheck"]).filter(is_valid)
    checks = readings.groupBy("container_id", "ts").agg(
        (F.max("reading") > 0).alias("failing")
    )
    is_failing = F.col("failing")
    # A run continues after every failed check, so it includes the recovery check as its last row.
    rule = RunRule(
        keys=["container_id"],
        order=["ts"],
        columns=["ts", "failing"],
        continues=lambda previous, _: previous["failing"],
        totals={
            "end_ts": (F.max, F.when(is_failing, F.col("ts"))),
            "recovered_ts": (F.max, F.when(~is_failing, F.col("ts"))),
            "n_checks": (F.sum, is_failing.cast("long")),
        },
    )
    return (
        find_runs(checks, rule)
        .filter("first_failing")
        .withColumnRenamed("first_ts", "start_ts")
        .select(*_INCIDENT_COLUMNS)
    )


def add_errors(
    incidents: DataFrame, log_events: DataFrame, lookback: timedelta = ERROR_LOOKBACK
) -> DataFrame:
    """Add ``n_errors`` and ``first_error`` for stderr lines from ``lookback`` before each incident to its end.

    Incidents are exploded into the time slices they span, so the range join only compares a line with nearby incidents.
    """

    def slice_index(ts_col: str) -> Column:
        return floor_div(F.unix_micros(ts_col), micros(DEFAULT_SLICE_WIDTH))

    last_slice = slice_index("end_ts")
    incident_slices = (
        incidents.withColumn("since", shift_timestamp("start_ts", -lookback))
        .withColumn(
            SLICE,
            F.explode(
                F.sequence(slice_index("since"), last_slice, F.lit(_SLICES_PER_CHUNK))
            ),
        )
        .withColumn(
            SLICE,
            F.explode(
                F.sequence(
                    SLICE, F.least(F.col(SLICE) + _SLICES_PER_CHUNK - 1, last_slice)
                )
            ),
        )
    )
    errors = log_events.filter(F.col("stream_name") == "stderr").select(
        F.col("container_id").alias("logged_by"),
        slice_index("ts").alias("logged_in"),
        "ts",
        "message",
    )
    join_condition = F.expr(
        f"logged_by = container_id AND logged_in = {SLICE} AND ts BETWEEN since AND end_ts"
    )
    first_error = F.min(F.when(F.col("message").isNotNull(), F.struct("ts", "message")))
    return (
        incident_slices.join(errors, join_condition, "left")
        .groupBy(*_INCIDENT_COLUMNS)
        .agg(
            F.count("ts").alias("n_errors"), first_error["message"].alias("first_error")
        )
    )
