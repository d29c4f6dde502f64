"""Sessionize heartbeats into continuous periods that can be extended and merged incrementally."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY, bucket_start, shift_timestamp
from pulseloom.operators.beat_times import MAX_BEAT_GAP
from pulseloom.operators.runs import RunRule, find_runs
from pulseloom.operators.series import (
    SLICE,
    slice_summary_window,
    preceding_frame,
    slice_window,
    cumulative_frame,
)
from pulseloom.signals import SENSOR

_TOTALS = {"n_beats": (F.sum, "n_beats"), "total_rr_ms": (F.sum, "total_rr_ms")}


def find_beat_sessions(rri: DataFrame, gap: timedelta = MAX_BEAT_GAP) -> DataFrame:
    """Sessionize each sensor's beats, starting a new session after a pause of at least ``gap``."""
    beats = rri.filter(F.col("rr_ms").isNotNull()).select(
        *SENSOR,
        "ts",
        F.col("ts").alias("reach"),
        F.lit(1).alias("n_beats"),
        F.col("rr_ms").alias("total_rr_ms")
    )
    return _sessionize(beats, gap)


def merge_sessions(sessions: DataFrame, gap: timedelta = MAX_BEAT_GAP) -> DataFrame:
    """Merge sessions that overlap or are less than ``gap`` apart. Input sessions must not share beats.

    A long session may span several short ones, so gaps are measured from ``reach``: the running
    maximum of ``end_ts``, ordered by start time.
    """
    sliced_sessions = sessions.withColumn(SLICE, bucket_start("start_ts", DAY))
    prior_max_ends = (
        sliced_sessions.groupBy(SLICE, *SENSOR)
        .agg(F.max("end_ts").alias("reach"))
        .withColumn(
            "reach", F.max("reach").over(preceding_frame(slice_summary_window(SENSOR)))
        )
    )
    running_max_end = F.max("end_ts").over(
        cumulative_frame(slice_window(SENSOR, "start_ts", "end_ts"))
    )
    spans = sliced_sessions.join(prior_max_ends, [SLICE, *SENSOR]).withColumn(
        "reach", F.greatest("reach", running_max_end)
    )
    return _sessionize(
        spans.select(*SENSOR, F.col("start_ts").alias("ts"), "reach", *_TOTALS), gap
    )


def describe_sessions(sessions: DataFrame) -> DataFrame:
    """Replace each session's mergeable ``total_rr_ms`` with its mean RR interval."""
    return sessions.select(
        *SENSOR,
        "start_ts",
        "end_ts",
        "n_beats",
        (F.col("total_rr_ms") / F.col("n_beats")).alias("mean_rr_ms")
    )


def _sessionize(spans: DataFrame, gap: timedelta) -> DataFrame:
    rule = RunRule(
        keys=SENSOR,
        order=["ts", "reach"],
        columns=["ts", "reach"],
        continues=lambda previous, current: current["ts"]
        < shift_timestamp(previous["reach"], gap),
        totals=_TOTALS,
    )
    return find_runs(spans, rule).select(
        *SENSOR,
        F.col("first_ts").alias("start_ts"),
        F.col("last_reach").alias("end_ts"),
        *_TOTALS
    )
