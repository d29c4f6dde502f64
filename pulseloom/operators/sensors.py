"""Sensor analytics: wear sessions, stuck readings, motion alignment, user assignments and device sharing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY, bucket_start, nanos
from pulseloom.operators.components import link_to_least
from pulseloom.operators.energy import MAX_SAMPLE_GAP
from pulseloom.operators.frames import union_all
from pulseloom.operators.hot_keys import with_group_aggregates
from pulseloom.operators.rollups import union_signal_points
from pulseloom.operators.runs import RunRule, Values, find_runs
from pulseloom.operators.series import (
    DEFAULT_SLICE_WIDTH,
    SLICE,
    slice_window,
    overlapping_slices,
    cumulative_frame,
)
from pulseloom.runtime import broadcast_if_small, materialize
from pulseloom.signals import ACM, GYRO, POINT_KEY, SENSOR, Points

SESSION_GAP = timedelta(minutes=5)
MIN_STUCK_POINTS = 50


def find_wear_sessions(points: Points, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's points, starting a new session after inactivity of ``gap`` or longer.

    A time bucket of width ``gap`` cannot span two sessions, so only one row per bucket is shuffled.
    """
    counts = {
        f"n_{signal.name}": F.count_if(F.col("signal") == signal.name)
        for signal in points
    }
    buckets = (
        union_signal_points(points, ["user_id", "ts", "ts_ns"])
        .groupBy("user_id", bucket_start("ts", gap).alias("ts"))
        .agg(
            F.min("ts_ns").alias("start_ns"),
            F.max("ts_ns").alias("end_ns"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    rule = RunRule(
        keys=["user_id"],
        order=["ts"],
        columns=["start_ns", "end_ns"],
        continues=lambda previous, current: current["start_ns"]
        < previous["end_ns"] + nanos(gap),
        totals={name: (F.sum, name) for name in counts},
        slice_width=DAY,
    )
    return find_runs(buckets, rule).select(
        "user_id",
        F.col("run_no").alias("session_no"),
        F.col("first_start_ns").alias("start_ns"),
        F.col("last_end_ns").alias("end_ns"),
        *counts,
    )


def find_stuck_runs(
    acm: DataFrame,
    min_points: int = MIN_STUCK_POINTS,
    max_gap: timedelta = MAX_SAMPLE_GAP,
) -> DataFrame:
    """Find runs of identical accelerometer readings, which motion energy cannot distinguish from rest."""

    def is_repeated_reading(previous: Values, current: Values) -> Column:
        condition = current["ts_ns"] < previous["ts_ns"] + nanos(max_gap)
        for axis in ACM.fields:
            condition &= current[axis] == previous[axis]
        return condition

    rule = RunRule(
        SENSOR,
        ["ts_ns"],
        ["ts_ns", *ACM.fields],
        is_repeated_reading,
        min_rows=min_points,
    )
    return find_runs(acm.filter(ACM.is_complete()), rule).select(
        *SENSOR,
        F.col("first_ts_ns").alias("start_ns"),
        F.col("last_ts_ns").alias("end_ns"),
        F.col("n_rows").alias("n_points"),
        *(F.col(f"first_{axis}").alias(axis) for axis in ACM.fields),
    )


def align_motion(
    acm: DataFrame, gyro: DataFrame, max_age: timedelta = MAX_SAMPLE_GAP
) -> DataFrame:
    """Join each accelerometer point to its sensor's latest gyroscope point, if less than ``max_age`` old.

    This as-of join unions and sorts both signals, which avoids generating candidate pairs.
    """
    rotation = F.struct(F.col("ts_ns").alias("gyro_ts_ns"), *GYRO.fields).alias(
        "rotation"
    )
    combined = union_all(
        [
            overlapping_slices(acm).select(SLICE, *POINT_KEY, *ACM.fields),
            overlapping_slices(gyro, look_back=max_age).select(
                SLICE, *POINT_KEY, rotation
            ),
        ]
    )
    is_acm = F.col("rotation").isNull()
    latest_gyro = F.last("rotation", ignorenulls=True).over(
        cumulative_frame(slice_window(SENSOR, "ts_ns", is_acm))
    )
    is_recent = F.col("ts_ns") - F.col("latest.gyro_ts_ns") < nanos(max_age)
    return (
        combined.withColumn("latest", latest_gyro)
        .filter(is_acm)
        .withColumn("latest", F.when(is_recent, F.col("latest")))
        .select(*POINT_KEY, *ACM.fields, "latest.*")
    )


def find_assignments(points: Points) -> DataFrame:
    """Find the periods in which each sensor reported for a single user, numbered chronologically."""
    rule = RunRule(
        keys=["device_address"],
        order=["first_ns", "user_id"],
        columns=["user_id"],
        continues=lambda previous, current: previous["user_id"] == current["user_id"],
        totals={
            "first_ns": (F.min, "first_ns"),
            "last_ns": (F.max, "last_ns"),
            "n_points": (F.sum, "n_points"),
        },
    )
    periods = materialize(
        find_runs(_single_user_intervals(points), rule).select(
            "device_address",
            F.col("run_no").alias("period_no"),
            F.col("first_user_id").alias("user_id"),
            *rule.totals,
        )
    )
    next_periods = periods.select(
        "device_address",
        (F.col("period_no") - 1).alias("period_no"),
        F.col("first_ns").alias("next_ns"),
    )
    return periods.join(next_periods, ["device_address", "period_no"], "left")


def _single_user_intervals(points: Points) -> DataFrame:
    """Return one row per time slice in which a sensor had a single user, and one row per point otherwise.

    Sensors are rarely reassigned, so nearly all points are aggregated map-side.
    """
    slice_keys = ["device_address", "ts"]
    sliced = union_signal_points(points, [*POINT_KEY, "ts"]).withColumn(
        "ts", bucket_start("ts", DEFAULT_SLICE_WIDTH)
    )
    per_user = materialize(
        sliced.groupBy(*slice_keys, "user_id").agg(
            F.min("ts_ns").alias("first_ns"),
            F.max("ts_ns").alias("last_ns"),
            F.count("*").alias("n_points"),
        )
    )
    shared = broadcast_if_small(
        materialize(
            per_user.groupBy(*slice_keys)
            .count()
            .filter("count > 1")
            .select(*slice_keys)
        )
    )
    point_intervals = sliced.join(shared, slice_keys, "left_semi").select(
        *slice_keys,
        "user_id",
        F.col("ts_ns").alias("first_ns"),
        F.col("ts_ns").alias("last_ns"),
        F.lit(1).alias("n_points"),
    )
    return per_user.join(shared, slice_keys, "left_anti").unionByName(point_intervals)


def find_sharing_groups(points: Points) -> DataFrame:
    """Find the connected components of users linked by shared sensors.

    Each sensor's users are linked to its minimum user ID, which connects them without generating all pairs.
    """
    wearers = union_signal_points(points, SENSOR).select(*SENSOR).distinct()
    wearers = materialize(
        with_group_aggregates(
            wearers, ["device_address"], {"parent": (F.min, "user_id")}, ["user_id"]
        )
    )
    is_min_user = F.col("user_id") == F.col("parent")
    roots = link_to_least(
        wearers.filter(~is_min_user).withColumnRenamed("user_id", "node")
    )
    members = (
        wearers.groupBy("user_id")
        .agg(F.count_if(is_min_user).alias("own_devices"))
        .join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("group_id", F.coalesce("parent", "user_id"))
    )
    sizes = {"n_users": (F.sum, F.lit(1)), "n_devices": (F.sum, "own_devices")}
    return with_group_aggregates(members, ["group_id"], sizes, ["user_id"]).select(
        "user_id", "group_id", *sizes
    )
