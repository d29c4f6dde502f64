"""Datasets for the two overview dashboards: the all-users summary and the per-user timeline."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import (
    DAY,
    MINUTE,
    as_utc,
    bucket_start,
    shift_timestamp,
    utc_day,
)
from pulseloom.operators.activity import ACTIVE_ENERGY
from pulseloom.operators.energy import (
    FIVE_SECONDS,
    ONE_MINUTE,
    RESOLUTIONS,
    USER_MINUTE,
    motion_energy,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.heart import heart_rate, plausible_rr
from pulseloom.operators.points import filter_by_user
from pulseloom.signals import ACM, SENSOR, Points

ACTIVE_WITHIN = DAY
IDLE_WITHIN = timedelta(days=7)

# Upper bound on how long a sensor buffers a recording before it is ingested.
MAX_DELAY = timedelta(days=730)


def user_overview(points: Points, now: datetime) -> DataFrame:
    """Summarize data volume, data quality and activity status, with one row per user.

    ``status`` is active with a point in the last day, idle with one in the last week, and silent
    otherwise. Points dated after ``now``, or more than ``MAX_DELAY`` before ingestion, indicate
    clock errors and do not count as activity.
    """
    now = as_utc(now)
    is_future = F.col("ts") > now
    is_backdated = F.col("ts") < shift_timestamp("written_at", -MAX_DELAY)
    valid_ts = F.when(~is_future & ~is_backdated, F.col("ts"))
    counts = {
        **_signal_counts(points),
        "n_last_day": F.count_if(valid_ts > now - DAY),
        "n_future": F.count_if(is_future),
        "n_backdated": F.count_if(is_backdated),
    }
    last_seen = F.max("last_seen")
    status = F.when(last_seen > now - ACTIVE_WITHIN, "active").when(
        last_seen > now - IDLE_WITHIN, "idle"
    )
    return (
        _union_with_outlier_flags(points)
        .groupBy(*SENSOR, utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n_points"),
            F.min(valid_ts).alias("first_seen"),
            F.max(valid_ts).alias("last_seen"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .groupBy("user_id")
        .agg(
            status.otherwise("silent").alias("status"),
            F.min("first_seen").alias("first_seen"),
            last_seen.alias("last_seen"),
            F.count_distinct("day").alias("n_days"),
            F.count_distinct("device_address").alias("n_devices"),
            *(F.sum(name).alias(name) for name in counts),
            (F.sum("n_implausible") / F.sum("n_points")).alias("implausible_share"),
        )
    )


def user_timeline(points: Points, user_id: str | None = None) -> DataFrame:
    """Return sample counts, heart rate and movement for each user and minute with data.

    If ``user_id`` is None, all users are returned and the dashboard applies its own filter.
    """
    points = {signal: filter_by_user(df, user_id) for signal, df in points.items()}
    sample_stats = (
        _union_with_outlier_flags(points)
        .groupBy("user_id", bucket_start("ts", MINUTE).alias("minute_start"))
        .agg(
            *(count.alias(name) for name, count in _signal_counts(points).items()),
            heart_rate(plausible_rr()).alias("heart_rate"),
            F.stddev_samp(plausible_rr()).alias("sdnn"),
        )
    )
    energy_5s, energy_1m = (
        F.when(F.col("width") == res.label, F.col("energy"))
        for res in (FIVE_SECONDS, ONE_MINUTE)
    )
    movement_stats = (
        motion_energy(points[ACM], RESOLUTIONS)
        .groupBy(*USER_MINUTE)
        .agg(
            F.max(energy_1m).alias("energy"),
            F.max(energy_5s).alias("peak_energy_5s"),
            (F.count_if(energy_5s > ACTIVE_ENERGY) * FIVE_SECONDS.width.seconds).alias(
                "active_seconds"
            ),
        )
    )
    return sample_stats.join(movement_stats, list(USER_MINUTE), "left")


def _union_with_outlier_flags(points: Points) -> DataFrame:
    return union_all(
        df.withColumns(
            {"signal": F.lit(signal.name), "implausible": signal.has_outlier()}
        )
        for signal, df in points.items()
    )


def _signal_counts(points: Points) -> dict[str, Column]:
    counts = {
        f"n_{signal.name}": F.count_if(F.col("signal") == signal.name)
        for signal in points
    }
    return counts | {"n_implausible": F.count_if("implausible")}
