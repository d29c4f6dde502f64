"""Motion energy: the sum of Euclidean distances between consecutive accelerometer readings.

A user's sensors are merged into one series. Each reading is compared only with a recent predecessor,
so each user-minute is computed independently with a short lookback into the previous minute.
The window and the aggregation share one shuffle, regardless of the length of a user's history.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import (
    DAY,
    MINUTE,
    as_utc,
    bucket_end,
    epoch_ns,
    floor_div,
    micros,
    micros_between,
    nanos,
    shift_timestamp,
    timestamp_from_ns,
    utc_day,
)
from pulseloom.operators.series import (
    IS_OWN_ROW,
    SLICE,
    slice_window,
    overlapping_slices,
    with_previous,
)
from pulseloom.operators.sieve import prefiltered_semi_join
from pulseloom.runtime import estimate_sort_tasks
from pulseloom.signals import ACM, POINT_KEY

# Readings separated by at least this gap are not compared.
MAX_SAMPLE_GAP = timedelta(milliseconds=500)
SAMPLE_ORDER = ("ts_ns", "device_address")
USER_MINUTE = ("user_id", "minute_start")


@dataclass(frozen=True)
class Resolution:
    """A bucket width and the number of sample differences a bucket must exceed to be reported."""

    label: str
    width: timedelta
    threshold: int

    def __post_init__(self) -> None:
        if self.width <= timedelta(0) or MINUTE % self.width:
            raise ValueError(
                f"energy buckets must divide a minute, and {self.width} doesn't"
            )

    @property
    def field(self) -> str:
        """The field name of the energy series at this resolution."""
        return f"energy_by_{self.label}"


# The stored resolutions. Their thresholds require sampling rates above 40 Hz and 33 Hz, respectively.
FIVE_SECONDS = Resolution("5s", timedelta(seconds=5), 200)
ONE_MINUTE = Resolution("1min", MINUTE, 2000)
RESOLUTIONS = (FIVE_SECONDS, ONE_MINUTE)


def motion_energy(
    acm: DataFrame,
    resolutions: Sequence[Resolution] = (FIVE_SECONDS,),
    max_gap: timedelta = MAX_SAMPLE_GAP,
    minutes: DataFrame | None = None,
    n_points: int = 0,
) -> DataFrame:
    """Compute ``n_diffs`` and ``energy`` per width, user and bucket, dropping undersampled buckets.

    Buckets are labelled by their end time. ``minutes`` restricts the computation to the given user-minutes, in which
    case the estimated row count ``n_points`` determines the number of tasks.
    """
    sliced = slice_by_minute(acm, max_gap)
    if minutes is not None:
        slice_keys = minutes.select(F.col("minute_start").alias(SLICE), "user_id")
        if n_tasks := estimate_sort_tasks(acm.sparkSession, n_points):
            sliced = prefiltered_semi_join(
                sliced, slice_keys, F.xxhash64(*slice_keys.columns), n_tasks
            )
        else:
            sliced = sliced.join(slice_keys, slice_keys.columns, "left_semi")
    return compute_energy_from_slices(sliced, resolutions, max_gap)


def slice_by_minute(acm: DataFrame, look_back: timedelta) -> DataFrame:
    """Assign complete points to one-minute slices that overlap the previous minute by ``look_back``."""
    return overlapping_slices(
        acm.filter(ACM.is_complete()), look_back=look_back, width=MINUTE
    )


def compute_energy_from_slices(
    sliced: DataFrame, resolutions: Sequence[Resolution], max_gap: timedelta
) -> DataFrame:
    """Compute ``motion_energy`` from ``slice_by_minute`` output. The lookback must be at least ``max_gap``."""
    window = slice_window(["user_id"], *SAMPLE_ORDER)
    gap_ns, *deltas = (
        F.col(name) - F.lag(name).over(window) for name in ("ts_ns", *ACM.fields)
    )
    diffs = sliced.withColumns({"gap_ns": gap_ns, "distance": _vector_norm(deltas)})
    buckets = [
        F.struct(
            F.lit(index).alias("resolution"),
            bucket_end(timestamp_from_ns("ts_ns"), resolution.width).alias(
                "bucket_end"
            ),
        )
        for index, resolution in enumerate(resolutions)
    ]
    threshold = F.lit([resolution.threshold for resolution in resolutions])[
        F.col("resolution")
    ]
    label = F.lit([resolution.label for resolution in resolutions])[F.col("resolution")]
    return (
        diffs.filter(F.col(IS_OWN_ROW) & (F.col("gap_ns") < nanos(max_gap)))
        .select(SLICE, "user_id", "distance", F.inline(F.array(*buckets)))
        .groupBy(SLICE, "user_id", "resolution", "bucket_end")
        .agg(F.count("*").alias("n_diffs"), F.sum("distance").alias("energy"))
        .filter(F.col("n_diffs") > threshold)
        .select(
            label.alias("width"),
            "user_id",
            F.col(SLICE).alias("minute_start"),
            "bucket_end",
            "n_diffs",
            "energy",
        )
    )


def affected_minutes(
    changed_points: DataFrame, max_gap: timedelta = MAX_SAMPLE_GAP
) -> DataFrame:
    """Return the user-minutes whose energy may be affected by ``changed_points``, with their latest ``written_at``."""
    sliced = overlapping_slices(changed_points, look_back=max_gap, width=MINUTE)
    return sliced.groupBy("user_id", F.col(SLICE).alias("minute_start")).agg(
        F.max("written_at").alias("written_at")
    )


def sample_deltas(acm: DataFrame, max_gap: timedelta = MAX_SAMPLE_GAP) -> DataFrame:
    """Compute gaps between consecutive complete points, plus axis deltas and magnitude for gaps under ``max_gap``."""
    points = acm.filter(ACM.is_complete()).select(*POINT_KEY, "ts", *ACM.fields)
    gap_ns = F.try_subtract("ts_ns", "previous.ts_ns")
    deltas = {
        name: F.when(gap_ns < nanos(max_gap), F.col(axis) - F.col("previous")[axis])
        for name, axis in zip(("dx", "dy", "dz"), ACM.fields, strict=True)
    }
    return with_previous(points, ["user_id"], SAMPLE_ORDER, ACM.fields).select(
        *POINT_KEY,
        gap_ns.alias("gap_ns"),
        *(delta.alias(name) for name, delta in deltas.items()),
        _vector_norm(list(deltas.values())).alias("magnitude"),
    )


def daily_gaps(deltas: DataFrame) -> DataFrame:
    """Summarize the sampling rate while recording and the pauses excluded from energy, per user and day.

    A day can have many samples but no energy if its sampling rate is too low to exceed the bucket threshold.
    """
    has_delta = F.col("magnitude").isNotNull()
    interval_ns = F.when(has_delta, F.col("gap_ns"))
    pause_ns = F.when(~has_delta, F.col("gap_ns"))
    return deltas.groupBy(
        "user_id", utc_day(timestamp_from_ns("ts_ns")).alias("day")
    ).agg(
        F.count("*").alias("n_points"),
        F.try_divide(F.count(interval_ns) * 1e9, F.sum(interval_ns)).alias("rate_hz"),
        F.count(pause_ns).alias("n_pauses"),
        F.max(pause_ns).alias("longest_pause_ns"),
    )


def energy_changes(
    old_snapshot: DataFrame, new_snapshot: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the buckets inserted, deleted or updated between two snapshots of an energy table."""
    join_keys = ["user_id", "bucket_end"]
    old_energy = F.col("old_energy")
    new_energy = F.col("new_energy")
    change_kind = (
        F.when(old_energy.isNull(), "inserted")
        .when(new_energy.isNull(), "deleted")
        .when(F.abs(new_energy - old_energy) > tolerance, "updated")
    )
    return (
        old_snapshot.select(*join_keys, F.col("energy").alias("old_energy"))
        .join(
            new_snapshot.select(*join_keys, F.col("energy").alias("new_energy")),
            join_keys,
            "full",
        )
        .select(*join_keys, change_kind.alias("change_kind"), old_energy, new_energy)
        .dropna(subset="change_kind")
    )


def resume_points(acm: DataFrame, stored_energy: DataFrame, now: datetime) -> DataFrame:
    """Return each user's resume timestamp (last energy bucket, or first sample if none) and backlog in days."""
    first_samples = (
        acm.filter(F.col("x_acm").isNotNull())
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_sample"))
    )
    last_energy = stored_energy.groupBy("user_id").agg(
        F.max("bucket_end").alias("last_energy")
    )
    resume_ts = F.coalesce("last_energy", "first_sample")
    return first_samples.join(last_energy, "user_id", "left").select(
        "user_id",
        resume_ts.alias("resume_ts"),
        F.when(F.col("last_energy").isNull(), "first_sample")
        .otherwise("energy")
        .alias("origin"),
        floor_div(micros_between(resume_ts, F.lit(as_utc(now))), micros(DAY)).alias(
            "backlog_days"
        ),
    )


def backlog_slices(
    acm: DataFrame, user_resume_points: DataFrame, now: datetime
) -> DataFrame:
    """Return the non-empty 24-hour slices between each user's resume point and ``now``, numbered oldest first.

    Both bounds of a slice are exclusive.
    """
    now_ns, day_ns = epoch_ns(now), nanos(DAY)
    shifted_ts_ns = F.col("ts_ns") - now_ns % day_ns
    days_back = now_ns // day_ns - 1 - floor_div(shifted_ts_ns, day_ns)
    slice_end = F.timestamp_micros(now_ns // 1000 - F.col("days_back") * micros(DAY))
    oldest_first = Window.partitionBy("user_id").orderBy(F.desc("days_back"))
    return (
        acm.filter((F.col("ts_ns") < now_ns) & (shifted_ts_ns % day_ns != 0))
        .groupBy("user_id", days_back.alias("days_back"))
        .agg(F.count("*").alias("n_points"))
        .join(user_resume_points, "user_id")
        .filter(F.col("days_back") <= F.col("backlog_days"))
        .select(
            "user_id",
            "days_back",
            F.row_number().over(oldest_first).cast("long").alias("slice_no"),
            shift_timestamp(slice_end, -DAY).alias("slice_start"),
            slice_end.alias("slice_end"),
            "n_points",
        )
    )


def _vector_norm(vector: Sequence[Column]) -> Column:
    dx, dy, dz = vector
    return F.sqrt(dx * dx + dy * dy + dz * dz)
