"""Heart rate, heart rate variability (HRV) and RR interval cleaning."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import bucket_end, nanos
from pulseloom.operators.beat_times import MAX_BEAT_GAP
from pulseloom.operators.energy import FIVE_SECONDS
from pulseloom.operators.series import (
    IS_OWN_ROW,
    slice_window,
    overlapping_slices,
    cumulative_frame,
)
from pulseloom.signals import POINT_KEY, RRI, SENSOR

VARIABILITY_WIDTH = timedelta(minutes=5)


def is_plausible(rr_ms: Column) -> Column:
    """Return whether an RR interval is within the plausible range; null for null input."""
    return rr_ms.between(RRI.low, RRI.high)


def plausible_rr() -> Column:
    """Return ``rr_ms`` with implausible values set to null."""
    return F.when(is_plausible(F.col("rr_ms")), F.col("rr_ms"))


def heart_rate(rr_ms: Column | str) -> Column:
    """Aggregate RR intervals to beats per minute."""
    return 60_000 / F.avg(rr_ms)


def variability(
    rri: DataFrame,
    width: timedelta = VARIABILITY_WIDTH,
    max_gap: timedelta = MAX_BEAT_GAP,
) -> DataFrame:
    """Compute heart rate, SDNN and RMSSD per user and bucket from plausible beats.

    RMSSD uses pairs of consecutive beats from the same sensor, skipping any pair with an implausible beat.
    """
    window = Window.partitionBy("bucket_end", *SENSOR).orderBy("ts_ns")
    is_within_gap = F.col("ts_ns") - F.lag("ts_ns").over(window) < nanos(max_gap)
    return (
        rri.withColumns(
            {"bucket_end": bucket_end("ts", width), "rr_ms": plausible_rr()}
        )
        .withColumn(
            "change",
            F.when(is_within_gap, F.col("rr_ms") - F.lag("rr_ms").over(window)),
        )
        .filter(F.col("rr_ms").isNotNull())
        .groupBy("user_id", "bucket_end")
        .agg(
            F.count("*").alias("n_beats"),
            heart_rate("rr_ms").alias("heart_rate"),
            F.stddev_samp("rr_ms").alias("sdnn"),
            F.count("change").alias("n_pairs"),
            F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("rmssd"),
        )
    )


def interpolate_beats(rri: DataFrame, max_gap: timedelta = MAX_BEAT_GAP) -> DataFrame:
    """Linearly interpolate invalid RR intervals from the nearest plausible beat within ``max_gap`` on each side."""
    window = slice_window(SENSOR, "ts_ns")
    ts_ns = F.col("ts_ns")
    prev_beat = F.col("before")
    next_beat = F.col("after")
    is_valid = F.col("good").isNotNull()
    can_interpolate = (ts_ns - prev_beat.ts_ns < nanos(max_gap)) & (
        next_beat.ts_ns - ts_ns < nanos(max_gap)
    )
    fraction = (ts_ns - prev_beat.ts_ns) / (next_beat.ts_ns - prev_beat.ts_ns)
    interpolated_rr = prev_beat.rr_ms + (next_beat.rr_ms - prev_beat.rr_ms) * fraction
    return (
        overlapping_slices(rri, look_back=max_gap, look_ahead=max_gap)
        .withColumn(
            "good", F.when(is_plausible(F.col("rr_ms")), F.struct("ts_ns", "rr_ms"))
        )
        .withColumns(
            {
                "before": F.last("good", ignorenulls=True).over(
                    cumulative_frame(window)
                ),
                "after": F.expr("lead(good) IGNORE NULLS").over(window),
            }
        )
        .filter(IS_OWN_ROW)
        .select(
            *POINT_KEY,
            F.when(is_valid, F.col("rr_ms"))
            .when(can_interpolate, interpolated_rr)
            .alias("clean_rr_ms"),
            F.when(is_valid, "kept")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("outcome"),
        )
    )


def add_heart_rate(energy: DataFrame, rri: DataFrame) -> DataFrame:
    """Add the beat count and heart rate to each 5-second energy bucket, using only plausible beats."""
    beat_stats = (
        rri.filter(is_plausible(F.col("rr_ms")))
        .groupBy("user_id", bucket_end("ts", FIVE_SECONDS.width).alias("bucket_end"))
        .agg(F.count("*").alias("n_beats"), heart_rate("rr_ms").alias("heart_rate"))
    )
    return energy.join(beat_stats, ["user_id", "bucket_end"], "left").select(
        "user_id",
        "bucket_end",
        "energy",
        F.coalesce("n_beats", F.lit(0)).alias("n_beats"),
        "heart_rate",
    )
