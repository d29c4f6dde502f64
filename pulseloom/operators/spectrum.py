"""Low- and high-frequency (LF/HF) power by least-squares spectral analysis of unevenly spaced heartbeats."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE, bucket_end, nanos
from pulseloom.operators.heart import VARIABILITY_WIDTH, is_plausible
from pulseloom.signals import SENSOR

# The standard LF (0.04 to 0.15 Hz) and HF (0.15 to 0.4 Hz) bands, in whole cycles per five minutes.
LOW_BAND = range(12, 45)
HIGH_BAND = range(45, 120)

MIN_BEATS = 30
MIN_SPAN = MINUTE
MIN_HIGH_POWER = 1e-6

_SERIES_KEY = (*SENSOR, "bucket_end")


def band_powers(
    rri: DataFrame, min_beats: int = MIN_BEATS, min_span: timedelta = MIN_SPAN
) -> DataFrame:
    """Compute LF power, HF power and their ratio per sensor and five-minute bucket.

    Only buckets with enough plausible, non-constant RR intervals are included. Fitting a cosine and a sine
    requires five sums per frequency. Beats are shuffled once, before being exploded by frequency, and all
    later steps reuse that partitioning.
    """
    width_s = VARIABILITY_WIDTH.total_seconds()
    window = Window.partitionBy(*_SERIES_KEY)
    beats = (
        rri.filter(is_plausible(F.col("rr_ms")))
        .withColumn("bucket_end", bucket_end("ts", VARIABILITY_WIDTH))
        .select(
            *_SERIES_KEY,
            F.count("*").over(window).alias("n_beats"),
            ((F.max("ts_ns").over(window) - F.min("ts_ns").over(window)) / 1e9).alias(
                "span_s"
            ),
            (F.max("rr_ms").over(window) > F.min("rr_ms").over(window)).alias("varies"),
            (F.col("rr_ms") - F.avg("rr_ms").over(window)).alias("y"),
            (
                F.pmod("ts_ns", F.lit(nanos(VARIABILITY_WIDTH)))
                / nanos(VARIABILITY_WIDTH)
            ).alias("progress"),
        )
        .filter(
            (F.col("n_beats") >= min_beats)
            & (F.col("span_s") >= min_span.total_seconds())
            & F.col("varies")
        )
    )
    angle = 2 * math.pi * F.col("cycles") * F.col("progress")
    sums = (
        beats.withColumn(
            "cycles", F.explode(F.sequence(F.lit(LOW_BAND[0]), F.lit(HIGH_BAND[-1])))
        )
        .withColumns({"c": F.cos(angle), "s": F.sin(angle)})
        .groupBy(*_SERIES_KEY, "n_beats", "span_s", "cycles")
        .agg(
            *(
                F.sum(F.col(left) * F.col(right)).alias(left + right)
                for left, right in ("cc", "ss", "cs", "yc", "ys")
            )
        )
    )
    # If all beats are multiples of a half period apart, the cosine and sine are collinear, so fit a single term.
    explained_ss = F.expr("""CASE WHEN cc * ss - cs * cs > 1e-13 * n_beats * n_beats
            THEN (ss * yc * yc - 2 * cs * yc * ys + cc * ys * ys) / (cc * ss - cs * cs)
            ELSE (yc * yc + ys * ys) / n_beats END""")
    power = explained_ss / F.col("n_beats") * F.col("span_s") / width_s
    is_lf = F.col("cycles") < HIGH_BAND[0]
    return (
        sums.groupBy(*_SERIES_KEY, "n_beats", "span_s")
        .agg(
            F.sum(F.when(is_lf, power)).alias("lf_power"),
            F.sum(F.when(~is_lf, power)).alias("hf_power"),
        )
        .withColumn(
            "lf_hf_ratio",
            F.when(
                F.col("hf_power") >= MIN_HIGH_POWER,
                F.col("lf_power") / F.col("hf_power"),
            ),
        )
    )
