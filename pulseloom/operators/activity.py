"""Derive activity bouts, daily peaks and activity levels from each user's 5-second energy buckets."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY, shift_timestamp, utc_day
from pulseloom.operators.energy import FIVE_SECONDS
from pulseloom.operators.runs import RunRule, find_runs
from pulseloom.runtime import materialize

ACTIVE_ENERGY = 10.0
PEAKS_PER_DAY = 3
N_LEVELS = 3

_BINS = 1024
_ZOOM_FACTOR = 32


def find_bouts(energy: DataFrame, energy_threshold: float = ACTIVE_ENERGY) -> DataFrame:
    """Return the maximal runs of consecutive buckets whose energy exceeds the threshold."""
    bucket_width = FIVE_SECONDS.width
    rule = RunRule(
        keys=["user_id"],
        order=["ts"],
        columns=["ts"],
        continues=lambda previous, current: shift_timestamp(
            previous["ts"], bucket_width
        )
        == current["ts"],
        totals={"total_energy": (F.sum, "energy"), "peak_energy": (F.max, "energy")},
        slice_width=DAY,
    )
    active_buckets = energy.filter(
        F.col("energy") > energy_threshold
    ).withColumnRenamed("bucket_end", "ts")
    return find_runs(active_buckets, rule).select(
        "user_id",
        shift_timestamp("first_ts", -bucket_width).alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        F.col("n_rows").alias("n_buckets"),
        "total_energy",
        "peak_energy",
    )


def daily_peaks(energy: DataFrame, n_peaks: int = PEAKS_PER_DAY) -> DataFrame:
    """Return the highest-energy buckets per user and day, breaking ties at six decimals by earliest bucket."""
    rank_window = Window.partitionBy("user_id", "day").orderBy(
        F.round("energy", 6).desc(), "bucket_end"
    )
    return (
        energy.withColumn("day", utc_day("minute_start"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n_peaks)
        .select("user_id", "day", "place", "bucket_end", "energy")
    )


def assign_levels(energy: DataFrame, n_levels: int = N_LEVELS) -> DataFrame:
    """Cluster log(1 + energy) across all users and assign each bucket the level of its nearest centroid."""
    buckets = materialize(energy.select("user_id", "bucket_end", "energy"))
    log_energy = F.log1p("energy")
    centroids = fit_centres(buckets.select(log_energy.alias("value")), n_levels)
    level = F.lit(0)
    for lower, upper in zip(centroids, centroids[1:]):
        level += (log_energy - lower > upper - log_energy).cast("int")
    return buckets.withColumns(
        {
            "activity_level": level,
            "centre": F.get(F.lit(centroids), level).cast("double"),
        }
    )


def fit_centres(df: DataFrame, n_clusters: int) -> list[float]:
    """Fit one-dimensional k-means on the ``value`` column and return the centroids in ascending order.

    Spark aggregates the values into a histogram of about a thousand bins, which is then clustered
    optimally. Unlike Lloyd's algorithm, this needs no seed and cannot get stuck in a local optimum.
    """
    bins = _histogram(df.filter(F.abs("value") < float("inf")))
    if not bins:
        return []
    counts = np.array([row.n for row in bins], dtype=float)
    means = np.array([min(max(row.mean, row.low), row.high) for row in bins])
    split_indices = _find_optimal_splits(counts, means, min(n_clusters, len(bins)))
    return [
        float(np.clip(np.average(cluster, weights=weights), cluster[0], cluster[-1]))
        for cluster, weights in zip(
            np.split(means, split_indices), np.split(counts, split_indices), strict=True
        )
    ]


def _histogram(df: DataFrame) -> list:
    """Return the non-empty equal-width bins, reducing the bin width while too few are populated."""
    min_value, max_value = df.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return []
    normalized = (F.col("value") - min_value) / ((max_value - min_value) or 1.0)
    n_bins = _BINS
    while True:
        bins = (
            df.groupBy(F.floor(normalized * float(n_bins)).alias("bin"))
            .agg(
                F.count("*").alias("n"),
                F.avg("value").alias("mean"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
            .collect()
        )
        n_bins *= _ZOOM_FACTOR
        if (
            len(bins) > _ZOOM_FACTOR
            or all(row.low == row.high for row in bins)
            or n_bins >= 2**63
        ):
            return sorted(bins)


def _find_optimal_splits(
    counts: np.ndarray, means: np.ndarray, n_clusters: int
) -> list[int]:
    """Return the indices that split sorted, weighted points into clusters with minimum squared error."""
    # span_error[i, j] is the squared error of points i to j - 1. Offsets from point i keep it numerically stable.
    span_error = np.full((len(counts) + 1, len(counts) + 1), np.inf)
    for start in range(len(counts)):
        offsets = means[start:] - means[start]
        weight, first_moment, second_moment = (
            np.cumsum(counts[start:] * offsets**power) for power in range(3)
        )
        span_error[start, start + 1 :] = second_moment - first_moment**2 / weight

    best_error, backpointers = span_error[0], []
    for _ in range(n_clusters - 1):
        candidate_errors = best_error[:, None] + span_error
        backpointers.append(candidate_errors.argmin(axis=0))
        best_error = candidate_errors.min(axis=0)

    split_indices = [len(counts)]
    for starts in reversed(backpointers):
        split_indices.insert(0, int(starts[split_indices[0]]))
    return split_indices[:-1]
