"""Compute each user's plausible RR interval range by sigma clipping.

Clipping iterates until nothing is removed, and scanning all beats on every iteration would be slow.
The beats are reduced to a histogram of at most 27,201 bins per user, on which a task runs as many
iterations as possible. If a limit splits the values in a bin, the task stops and Spark rebuilds
the histogram from the values within the new limits. The result is therefore exact, and sensors
with a resolution of 1/16 ms or coarser need only one pass.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.frames import union_all
from pulseloom.operators.heart import is_plausible
from pulseloom.operators.hot_keys import look_up
from pulseloom.runtime import materialize

CLIP_SIGMAS = 3.0
BINS_PER_MS = 16

# Floating-point tolerance, so that a value exactly on a limit is kept despite rounding error.
_ROUNDING_MS = 1e-10
_CLIP_STATE_SCHEMA = (
    "user_id string, n_start bigint, n_kept bigint, n_rounds int, "
    "mean_rr_ms double, low_ms double, high_ms double, keep_from double, keep_to double, settled boolean"
)


def personal_limits(rri: DataFrame, sigmas: float = CLIP_SIGMAS) -> DataFrame:
    """Compute per-user limits by iteratively clipping intervals beyond ``sigmas`` standard deviations from the mean."""
    if sigmas < 1:
        raise ValueError(f"clipping at {sigmas} deviations could remove every interval")
    beats = rri.filter(is_plausible(F.col("rr_ms"))).select("user_id", "ts_ns", "rr_ms")
    remaining = beats.withColumns({"n_start": F.lit(0), "n_rounds": F.lit(0)})
    converged = []
    while True:
        clip_state = materialize(
            _build_histogram(remaining)
            .groupBy("user_id")
            .applyInArrow(_make_sigma_clipper(sigmas), _CLIP_STATE_SCHEMA)
        )
        converged.append(clip_state.filter("settled"))
        unconverged = clip_state.filter("NOT settled")
        if unconverged.isEmpty():
            return union_all(converged).drop("keep_from", "keep_to", "settled")
        remaining = look_up(
            beats, unconverged, ["user_id"], spread_by=["ts_ns"]
        ).filter(F.col("rr_ms").between(F.col("keep_from"), F.col("keep_to")))


def _build_histogram(beats: DataFrame) -> DataFrame:
    return beats.groupBy(
        "user_id", F.floor(F.col("rr_ms") * BINS_PER_MS).alias("bin")
    ).agg(
        F.count("*").alias("n"),
        F.avg("rr_ms").alias("centre"),
        F.var_pop("rr_ms").alias("variance"),
        F.min("rr_ms").alias("least"),
        F.max("rr_ms").alias("greatest"),
        F.max("n_start").alias("n_start"),
        F.max("n_rounds").alias("n_rounds"),
    )


def _make_sigma_clipper(sigmas: float) -> Callable[[pa.Table], pa.Table]:
    """Build the per-user clipping UDF. Closures are serialized by value, so executors don't need this package."""

    def clip(bins: pa.Table) -> pa.Table:
        first_row = bins.slice(0, 1).to_pylist()[0]
        bins = bins.sort_by("bin")
        bin_stats = np.array(
            [
                bins[name].to_numpy()
                for name in ("n", "centre", "variance", "least", "greatest")
            ]
        )
        n_start = first_row["n_start"] or int(bin_stats[0].sum())
        n_rounds = first_row["n_rounds"]
        while True:
            n, bin_mean, bin_variance, bin_min, bin_max = bin_stats
            mean = np.clip(np.average(bin_mean, weights=n), bin_min[0], bin_max[-1])
            stddev = np.sqrt(
                np.average(
                    bin_variance + (np.clip(bin_mean, bin_min, bin_max) - mean) ** 2,
                    weights=n,
                )
            )
            low = mean - sigmas * stddev
            high = mean + sigmas * stddev
            keep_from = max(low - _ROUNDING_MS, bin_min[0])
            keep_to = min(high + _ROUNDING_MS, bin_max[-1])
            fully_inside = (bin_min >= keep_from) & (bin_max <= keep_to)
            fully_outside = (bin_max < keep_from) | (bin_min > keep_to)
            converged = bool(fully_inside.all())
            n_rounds += not converged
            if converged or not (fully_inside | fully_outside).all():
                break
            bin_stats = bin_stats[:, fully_inside]
        counts = {
            "n_start": n_start,
            "n_kept": int(n.sum()),
            "n_rounds": np.int32(n_rounds),
        }
        limits = {
            "mean_rr_ms": mean,
            "low_ms": low,
            "high_ms": high,
            "keep_from": keep_from,
            "keep_to": keep_to,
        }
        return pa.Table.from_pylist(
            [
                {
                    "user_id": first_row["user_id"],
                    **counts,
                    **limits,
                    "settled": converged,
                }
            ]
        )

    return clip
