"""Least-squares models of heart rate and RR intervals, both fitted from Spark aggregates."""

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import as_utc, nanos
from pulseloom.operators.beat_times import MAX_BEAT_GAP
from pulseloom.operators.heart import is_plausible
from pulseloom.operators.hot_keys import look_up
from pulseloom.operators.series import IS_OWN_ROW, slice_window, overlapping_slices
from pulseloom.runtime import materialize
from pulseloom.signals import POINT_KEY, SENSOR

HIGH_RATE_MARGIN = 10.0
MIN_EXAMPLES = 3
MIN_ENERGY_SPAN = 1e-6

HISTORY = ("rr_1_back", "rr_2_back", "rr_3_back")


def fit_rate_to_movement(
    buckets: DataFrame, margin: float = HIGH_RATE_MARGIN
) -> DataFrame:
    """Fit heart_rate = intercept + slope * log(1 + energy) for each user.

    ``n_high`` counts the buckets whose residual exceeds ``margin`` beats per minute, meaning
    that heart rate is elevated for the level of movement.
    """
    examples = materialize(
        buckets.filter(F.col("heart_rate").isNotNull()).select(
            "user_id", "bucket_end", "energy", "heart_rate"
        )
    )
    rate = F.col("heart_rate")
    log_energy = F.log1p("energy")
    coefficients = (
        examples.groupBy("user_id")
        .agg(
            F.count("*").alias("n_examples"),
            F.regr_intercept(rate, log_energy).alias("intercept"),
            F.regr_slope(rate, log_energy).alias("slope"),
            (F.max("energy") - F.min("energy")).alias("span"),
        )
        .filter(
            (F.col("n_examples") >= MIN_EXAMPLES) & (F.col("span") > MIN_ENERGY_SPAN)
        )
    )
    residual = rate - (F.col("intercept") + F.col("slope") * log_energy)
    return (
        look_up(examples, coefficients, ["user_id"], spread_by=["bucket_end"])
        .groupBy("user_id")
        .agg(
            *(F.max(name).alias(name) for name in ("n_examples", "intercept", "slope")),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.count_if(residual > margin).alias("n_high"),
        )
    )


@dataclass(frozen=True)
class NextBeatModel:
    """Autoregressive model predicting an RR interval from the previous three. Defaults to repeating the last one."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)

    @classmethod
    def fit(cls, examples: DataFrame) -> "NextBeatModel":
        """Solve the normal equations from the examples' means and covariances."""
        columns = (*HISTORY, "rr_ms")
        n_examples, means, covariances = examples.agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *(
                    F.array(*(F.covar_pop(feature, column) for column in columns))
                    for feature in HISTORY
                )
            ),
        ).first()
        if n_examples == 0:
            return cls()
        covariances = np.array(covariances)
        weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[
            0
        ]
        return cls(float(means[-1] - weights @ means[:-1]), tuple(weights.tolist()))

    def prediction(self) -> Column:
        terms = (
            weight * F.col(name)
            for weight, name in zip(self.weights, HISTORY, strict=True)
        )
        return sum(terms, F.lit(self.intercept))


def build_beat_examples(rri: DataFrame, max_gap: timedelta = MAX_BEAT_GAP) -> DataFrame:
    """Build examples with the previous three RR intervals as lag features.

    All four beats must be plausible, with consecutive beats less than ``max_gap`` apart.
    """
    window = slice_window(SENSOR, "ts_ns")
    timestamps = [
        F.col("ts_ns"),
        *(F.lag("ts_ns", offset).over(window) for offset in range(1, len(HISTORY) + 1)),
    ]
    lag_features = {
        name: F.lag("rr_ms", offset).over(window)
        for offset, name in enumerate(HISTORY, 1)
    }
    longest_gap_ns = F.greatest(
        *(later - earlier for later, earlier in zip(timestamps, timestamps[1:]))
    )
    is_valid = F.col(IS_OWN_ROW) & (F.col("longest_step") < nanos(max_gap))
    for name in ("rr_ms", *HISTORY):
        is_valid &= is_plausible(F.col(name))
    return (
        overlapping_slices(rri, look_back=len(HISTORY) * max_gap)
        .withColumns({**lag_features, "longest_step": longest_gap_ns})
        .filter(is_valid)
        .select(*POINT_KEY, "ts", "rr_ms", *HISTORY)
    )


def predict_next_beats(
    rri: DataFrame, train_before: datetime, max_gap: timedelta = MAX_BEAT_GAP
) -> DataFrame:
    """Train a single model on beats before ``train_before`` and predict the beats at or after it."""
    cutoff, ts = as_utc(train_before), F.col("ts")
    model = NextBeatModel.fit(build_beat_examples(rri.filter(ts < cutoff), max_gap))
    held_out = build_beat_examples(
        rri.filter(ts >= cutoff - len(HISTORY) * max_gap), max_gap
    ).filter(ts >= cutoff)
    return held_out.select(
        *POINT_KEY, "rr_ms", model.prediction().alias("predicted_rr_ms")
    )
