"""Incrementally aggregate motion energy for in-order points in Spark's state store, without reading stored points.

The state of a user-minute holds its last sample and the sums of its twelve five-second buckets, about 300 bytes.
Points newer than all those already seen update it directly. An out-of-order point also changes its successor's
distance, which can only be recomputed from stored points. Such a minute stops emitting totals, as does one
past the state retention period. Late points are therefore never dropped: missing totals mean "recompute".
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulseloom.functions.times import HOUR, MINUTE, micros, nanos, shift_timestamp
from pulseloom.operators.energy import (
    FIVE_SECONDS,
    SAMPLE_ORDER,
    USER_MINUTE,
    Resolution,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.series import SLICE, overlapping_slices
from pulseloom.signals import ACM

# How long a minute's state is retained, measured from the start of the minute.
STATE_RETENTION = 6 * HOUR

# State expires by batch time rather than event time, because device clocks can be arbitrarily wrong.
_CLOCK_TOLERANCE = "1 hour"
_N_BUCKETS = MINUTE // FIVE_SECONDS.width
_SUMS_SCHEMA = "n_diffs array<bigint>, energy array<double>"


class _MinuteState(NamedTuple):
    """Streaming state for one user-minute.

    ``seen_until`` is the latest timestamp of any point. ``last_ns`` and ``last_axes`` describe
    the latest point that has all three axes.
    """

    in_order: bool = True
    seen_until: int | None = None
    last_ns: Sequence[int] = ()
    last_axes: Sequence[float] = ()
    n_diffs: Sequence[int] = (0,) * _N_BUCKETS
    energy: Sequence[float] = (0.0,) * _N_BUCKETS


def aggregate_live_minutes(
    acm: DataFrame, max_gap: timedelta, retention: timedelta, untouched: Column
) -> DataFrame:
    """Emit running totals for each user-minute that a micro-batch updates with in-order points.

    ``untouched`` is a predicate on ``minute_start`` that selects minutes whose points all come from this stream.
    """
    sliced = overlapping_slices(acm, look_back=max_gap, width=MINUTE).withColumns(
        {
            "minute_start": F.col(SLICE),
            "start_us": F.unix_micros(SLICE),
            "batch_time": F.current_timestamp(),
        }
    )
    live_points = sliced.where(
        untouched & (shift_timestamp(SLICE, retention) > F.col("batch_time"))
    )
    totals = (
        live_points.select(
            "user_id", "start_us", "batch_time", *SAMPLE_ORDER, *ACM.fields
        )
        .withWatermark("batch_time", _CLOCK_TOLERANCE)
        .groupBy("user_id", "start_us")
        .applyInPandasWithState(
            partial(_update_minute_state, nanos(max_gap), micros(retention)),
            f"user_id string, start_us bigint, {_SUMS_SCHEMA}",
            f"in_order boolean, seen_until bigint, last_ns array<bigint>, last_axes array<double>, {_SUMS_SCHEMA}",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return totals.withColumn("minute_start", F.timestamp_micros("start_us")).drop(
        "start_us"
    )


def energy_from_minute_totals(
    totals: DataFrame, resolutions: Sequence[Resolution]
) -> DataFrame:
    """Roll up minute totals into ``motion_energy`` buckets, keeping those above each resolution's count threshold."""

    def aggregate_buckets(resolution: Resolution) -> DataFrame:
        n_base_buckets, remainder = divmod(resolution.width, FIVE_SECONDS.width)
        if remainder:
            raise ValueError(
                f"live energy is tallied per five seconds, which don't add up to {resolution.width}"
            )
        end_us = F.unix_micros("minute_start") + F.expr(
            f"place DIV {n_base_buckets} + 1"
        ) * micros(resolution.width)
        return (
            totals.select(
                *USER_MINUTE,
                F.posexplode(F.arrays_zip("n_diffs", "energy")).alias("place", "sums"),
            )
            .groupBy(
                F.lit(resolution.label).alias("width"),
                *USER_MINUTE,
                F.timestamp_micros(end_us).alias("bucket_end"),
            )
            .agg(
                F.sum("sums.n_diffs").alias("n_diffs"),
                F.sum("sums.energy").alias("energy"),
            )
            .where(F.col("n_diffs") > resolution.threshold)
        )

    return union_all(map(aggregate_buckets, resolutions))


def _update_minute_state(
    max_gap_ns: int,
    live_for_us: int,
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    user_id, start_us = key[0], int(key[1])
    first_batch, *other_batches = batches
    points = pd.concat([first_batch, *other_batches]) if other_batches else first_batch
    new_state = _accumulate_points(
        _MinuteState(*state.get) if state.exists else _MinuteState(),
        points,
        start_us,
        max_gap_ns,
    )
    state.update(tuple(new_state))
    state.setTimeoutTimestamp((start_us + live_for_us) // 1000)
    if new_state.in_order:
        totals = {
            "user_id": user_id,
            "start_us": start_us,
            "n_diffs": new_state.n_diffs,
            "energy": new_state.energy,
        }
        yield pd.DataFrame([totals])


def _accumulate_points(
    state: _MinuteState, points: pd.DataFrame, start_us: int, max_gap_ns: int
) -> _MinuteState:
    """Return the state updated with new points. Points before the minute's start serve only as predecessors.

    This runs once per user and minute, so it uses NumPy arrays for speed. Sensors are only compared on timestamp ties.
    """
    order = np.argsort(points["ts_ns"].to_numpy(), kind="stable")
    new_times = points["ts_ns"].to_numpy()[order]
    if not state.in_order or (
        state.seen_until is not None and new_times[0] <= state.seen_until
    ):
        return _MinuteState(in_order=False)
    if (ties := new_times[1:] == new_times[:-1]).any():
        sensor_codes = pd.factorize(
            points["device_address"], sort=True, use_na_sentinel=False
        )[0]
        order = order[np.lexsort([sensor_codes[order], new_times])]
        if (ties & (np.diff(sensor_codes[order]) == 0)).any():
            return _MinuteState(in_order=False)
    new_axes = np.column_stack(
        [points[field].to_numpy(float)[order] for field in ACM.fields]
    )
    is_complete = ~np.isnan(new_axes).any(axis=1)
    times = np.concatenate([np.array(state.last_ns, np.int64), new_times[is_complete]])
    axes = np.vstack(
        [np.reshape(state.last_axes, (-1, len(ACM.fields))), new_axes[is_complete]]
    )
    buckets = (times[1:] // 1000 - start_us) // micros(FIVE_SECONDS.width)
    is_valid_diff = (np.diff(times) < max_gap_ns) & (buckets >= 0)
    distances = np.linalg.norm(np.diff(axes, axis=0), axis=1)[is_valid_diff]
    return _MinuteState(
        seen_until=int(new_times[-1]),
        last_ns=times[-1:].tolist(),
        last_axes=axes[-1:].ravel().tolist(),
        n_diffs=(
            np.bincount(buckets[is_valid_diff], minlength=_N_BUCKETS) + state.n_diffs
        ).tolist(),
        energy=(
            np.bincount(buckets[is_valid_diff], distances, _N_BUCKETS) + state.energy
        ).tolist(),
    )
