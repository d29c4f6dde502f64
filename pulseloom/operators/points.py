"""Convert validated uploads to points, and filter points by user and time."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import (
    DAY,
    as_utc,
    epoch_ns,
    is_in_days,
    midnight,
    timestamp_from_ns,
    utc_day,
)
from pulseloom.operators.beat_times import RepairRule, repair_beat_times
from pulseloom.operators.frames import keep_latest
from pulseloom.operators.motion_times import resolve_time_collisions
from pulseloom.operators.uploads import repartition_by_file, unpack
from pulseloom.runtime import estimate_sort_tasks
from pulseloom.signals import POINT_KEY, RRI, SENSOR, Signal

# Deduplication order: among uploaded samples with the same key, the last is kept.
UPLOAD_ORDER = ("run_at", "file_name")
BEAT_SERIES = ("user_id", "run_at")
_SAMPLE_ORDER = (*UPLOAD_ORDER, "pos")

# Dropping this many low bits from a nanosecond timestamp gives buckets of about 17 seconds.
_TIME_BUCKET_BITS = 34


def points_from_files(
    files: DataFrame, signal: Signal, key: Sequence[str] = POINT_KEY, n_samples: int = 0
) -> DataFrame:
    """Build points from one signal's valid files, repairing timestamps and keeping the latest row per key.

    ``run_at`` identifies each file's ingestion run. Heartbeats are repaired per user and run, and all use
    the sensor of that series' first file. ``n_samples`` is an estimate used only to choose the partition count.
    """
    samples, partition_cols = _partition_samples(files, signal, key, n_samples)
    return keep_latest(samples, partition_cols, _SAMPLE_ORDER).select(
        *_point_columns(signal)
    )


def build_candidate_points(
    files: DataFrame, signal: Signal, n_samples: int = 0
) -> DataFrame:
    """Build candidate points, deduplicated only within each motion file or heartbeat series.

    Samples that share a key are all flagged as ``contested``. See ``deduplicate_candidates``.
    """
    samples, partition_cols = _partition_samples(files, signal, POINT_KEY, n_samples)
    window = Window.partitionBy(*partition_cols).orderBy(*_SAMPLE_ORDER)
    source = F.struct("run_at" if signal == RRI else "file_name")
    return (
        samples.withColumns(
            {
                "_next": F.lead(source).over(window),
                "_previous": F.lag("pos").over(window),
            }
        )
        .filter(~F.col("_next").eqNullSafe(source))
        .select(
            *_point_columns(signal),
            F.expr("_next IS NOT NULL OR _previous IS NOT NULL").alias("contested")
        )
    )


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the latest row per key from any subset of the ``build_candidate_points`` output.

    The input is read twice, but only ``contested`` rows are shuffled.
    """
    deduplicated = keep_latest(candidates.filter("contested"), POINT_KEY, UPLOAD_ORDER)
    return (
        candidates.filter("NOT contested").unionByName(deduplicated).drop("contested")
    )


def _partition_samples(
    files: DataFrame, signal: Signal, key: Sequence[str], n_samples: int
) -> tuple[DataFrame, Sequence[str]]:
    """Return the samples with repaired timestamps and the window partition columns for deduplication.

    Large inputs are repartitioned by sensor and time bucket. Co-locating adjacent samples keeps the
    shuffle small regardless of the task count.
    """
    n_tasks = estimate_sort_tasks(files.sparkSession, n_samples)
    if signal == RRI:
        beats = repair_beat_times(files, RepairRule(series=BEAT_SERIES))
        samples = beats.withColumn("device_address", F.col("first_device"))
    else:
        samples = resolve_time_collisions(
            unpack(repartition_by_file(files, n_tasks), signal)
        )
    if not n_tasks:
        return samples, key
    bucketed = samples.withColumn("_stretch", F.shiftright("ts_ns", _TIME_BUCKET_BITS))
    return bucketed.repartition(n_tasks, *SENSOR, "_stretch"), ["_stretch", *key]


def _point_columns(signal: Signal) -> list[Column | str]:
    return [
        *POINT_KEY,
        timestamp_from_ns("ts_ns").alias("ts"),
        *signal.columns,
        *UPLOAD_ORDER,
    ]


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return the write with the highest ``write_seq`` for each point."""
    return keep_latest(writes, POINT_KEY, ["write_seq"])


def apply_upserts(points: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert the latest write for each point key into ``points``."""
    latest = latest_writes(writes)
    return (
        points.join(latest, list(POINT_KEY), "left_anti")
        .unionByName(latest, allowMissingColumns=True)
        .drop("day")
    )


def filter_by_user(points: DataFrame, user_id: str | None) -> DataFrame:
    """Return one user's rows, or all rows if ``user_id`` is None."""
    return points if user_id is None else points.filter(F.col("user_id") == user_id)


def between(points: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the points with ``ts`` between start and end, inclusive."""
    start, end = as_utc(start), as_utc(end)
    if "day" in points.columns:
        points = points.filter(F.col("day").between(start.date(), end.date()))
    return points.filter(F.col("ts").between(start, end))


def filter_by_days(points: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the points on the given UTC days, using predicates that let the scan prune other days."""
    if not days:
        return points.limit(0)
    day = F.col("day") if "day" in points.columns else utc_day("ts")
    return between(points, midnight(min(days)), midnight(max(days)) + DAY).filter(
        is_in_days(day, days)
    )


def filter_by_user_and_range(
    points: DataFrame, user_id: str, now: datetime, from_days_ago: int, to_days_ago: int
) -> DataFrame:
    """Return one user's points between two day offsets from ``now``, excluding both bounds."""
    start = now - from_days_ago * DAY
    end = now - to_days_ago * DAY
    in_range = (F.col("ts_ns") > epoch_ns(start)) & (F.col("ts_ns") < epoch_ns(end))
    return between(filter_by_user(points, user_id), start, end).filter(in_range)
