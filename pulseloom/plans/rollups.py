"""Counts, extracts and summaries of the signal tables, and queries for the overview dashboards."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions.times import MINUTE
from pulseloom.jobs.daily_counts import COUNT_KEY, rebuild_counts, recount_affected_days
from pulseloom.jobs.points import import_points
from pulseloom.operators import dashboards, rollups
from pulseloom.operators.catalogue import users_from_catalogue
from pulseloom.operators.points import apply_upserts, filter_by_user_and_range
from pulseloom.plans import AS_OF
from pulseloom.signals import ACM, SENSOR
from pulseloom.sources.inputs import (
    read_points,
    read_store_table,
    read_table,
    stream_points,
    stream_table,
)
from pulseloom.sources.store import Store
from pulseloom.streaming.points import start_counted_writes, start_daily_counts


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rollup of sample counts per user, day and field."""
    store = Store.scratch(spark)
    rebuild_counts(read_points(spark, data_dir), store)
    return _read_stored_counts(store)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily rollup from all three signal streams and return it."""
    store = Store.scratch(spark)
    start_daily_counts(stream_points(spark, data_dir), store).awaitTermination()
    return _read_stored_counts(store)


def stream_counted_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending writes into a copy of the accelerometer table and return its updated daily counts."""
    points = read_points(spark, data_dir, [ACM])
    store = Store.scratch(spark)
    import_points(points, store)
    rebuild_counts(points, store)
    start_counted_writes(
        stream_table(spark, data_dir, "acm_writes"), store
    ).awaitTermination()
    return _read_stored_counts(store)


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored daily counts affected by pending writes and return their old and new values."""
    acm = read_table(spark, data_dir, ACM.table)
    writes = read_table(spark, data_dir, "acm_writes")
    store = Store.scratch(spark)
    rebuild_counts({ACM: acm}, store)
    return recount_affected_days(writes, ACM, apply_upserts(acm, writes), store)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users across all signal tables.

    If the store has a series catalogue, only the catalogue is read, which excludes users whose values are all null.
    """
    if (catalogue := read_store_table(spark, data_dir, "series_catalogue")) is not None:
        return users_from_catalogue(catalogue)
    return rollups.known_users(read_points(spark, data_dir))


def scan_user_range(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "u1",
    from_days_ago: int = 30,
    to_days_ago: int = 1,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return all accelerometer fields for one user between two day offsets from `now`."""
    points = filter_by_user_and_range(
        read_table(spark, data_dir, ACM.table), user_id, now, from_days_ago, to_days_ago
    )
    return points.select(*SENSOR, "ts", "ts_ns", *ACM.columns)


def first_last_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest values per user and field, with their timestamps."""
    return rollups.first_and_last(read_points(spark, data_dir))


def resample_right(
    spark: SparkSession, data_dir: str, width: timedelta = MINUTE
) -> DataFrame:
    """Resample every field per user into time buckets (one minute by default) labelled by their end time."""
    return rollups.resample(read_points(spark, data_dir), width)


def late_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving points written after their event date, which a once-daily rollup would miss."""
    return rollups.count_late_and_early_points(read_points(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seconds with data per user, day and signal to track study adherence."""
    return rollups.coverage(read_points(spark, data_dir))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's signal quantiles to check whether the fixed outlier thresholds suit that user."""
    return rollups.estimate_quantiles(read_points(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day counts of distinct users with data."""
    return rollups.estimate_active_users(read_points(spark, data_dir))


def home_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return one row per user with data volume, quality and freshness."""
    return dashboards.user_overview(read_points(spark, data_dir), now)


def user_zoom_dashboard(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return per-minute sample counts, heart rate and movement for one user, or all users if `user_id` is None."""
    return dashboards.user_timeline(read_points(spark, data_dir), user_id)


def _read_stored_counts(store: Store) -> DataFrame:
    return store.table("daily_counts").read().select(*COUNT_KEY, "n")
