"""Queries for motion energy, the jobs that maintain the energy tables, and activity reports.

If the store contains precomputed energy, the activity reports read it instead of the raw points.
"""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY, as_utc, midnight
from pulseloom.jobs.energy import (
    read_or_compute_energy,
    rebuild_energy,
    recompute_minutes,
    read_stored_energy,
    update_energy,
)
from pulseloom.jobs.ingest import ingest
from pulseloom.operators import activity, energy
from pulseloom.operators.catalogue import resume_points_from_catalogue
from pulseloom.operators.energy import FIVE_SECONDS, ONE_MINUTE
from pulseloom.operators.frames import union_all
from pulseloom.operators.points import apply_upserts
from pulseloom.plans import AS_OF
from pulseloom.runtime import scratch_path
from pulseloom.signals import ACM
from pulseloom.sources.bucketed import BucketedMinutes
from pulseloom.sources.inputs import read_store_table, read_table, stream_table
from pulseloom.sources.store import Store
from pulseloom.streaming.points import start_energy, start_live_energy

_BUCKET = ("user_id", "bucket_end", "n_diffs", "energy")


def energy_5s(
    spark: SparkSession, data_dir: str, threshold: int = FIVE_SECONDS.threshold
) -> DataFrame:
    """Compute each user's motion energy per 5-second bucket."""
    return energy.motion_energy(
        _acm(spark, data_dir), [replace(FIVE_SECONDS, threshold=threshold)]
    ).select(*_BUCKET)


def energy_1min(
    spark: SparkSession, data_dir: str, threshold: int = ONE_MINUTE.threshold
) -> DataFrame:
    """Compute each user's motion energy per minute, including 5-second buckets too sparse to report on their own."""
    return energy.motion_energy(
        _acm(spark, data_dir), [replace(ONE_MINUTE, threshold=threshold)]
    ).select(*_BUCKET)


def motion_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gap and motion delta between consecutive accelerometer samples."""
    return energy.sample_deltas(_acm(spark, data_dir))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's daily sampling rate and gaps, to diagnose missing energy buckets."""
    return energy.daily_gaps(motion_deltas(spark, data_dir))


def energy_resume_point(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the high-water mark of each user's stored energy and its lag in days.

    If the directory has no stored energy, the last run is assumed to have been at the start of yesterday.
    If the store has a catalogue, only the catalogue is read.
    """
    if (catalogue := read_store_table(spark, data_dir, "series_catalogue")) is not None:
        return resume_points_from_catalogue(catalogue, now)
    acm = _acm(spark, data_dir)
    stored_energy = read_or_compute_energy(
        spark, data_dir, acm.filter(F.col("written_at") < _start_of_day(now) - DAY)
    )
    return energy.resume_points(acm, stored_energy, now)


def backfill_slices(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the non-empty 24-hour slices that still need to be backfilled for each user."""
    return energy.backlog_slices(
        _acm(spark, data_dir), energy_resume_point(spark, data_dir, now), now
    )


def incremental_energy(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily energy job as of the last two midnights, then without a cutoff, and return both energy tables."""
    store = Store.scratch(spark)
    today = _start_of_day(now)
    for run_time in (today - DAY, today, None):
        update_energy(_acm(spark, data_dir), store, run_time)
    return read_stored_energy(store)


def refresh_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored 5-second energy affected by pending writes, and return the buckets that changed."""
    acm = _acm(spark, data_dir)
    writes = read_table(spark, data_dir, "acm_writes")
    store = Store.scratch(spark)
    resolutions = [FIVE_SECONDS]
    rebuild_energy(acm, store, resolutions)
    previous_energy = read_stored_energy(store, resolutions)
    recompute_minutes(
        energy.affected_minutes(writes), apply_upserts(acm, writes), store, resolutions
    )
    return energy.energy_changes(
        previous_energy, read_stored_energy(store, resolutions)
    )


def uploads_to_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess raw uploads into an accelerometer table and both energy tables, and return the stored energy."""
    store = Store.scratch(spark)
    ingested = ingest(read_table(spark, data_dir, "uploads"), store, [ACM])
    rebuild_energy(ingested[ACM], store)
    return read_stored_energy(store)


def stream_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update 5-second energy from a stream of points, and return the stored table."""
    store = Store.scratch(spark)
    start_energy(stream_table(spark, data_dir, ACM.table), store).awaitTermination()
    return store.energy(FIVE_SECONDS.label).read().select(*_BUCKET)


def stream_live_energy(
    spark: SparkSession, data_dir: str, live_since: datetime = AS_OF - 30 * DAY
) -> DataFrame:
    """Update and return both energy tables from a stream, aggregating recent minutes in the state store."""
    store = Store.scratch(spark)
    live_for = datetime.now(UTC) - as_utc(live_since)
    start_live_energy(
        stream_table(spark, data_dir, ACM.table), store, live_for=live_for
    ).awaitTermination()
    return read_stored_energy(store)


def energy_by_gap(
    spark: SparkSession,
    data_dir: str,
    gaps_ms: str = "25,100,500,2000",
    bucketed: str | None = None,
) -> DataFrame:
    """Compare each user's 5-second bucket count and energy across gap limits, to tune the limit for the sensors.

    If ``bucketed`` is the path of an existing bucketed copy, the raw points are not read or shuffled again.
    """
    gaps = {int(gap): timedelta(milliseconds=int(gap)) for gap in gaps_ms.split(",")}
    if bucketed is None:
        bucketed = scratch_path(spark, "minutes")
        BucketedMinutes.write(
            _acm(spark, data_dir), bucketed, look_back=max(gaps.values())
        )
    minutes = BucketedMinutes.open(spark, bucketed)
    results = (
        minutes.energy(FIVE_SECONDS, max_gap=gap).withColumn("gap_ms", F.lit(ms))
        for ms, gap in gaps.items()
    )
    totals = (
        F.count("*").alias("n_buckets"),
        F.sum("n_diffs").alias("n_diffs"),
        F.sum("energy").alias("energy"),
    )
    return union_all(results).groupBy("user_id", "gap_ms").agg(*totals)


def activity_bouts(
    spark: SparkSession, data_dir: str, active_above: float = activity.ACTIVE_ENERGY
) -> DataFrame:
    """Find each user's activity bouts (periods of sustained movement)."""
    return activity.find_bouts(read_or_compute_energy(spark, data_dir), active_above)


def peak_energy_windows(
    spark: SparkSession, data_dir: str, n_peaks: int = activity.PEAKS_PER_DAY
) -> DataFrame:
    """Return each user's highest-energy 5-second buckets per day, for clinical review."""
    return activity.daily_peaks(read_or_compute_energy(spark, data_dir), n_peaks)


def activity_levels(
    spark: SparkSession, data_dir: str, n_levels: int = activity.N_LEVELS
) -> DataFrame:
    """Learn activity levels from all users' energy and assign a level to each 5-second bucket."""
    return activity.assign_levels(read_or_compute_energy(spark, data_dir), n_levels)


def _acm(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACM.table)


def _start_of_day(timestamp: datetime) -> datetime:
    return midnight(as_utc(timestamp).date())
