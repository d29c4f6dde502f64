"""Incrementally maintain points, energy, counts, alerts and sessions as points arrive in any order."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.functions.times import DAY, HOUR, is_in_days, shift_timestamp, utc_day
from pulseloom.jobs.catalogue import refresh_catalogue_for_points
from pulseloom.jobs.daily_counts import apply_count_deltas, update_counts_for_writes
from pulseloom.jobs.energy import recompute_minutes, replace_energy_minutes
from pulseloom.jobs.points import import_points
from pulseloom.operators.beat_sessions import find_beat_sessions, merge_sessions
from pulseloom.operators.beat_times import MAX_BEAT_GAP
from pulseloom.operators.energy import (
    FIVE_SECONDS,
    MAX_SAMPLE_GAP,
    RESOLUTIONS,
    USER_MINUTE,
    Resolution,
    affected_minutes,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.live_energy import (
    STATE_RETENTION,
    energy_from_minute_totals,
    aggregate_live_minutes,
)
from pulseloom.operators.outliers import (
    ALERT_BAD_POINTS,
    ALERT_KEY,
    add_up_tallies,
    outlier_count_increments,
)
from pulseloom.operators.points import latest_writes
from pulseloom.operators.rollups import count_fields_by_day
from pulseloom.runtime import materialize
from pulseloom.signals import ACM, SENSOR, Points, Signal
from pulseloom.sources.files import Folder
from pulseloom.sources.store import Store
from pulseloom.sources.table import Table
from pulseloom.sources.versions import BatchPosition
from pulseloom.streaming.runner import start_stream

# How long the state store retains a write, so that duplicates are dropped before they reach the tables.
REPEATS_WITHIN = HOUR


def start_point_writes(
    writes: DataFrame,
    store: Store,
    every: timedelta | None = None,
    signal: Signal = ACM,
) -> StreamingQuery:
    """Apply a write log, keeping the highest ``write_seq`` for each point regardless of arrival order."""

    def apply_batch(batch: DataFrame, position: BatchPosition) -> None:
        store.points(signal).merge(store.admit(signal, batch), latest_writes, position)
        refresh_catalogue_for_points({signal: batch}, store)

    return start_stream(f"{signal.name}_writes", writes, store, apply_batch, every)


def start_energy(
    acm: DataFrame,
    store: Store,
    every: timedelta | None = None,
    resolutions: Sequence[Resolution] = (FIVE_SECONDS,),
    max_gap: timedelta = MAX_SAMPLE_GAP,
) -> StreamingQuery:
    """Store incoming points and recompute energy for the affected minutes.

    A late point also changes the next point's distance, so energy cannot be updated additively.
    """
    points = store.points(ACM)

    def apply_batch(batch: DataFrame, _: BatchPosition) -> None:
        import_points({ACM: batch}, store)
        recompute_minutes(
            affected_minutes(batch, max_gap), points, store, resolutions, max_gap
        )

    return start_stream("energy", acm, store, apply_batch, every)


def start_live_energy(
    acm: DataFrame,
    store: Store,
    every: timedelta | None = None,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    max_gap: timedelta = MAX_SAMPLE_GAP,
    live_for: timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Like ``start_energy``, but for real-time sensors: in-order points need no read of stored points.

    Their minutes are aggregated in the state store. A minute is recomputed from the table only if it gets a late
    or overwritten point, is older than ``live_for``, or is on a day that had points before the stream first started.
    From that first start, the stream must be the only writer of the store's accelerometer points.
    """
    backfill_days = _get_backfill_days(
        "live_energy", store, f"live_for {live_for}, max_gap {max_gap}"
    )
    on_backfill_day = [
        is_in_days(utc_day(shift_timestamp("minute_start", -lookback)), backfill_days)
        for lookback in (0 * DAY, max_gap)
    ]
    minute_totals = aggregate_live_minutes(
        acm, max_gap, live_for, untouched=~F.greatest(*on_backfill_day)
    )

    def apply_batch(batch: DataFrame, _: BatchPosition) -> None:
        batch = materialize(batch)
        points = batch.filter("n_diffs IS NULL").select(*acm.columns)
        if points.isEmpty():
            return
        import_points({ACM: points}, store)
        batch_totals = batch.filter("n_diffs IS NOT NULL").select(
            *minute_totals.columns
        )
        if not batch_totals.isEmpty():
            replace_energy_minutes(
                batch_totals,
                energy_from_minute_totals(batch_totals, resolutions),
                store,
                resolutions,
            )
        stale_minutes = materialize(
            affected_minutes(points, max_gap).join(
                batch_totals, list(USER_MINUTE), "left_anti"
            )
        )
        if not stale_minutes.isEmpty():
            recompute_minutes(
                stale_minutes, store.points(ACM), store, resolutions, max_gap
            )

    return start_stream(
        "live_energy", union_all([acm, minute_totals]), store, apply_batch, every
    )


def _get_backfill_days(stream_name: str, store: Store, settings: str) -> list[date]:
    """Return the days that already had accelerometer points when the stream first started.

    They are saved in the checkpoint directory, along with the settings that the stream's state depends on.
    """
    checkpoint = Folder(store.spark, store.checkpoint(stream_name))
    file_name = "first_start"
    if not checkpoint.has(file_name):
        days = store.points(ACM).read().select("day").distinct().collect()
        checkpoint.publish_text(
            file_name, "\n".join([settings, *(day.isoformat() for (day,) in days)])
        )
    saved_settings, *days = checkpoint.read_text(file_name).splitlines()
    if settings != saved_settings:
        raise ValueError(f"the state of {stream_name} holds only for {saved_settings}")
    return [date.fromisoformat(day) for day in days]


def start_daily_counts(
    points: Points, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Add each batch's counts to the stored rollup, exactly once.

    Each point must arrive only once. For duplicated or overwritten points, see ``start_counted_writes``.
    """
    fields = [field for signal in points for field in signal.fields]
    all_points = union_all(
        df.select("user_id", "ts", *signal.fields) for signal, df in points.items()
    )

    def apply_batch(batch: DataFrame, position: BatchPosition) -> None:
        apply_count_deltas(count_fields_by_day(batch, fields), store, position)

    return start_stream("daily_counts", all_points, store, apply_batch, every)


def start_counted_writes(
    writes: DataFrame,
    store: Store,
    every: timedelta | None = None,
    signal: Signal = ACM,
    repeats_within: timedelta = REPEATS_WITHIN,
) -> StreamingQuery:
    """Like ``start_point_writes``, but also keep the daily counts in sync, provided they start out correct.

    A redelivered write would trigger a full file rewrite, so recent writes are deduplicated in the state store.
    The watermark uses processing time rather than event time, so no point is ever dropped as late.
    Duplicates that arrive after the state expires still leave the counts unchanged.
    """
    deduplicated = (
        writes.withColumn("batch_time", F.current_timestamp())
        .withWatermark("batch_time", f"{repeats_within.total_seconds()} seconds")
        .dropDuplicatesWithinWatermark(["write_seq"])
    )

    def apply_batch(batch: DataFrame, position: BatchPosition) -> None:
        batch = store.admit(signal, materialize(batch.drop("batch_time")))
        if not batch.isEmpty():
            update_counts_for_writes(batch, signal, store, position)
            store.points(signal).merge(batch, latest_writes, position)
            refresh_catalogue_for_points({signal: batch}, store)

    return start_stream(
        f"{signal.name}_counted_writes", deduplicated, store, apply_batch, every
    )


def start_outlier_alerts(
    points: Points,
    store: Store,
    every: timedelta | None = None,
    min_bad_points: int = ALERT_BAD_POINTS,
) -> StreamingQuery:
    """Maintain one alert per sensor, signal and minute with at least ``min_bad_points`` outliers."""
    counts = store.table("bad_point_counts")
    alerts = store.table("outlier_alerts")

    def apply_batch(batch: DataFrame, position: BatchPosition) -> None:
        batch_counts = materialize(add_up_tallies(batch))
        counts.merge(batch_counts, add_up_tallies, position)
        updated_counts = counts.read_around(batch_counts).join(
            batch_counts, list(ALERT_KEY), "left_semi"
        )
        alerts.upsert(updated_counts.filter(F.col("n_bad") >= min_bad_points))

    return start_stream(
        "outlier_alerts", outlier_count_increments(points), store, apply_batch, every
    )


def start_beat_sessions(
    rri: DataFrame,
    store: Store,
    every: timedelta | None = None,
    gap: timedelta = MAX_BEAT_GAP,
) -> StreamingQuery:
    """Merge each batch's sessions with the stored sessions that they extend, overlap or connect."""
    sessions = store.table("rri_sessions")

    def apply_batch(batch: DataFrame, position: BatchPosition) -> None:
        incoming = materialize(find_beat_sessions(batch, gap))
        if sessions.is_empty():
            sessions.append(_with_session_partition(incoming), position)
            return
        nearby = materialize(_find_nearby_sessions(sessions, incoming, gap))
        sessions.replace(
            nearby,
            sessions.layout.key,
            _with_session_partition(merge_sessions(union_all([nearby, incoming]), gap)),
            position,
        )

    return start_stream("rri_sessions", rri, store, apply_batch, every)


def _with_session_partition(sessions: DataFrame) -> DataFrame:
    """Add the partition date: the session's end day, or null for sessions longer than a day.

    A point-in-time lookup then reads only two days plus the few long sessions in the null partition.
    """
    is_short = F.col("end_ts") <= shift_timestamp("start_ts", DAY)
    return sessions.withColumn("filed_under", F.when(is_short, utc_day("end_ts")))


def _find_nearby_sessions(
    table: Table, incoming: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions within ``gap`` of the incoming sessions' time range, per sensor and partition date."""
    range_start = shift_timestamp("start_ts", -gap)
    range_end = shift_timestamp("end_ts", gap)
    days = F.array_append(
        F.sequence(utc_day(range_start), utc_day(shift_timestamp(range_end, DAY))),
        F.lit(None).cast("date"),
    )
    time_ranges = materialize(
        incoming.withColumn("filed_under", F.explode(days))
        .groupBy(*SENSOR, "filed_under")
        .agg(F.min(range_start).alias("after"), F.max(range_end).alias("until"))
    )
    # Wrap the join key in a struct for a null-safe join: structs with null fields compare equal.
    null_safe_key = F.struct("filed_under")
    candidates = table.read_around(time_ranges)
    return (
        candidates.withColumn("place", null_safe_key)
        .join(
            time_ranges.withColumn("place", null_safe_key).drop("filed_under"),
            [*SENSOR, "place"],
        )
        .filter(
            (F.col("end_ts") > F.col("after")) & (F.col("start_ts") < F.col("until"))
        )
        .select(*candidates.columns)
    )
