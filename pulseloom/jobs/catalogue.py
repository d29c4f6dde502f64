"""Keep a store's series catalogue in sync with its points and energy tables.

Once ``build_catalogue`` has created the catalogue, every job and stream that writes points or energy refreshes it.
Overwriting a value with null can shrink a series' bounds, so statistics can't be updated additively. They are
also stored per hour: a write recomputes only the affected sensor-hours, then re-aggregates the hourly statistics
for only those series. Both steps are idempotent and run before a job commits its progress, so a rerun after an
interruption repairs any partial update.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import HOUR
from pulseloom.operators.catalogue import (
    SENSOR_HOUR,
    SERIES_KEY,
    summarize_series,
    energy_as_points,
    hour_of,
    summarize_hours,
)
from pulseloom.operators.energy import FIVE_SECONDS
from pulseloom.operators.frames import union_all
from pulseloom.runtime import broadcast_if_small, run_concurrently, materialize
from pulseloom.signals import SENSOR, Points, Signal
from pulseloom.sources.skipping import compute_pruning_summary
from pulseloom.sources.store import Store


class _RecountResult(NamedTuple):
    """The recomputed series-hour keys, and the statistics for those that still have a value."""

    scope: DataFrame
    hours: DataFrame


def build_catalogue(store: Store) -> None:
    """Build the catalogue from all stored data. This is the only step that scans every point."""
    signal_stats = [
        summarize_hours(points, signal.fields)
        for signal, points in store.read_points().items()
    ]
    energy = energy_as_points(store.energy(FIVE_SECONDS.label).read())
    hourly_table = store.table("series_hours")
    hourly_table.overwrite(
        materialize(
            union_all([*signal_stats, summarize_hours(energy, [FIVE_SECONDS.field])])
        )
    )
    store.table("series_catalogue").overwrite(summarize_series(hourly_table.read()))


def has_catalogue(store: Store) -> bool:
    return store.table("series_catalogue").current().number > 0


def refresh_catalogue_for_points(changed_points: Points, store: Store) -> None:
    """Refresh the catalogue, if it exists, after points are inserted, updated or deleted."""

    def recount_signal(signal: Signal) -> _RecountResult:
        affected_hours = materialize(
            changed_points[signal].select(*SENSOR, hour_of("ts")).distinct()
        )
        stored = store.points(signal).read_around(
            affected_hours.withColumnRenamed("hour_start", "ts"), HOUR
        )
        return _recount_series_hours(affected_hours, stored, signal.fields)

    if has_catalogue(store):
        _apply_recounts(
            list(
                run_concurrently(store.spark, changed_points, recount_signal).values()
            ),
            store,
        )


def refresh_catalogue_for_energy(minutes: DataFrame, store: Store) -> None:
    """Refresh the catalogue, if it exists, after the 5-second energy changes for the given user-minutes."""
    if has_catalogue(store):
        user_hours = minutes.select(
            "user_id", F.lit("").alias("device_address"), hour_of("minute_start")
        )
        affected_hours = materialize(user_hours.distinct())
        energy_table = store.energy(FIVE_SECONDS.label)
        stored = energy_table.read_around(
            affected_hours.withColumnRenamed("hour_start", "minute_start"), HOUR
        )
        _apply_recounts(
            [
                _recount_series_hours(
                    affected_hours, energy_as_points(stored), [FIVE_SECONDS.field]
                )
            ],
            store,
        )


def refresh_catalogue_for_all_energy(store: Store) -> None:
    """Refresh the catalogue, if it exists, for every hour with energy in either the catalogue or the energy table."""
    if has_catalogue(store):
        catalogued = (
            store.table("series_hours")
            .read()
            .filter(F.col("field") == FIVE_SECONDS.field)
        )
        stored = store.energy(FIVE_SECONDS.label).read()
        refresh_catalogue_for_energy(
            stored.select("user_id", "minute_start").union(
                catalogued.select("user_id", "hour_start")
            ),
            store,
        )


def _recount_series_hours(
    affected_hours: DataFrame, stored: DataFrame, fields: Sequence[str]
) -> _RecountResult:
    """Recompute statistics for the sensor-hours in ``affected_hours``. ``stored`` must include all their points."""
    points = stored.withColumn("hour_start", hour_of("ts")).join(
        broadcast_if_small(affected_hours), list(SENSOR_HOUR), "semi"
    )
    return _RecountResult(
        affected_hours.withColumn("field", F.explode(F.lit(list(fields)))),
        summarize_hours(points, fields),
    )


def _apply_recounts(recounts: Sequence[_RecountResult], store: Store) -> None:
    scope = materialize(union_all(recount.scope for recount in recounts))
    hourly_table = store.table("series_hours")
    if scope.isEmpty():
        return
    hourly_table.replace(
        scope,
        hourly_table.layout.key,
        materialize(union_all(recount.hours for recount in recounts)),
    )

    affected_series = materialize(scope.select(*SERIES_KEY).distinct())
    pruning = compute_pruning_summary(affected_series, "user_id", sized=SERIES_KEY)
    series_keys = broadcast_if_small(affected_series, pruning.n_bytes)
    hourly_stats = (
        hourly_table.read()
        .filter(pruning.condition)
        .join(series_keys, affected_series.columns, "semi")
    )
    store.table("series_catalogue").replace(
        affected_series, SERIES_KEY, summarize_series(hourly_stats)
    )
