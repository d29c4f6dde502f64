"""Maintain the stored rollup of sample counts per user, day and field."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import utc_day
from pulseloom.operators.frames import union_all
from pulseloom.operators.points import latest_writes, filter_by_days
from pulseloom.operators.rollups import count_by_day
from pulseloom.runtime import materialize
from pulseloom.signals import Points, Signal
from pulseloom.sources.points import PointSource, read_points_near
from pulseloom.sources.store import Store
from pulseloom.sources.versions import BatchPosition

COUNT_KEY = ["user_id", "day", "field"]


def rebuild_counts(
    points: Points, store: Store, days: Collection[date] | None = None
) -> None:
    """Recompute counts for only the given days, or rebuild the whole rollup if ``days`` is None."""
    rollup = store.table("daily_counts")
    if days is None:
        rollup.overwrite(count_by_day(points))
    else:
        rollup.replace_days(
            days,
            count_by_day(
                {signal: filter_by_days(df, days) for signal, df in points.items()}
            ),
        )


def recount_affected_days(
    changed_points: DataFrame, signal: Signal, points: PointSource, store: Store
) -> DataFrame:
    """Recompute counts for the user-days affected by upserted points, deleting counts that drop to zero.

    ``points`` must already include the changes. Return the stored value of each affected count
    before and after the update.
    """
    rollup = store.table("daily_counts")
    user_days = changed_points.select("user_id", utc_day("ts").alias("day")).distinct()
    affected_keys = materialize(
        user_days.withColumn("field", F.explode(F.lit(list(signal.fields))))
    )

    previous_counts = rollup.read_around(affected_keys)
    counts = count_by_day({signal: read_points_near(points, changed_points)}).join(
        affected_keys, COUNT_KEY, "left_semi"
    )
    rollup.replace(affected_keys, COUNT_KEY, counts)

    report = affected_keys
    for name, snapshot in {
        "n_before": previous_counts,
        "n_after": rollup.read_around(affected_keys),
    }.items():
        report = report.join(
            snapshot.select(*COUNT_KEY, F.col("n").alias(name)), COUNT_KEY, "left"
        )
    return report.fillna(0)


def apply_count_deltas(deltas: DataFrame, store: Store, batch: BatchPosition) -> None:
    """Merge signed count deltas into the rollup once per batch, deleting counts that drop to zero."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*COUNT_KEY).agg(F.sum("n").alias("n")).filter("n <> 0")

    store.table("daily_counts").merge(deltas, sum_counts, batch)


def update_counts_for_writes(
    writes: DataFrame, signal: Signal, store: Store, batch: BatchPosition
) -> None:
    """Adjust the rollup for the values that ``writes`` will add or set to null. Call before storing the writes.

    Reads only the existing points that match the writes, rather than entire user-days.
    """
    existing = materialize(store.points(signal).look_up(writes))
    retractions = count_by_day({signal: existing}).withColumn("n", -F.col("n"))
    apply_count_deltas(
        count_by_day({signal: latest_writes(union_all([existing, writes]))}).union(
            retractions
        ),
        store,
        batch,
    )
