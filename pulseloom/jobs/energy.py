"""Keep the stored energy tables consistent with a full recomputation over all accelerometer points."""

import warnings
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE, as_utc, shift_timestamp
from pulseloom.jobs.catalogue import (
    refresh_catalogue_for_all_energy,
    refresh_catalogue_for_energy,
)
from pulseloom.operators.energy import (
    FIVE_SECONDS,
    MAX_SAMPLE_GAP,
    RESOLUTIONS,
    USER_MINUTE,
    Resolution,
    affected_minutes,
    motion_energy,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.hot_keys import attach
from pulseloom.runtime import broadcast_if_small, run_concurrently, materialize
from pulseloom.signals import ACM
from pulseloom.sources.inputs import read_store_table, read_table
from pulseloom.sources.points import PointSource, read_points_near
from pulseloom.sources.store import Store
from pulseloom.sources.table import Table
from pulseloom.sources.versions import BatchPosition


def update_energy(
    acm: PointSource,
    store: Store,
    run_time: datetime | None = None,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    max_gap: timedelta = MAX_SAMPLE_GAP,
) -> None:
    """Run the daily incremental energy update for all users, using points written before ``run_time``.

    Progress is tracked by write time rather than event time, so late-arriving points are included.
    For a store table, only files written since the last run are scanned for changes. For any other
    source, each user resumes after their own ``written_at`` high-water mark, or starts from their
    first sample if they have none.
    """
    visible = (
        F.lit(True) if run_time is None else F.col("written_at") < as_utc(run_time)
    )
    progress_table = store.table("energy_progress")
    processed_version = None
    progress = progress_table.read().select("user_id", "written_until")
    if isinstance(acm, Table):
        version = acm.current().number
        new_points = acm.read_since(progress_table.current().loads.get(ACM.table, 0))
        if new_points.filter(~visible).isEmpty():
            processed_version = BatchPosition(ACM.table, version)
    else:
        joined = attach(
            acm.select("user_id", "ts", "written_at"),
            progress,
            ["user_id"],
            spread_by=["ts"],
            how="left",
        )
        new_points = joined.filter(
            F.col("written_until").isNull()
            | (F.col("written_at") > F.col("written_until"))
        )

    pending_minutes = materialize(affected_minutes(new_points.filter(visible), max_gap))
    if pending_minutes.isEmpty():
        return
    recompute_minutes(pending_minutes, acm, store, resolutions, max_gap, visible)
    progress_by_user = progress.union(
        pending_minutes.select("user_id", "written_at")
    ).groupBy("user_id")
    progress_table.overwrite(
        progress_by_user.agg(F.max("written_until").alias("written_until")),
        processed_version,
    )


def recompute_minutes(
    minutes: DataFrame,
    acm: PointSource,
    store: Store,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    max_gap: timedelta = MAX_SAMPLE_GAP,
    visible: Column | str = "true",
) -> None:
    """Recompute the stored energy for the given user-minutes, deleting buckets that no longer qualify.

    Only points matching the ``visible`` predicate are included.
    """
    minutes = materialize(minutes)
    lookup_ts = F.explode(
        F.array(shift_timestamp("minute_start", -max_gap), "minute_start")
    )
    points = read_points_near(acm, minutes.withColumn("ts", lookup_ts), MINUTE).filter(
        visible
    )
    minute_keys = broadcast_if_small(minutes.select(*USER_MINUTE))
    replace_energy_minutes(
        minutes,
        motion_energy(points, resolutions, max_gap, minute_keys, points.count()),
        store,
        resolutions,
    )


def replace_energy_minutes(
    minutes: DataFrame,
    energy: DataFrame,
    store: Store,
    resolutions: Sequence[Resolution],
) -> None:
    """Replace all stored buckets for the given user-minutes with the rows in ``energy``."""
    energy = materialize(energy)
    run_concurrently(
        store.spark,
        [resolution.label for resolution in resolutions],
        lambda label: store.energy(label).replace(
            minutes, USER_MINUTE, energy.filter(F.col("width") == label)
        ),
    )
    refresh_catalogue_for_energy(minutes, store)


def rebuild_energy(
    acm: DataFrame,
    store: Store,
    resolutions: Sequence[Resolution] = RESOLUTIONS,
    max_gap: timedelta = MAX_SAMPLE_GAP,
) -> None:
    """Fully rebuild the energy tables, e.g. after reprocessing an archive or changing a threshold."""
    energy = materialize(motion_energy(acm, resolutions, max_gap))
    run_concurrently(
        store.spark,
        [resolution.label for resolution in resolutions],
        lambda label: store.energy(label).overwrite(
            energy.filter(F.col("width") == label)
        ),
    )
    refresh_catalogue_for_all_energy(store)


def read_or_compute_energy(
    spark: SparkSession, data_dir: str, acm: DataFrame | None = None
) -> DataFrame:
    """Read the stored 5-second energy from ``data_dir`` if available; otherwise compute it from the points.

    ``acm`` restricts the points used when computing. Warns if the stored energy is older than the
    store's points.
    """
    stored_energy = read_store_table(spark, data_dir, f"energy_{FIVE_SECONDS.label}")
    if stored_energy is None:
        return motion_energy(
            read_table(spark, data_dir, ACM.table) if acm is None else acm
        )
    store = Store(spark, data_dir)
    if (
        store.points(ACM).current().made_at
        > store.energy(FIVE_SECONDS.label).current().made_at
    ):
        warnings.warn(
            f"the points in {data_dir} have changed since their energy was stored; run the energy job"
        )
    return stored_energy


def read_stored_energy(
    store: Store, resolutions: Sequence[Resolution] = RESOLUTIONS
) -> DataFrame:
    """Union the stored energy buckets for the given resolutions, identified by the ``width`` column."""
    return union_all(
        store.energy(resolution.label)
        .read()
        .select(
            F.lit(resolution.label).alias("width"),
            "user_id",
            "bucket_end",
            "n_diffs",
            "energy",
        )
        for resolution in resolutions
    )
