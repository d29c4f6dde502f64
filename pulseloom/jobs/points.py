"""Import typed points into a store, and export them as size-limited chunks or a text dump."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.jobs.catalogue import refresh_catalogue_for_points
from pulseloom.jobs.daily_counts import recount_affected_days
from pulseloom.jobs.energy import recompute_minutes, read_stored_energy
from pulseloom.operators.chunks import MAX_CHUNK_POINTS, assign_chunks, chunks_needed
from pulseloom.operators.energy import affected_minutes
from pulseloom.operators.points import latest_writes
from pulseloom.runtime import run_concurrently, materialize, get_parallelism
from pulseloom.signals import ACM, SIGNALS, Points, Signal
from pulseloom.sources.dumps import dumped_points, read_dump, write_dump
from pulseloom.sources.files import escape_glob
from pulseloom.sources.store import Store

_CHUNKS_PER_TASK = 256


def import_points(points: Points, store: Store) -> None:
    """Upsert signal tables (one row per point) into a store, preserving ``written_at``."""
    run_concurrently(
        store.spark, points, lambda signal: store.write_points(signal, points[signal])
    )
    refresh_catalogue_for_points(points, store)


def export_dump(store: Store, folder: str, max_lines: int = MAX_CHUNK_POINTS) -> str:
    """Write the store's points and energy as tagged text, and return the output folder."""
    return write_dump(store.read_points(), read_stored_energy(store), folder, max_lines)


def import_dump(folder: str, store: Store) -> None:
    """Upsert the points from a dump. Nothing is written if any line is malformed. Energy is left to the energy job."""
    dump = materialize(read_dump(store.spark, folder))
    now = F.lit(datetime.now(UTC))
    import_points(
        {
            signal: dumped_points(dump, signal).withColumn("written_at", now)
            for signal in SIGNALS
        },
        store,
    )


def apply_writes(writes: DataFrame, store: Store, signal: Signal = ACM) -> None:
    """Upsert the latest write for each point, rewriting only the files that contain affected points."""
    import_points({signal: latest_writes(writes)}, store)


def apply_writes_and_refresh(acm_writes: DataFrame, store: Store) -> None:
    """Apply accelerometer writes, then recompute the affected daily counts and energy."""
    apply_writes(acm_writes, store)
    recount_affected_days(acm_writes, ACM, store.points(ACM), store)
    recompute_minutes(affected_minutes(acm_writes), store.points(ACM), store)


def export_chunks(
    points: DataFrame, folder: str, chunk_size: int = MAX_CHUNK_POINTS
) -> DataFrame:
    """Write each user's series to a new folder as one file per chunk, and return the exported rows.

    A task opens a new file for each partition directory. Each task writes its n-th chunk to directory n,
    which limits the output to a few hundred directories regardless of the number of chunks.
    """
    chunked = assign_chunks(points, chunk_size)
    user_counts = points.groupBy("user_id").count()
    n_chunks = (
        user_counts.agg(F.sum(chunks_needed(F.col("count"), chunk_size))).first()[0]
        or 0
    )
    n_tasks = max(get_parallelism(points.sparkSession), n_chunks // _CHUNKS_PER_TASK)
    (
        chunked.withColumn(
            "task", F.pmod(F.xxhash64("user_id", "chunk_no"), n_tasks).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .withColumn(
            "slot",
            F.dense_rank().over(
                Window.partitionBy("task").orderBy("user_id", "chunk_no")
            ),
        )
        .drop("task")
        .sortWithinPartitions("slot", "ts_ns", "device_address")
        .write.partitionBy("slot")
        .option("maxRecordsPerFile", chunk_size)
        .parquet(folder)
    )
    return points.sparkSession.read.schema(chunked.schema).parquet(
        escape_glob(folder), recursiveFileLookup=True
    )
