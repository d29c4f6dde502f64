"""Incrementally ingest log files, container logs and backlogs of shipped events into daily partitions."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import as_utc
from pulseloom.operators.container_logs import (
    add_container_details,
    parse_raw_lines,
    parse_records,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.log_routing import (
    as_events,
    route_container_events,
    route_ingestion_logs,
)
from pulseloom.runtime import materialize
from pulseloom.schemas import LINE_KEY
from pulseloom.sources.log_growth import (
    BLOCK_BYTES,
    LOG_FILE,
    LogIncrement,
    read_growth,
)
from pulseloom.sources.store import Store
from pulseloom.sources.table import Table
from pulseloom.sources.versions import BatchPosition

_LOG_WRITER_ID = "log files"
_BACKLOG_WRITER_ID = "backlogs"

# Maps each log table to the table that tracks the read offsets of its source files.
_PROGRESS_TABLES = {
    "ingest_logs": "log_progress",
    "container_logs": "container_log_progress",
}


def tail_logs(
    folder: str,
    store: Store,
    host: str | None = None,
    read_at: datetime | None = None,
    block_bytes: int = BLOCK_BYTES,
    listed: DataFrame | None = None,
) -> None:
    """Parse and store the lines appended to the ingestion job's log files since the last run.

    A trailing line is deferred until it ends in a newline, and line numbers continue across rotations. Files
    rotated before their log was first seen are skipped. See ``read_growth`` for the folder layout.
    """
    read = partial(
        read_growth,
        folder,
        host=host,
        block_bytes=block_bytes,
        with_backlog=False,
        listed=listed,
    )
    _ingest_new_lines(
        read,
        lambda lines: route_ingestion_logs(as_events(lines)),
        store,
        "ingest_logs",
        read_at,
    )


def tail_container_logs(
    folder: str,
    containers: DataFrame,
    store: Store,
    host: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    listed: DataFrame | None = None,
) -> None:
    """Store the lines appended to container logs since the last run, enriched with container metadata.

    A rotated file's unread lines precede those of its replacement. Unparseable lines are kept, and lines
    without a timestamp go to a separate partition. See ``read_growth`` for the folder layout.
    """

    def to_events(lines: DataFrame) -> DataFrame:
        events = materialize(
            parse_raw_lines(lines.withColumnRenamed("message", "raw_line"))
        )
        return add_container_details(events, containers, spread_by=LINE_KEY)

    read = partial(
        read_growth, folder, host=host, block_bytes=block_bytes, listed=listed
    )
    _ingest_new_lines(read, to_events, store, "container_logs")


def log_status(store: Store) -> DataFrame:
    """Return each tailed log's progress as of the last run that detected a change, without reading any log lines.

    ``n_lines`` counts all lines ever stored, ``bytes_read`` covers the complete lines in the current ``n_files``,
    and ``bytes_waiting`` covers a partially written line. Lines may be missing if there are ``n_damaged`` archives
    or ``n_gaps``. A gap means the active file was truncated, replaced, or rotated and deleted between two runs.
    """
    progress = union_all(
        _read_committed_progress(store, name).withColumn("stored_in", F.lit(name))
        for name in _PROGRESS_TABLES
    )
    pending_bytes = F.when(
        F.col("rotation") == 0, F.col("n_bytes") - F.col("bytes_read")
    )
    return progress.groupBy("stored_in", *LOG_FILE).agg(
        F.count("*").alias("n_files"),
        F.max("lines_read").alias("n_lines"),
        F.sum("bytes_read").alias("bytes_read"),
        F.greatest(F.max(pending_bytes), F.lit(0)).alias("bytes_waiting"),
        F.count_if("damaged").alias("n_damaged"),
        F.zeroifnull(F.max("n_gaps")).alias("n_gaps"),
        F.max("read_at").alias("read_at"),
    )


def _get_last_run_number(table: Table) -> int:
    return table.current().loads.get(_LOG_WRITER_ID, 0)


def _read_committed_progress(store: Store, name: str) -> DataFrame:
    """Return each log's file offsets from its latest run committed to the named table."""
    committed = (
        store.table(_PROGRESS_TABLES[name])
        .read()
        .filter(F.col("run_no") <= _get_last_run_number(store.table(name)))
    )
    is_latest = F.col("run_no") == F.max("run_no").over(Window.partitionBy(*LOG_FILE))
    return committed.withColumn("is_latest", is_latest).filter("is_latest")


def _ingest_new_lines(
    read_increment: Callable[[DataFrame], LogIncrement],
    to_events: Callable[[DataFrame], DataFrame],
    store: Store,
    name: str,
    read_at: datetime | None = None,
) -> None:
    """Append new log lines under the next run number. Nothing is written if no log has changed.

    File offsets are saved under the run number before the lines are written, and take effect only once
    those lines are committed, so an interrupted run neither loses nor duplicates lines.
    """
    target = store.table(name)
    progress = store.table(_PROGRESS_TABLES[name])
    committed = _read_committed_progress(store, name)
    run_no = _get_last_run_number(target) + 1
    audit_cols = {
        "run_no": F.lit(run_no),
        "read_at": F.lit(as_utc(read_at or datetime.now(UTC))),
    }

    increment = read_increment(committed)
    new_offsets = materialize(increment.progress.withColumns(audit_cols))
    if not new_offsets.isEmpty():
        progress.overwrite(union_all([committed, new_offsets]))
        target.append(
            to_events(increment.lines.withColumns(audit_cols)).withColumns(audit_cols),
            BatchPosition(_LOG_WRITER_ID, run_no),
        )


def ship_logs(lines: DataFrame, containers: DataFrame, store: Store) -> None:
    """Insert new lines enriched with container metadata. Lines without a timestamp go to a separate partition."""
    events = materialize(parse_records(lines))
    store.table("container_logs").insert_new(
        add_container_details(events, containers, spread_by=LINE_KEY)
    )


def load_backlog(events: DataFrame, store: Store) -> None:
    """Append shipped events to their daily indexes, unless the same backlog has already been loaded.

    Events have no key and duplicates can be legitimate, so a backlog is identified by a fingerprint of its content.
    The fingerprint is saved first, under the load number, and takes effect only once that load's events are committed.
    """
    target = store.table("beat_events")
    backlogs = store.table("backlogs")
    routed = route_container_events(events)
    load_no = target.current().loads.get(_BACKLOG_WRITER_ID, 0) + 1
    fingerprint = _fingerprint_events(routed)
    committed = backlogs.read().filter(F.col("load_no") < load_no)
    if committed.filter(F.col("fingerprint") == fingerprint).isEmpty():
        load_record = {
            "load_no": F.lit(load_no),
            "fingerprint": F.lit(fingerprint),
            "loaded_at": F.current_timestamp(),
        }
        backlogs.overwrite(
            union_all(
                [
                    committed,
                    store.spark.range(1, numPartitions=1).withColumns(load_record),
                ]
            )
        )
        target.append(routed, BatchPosition(_BACKLOG_WRITER_ID, load_no))


def _fingerprint_events(events: DataFrame) -> str:
    """Return an order-independent digest of the events."""
    hashable = events.withColumn("metrics", F.map_entries("metrics"))
    digest = F.sum(F.xxhash64(*hashable.columns).cast("decimal(20,0)"))
    n_events, hash_sum = hashable.agg(F.count("*"), digest).first()
    return f"{n_events}:{hash_sum}"
