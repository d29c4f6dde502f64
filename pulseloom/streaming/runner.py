"""Helpers for running streaming queries that write micro-batches to a store."""

import hashlib
from collections.abc import Callable
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulseloom.sources.store import Store
from pulseloom.sources.versions import BatchPosition

_table_locks: dict[str, Lock] = {}


def start_stream(
    name: str,
    df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, BatchPosition], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If it is None, process the available data and stop.

    Spark replays an unfinished batch on restart. ``apply_batch`` must either be idempotent,
    or pass its ``BatchPosition`` to the table so that the replay is detected.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return (
        df.writeStream.foreachBatch(
            lambda batch, batch_id: apply_batch(batch, BatchPosition(name, batch_id))
        )
        .option("checkpointLocation", store.checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def build_stream_name(prefix: str, folder: str) -> str:
    """Build a stream name from its source directory, so each directory feeding a store has its own checkpoint."""
    return f"{prefix}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def get_table_lock(store: Store, table_name: str) -> Lock:
    """Return the in-process lock that streams hold while writing to a shared table, as tables are single-writer."""
    return _table_locks.setdefault(f"{store.root.rstrip('/')}/{table_name}", Lock())


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
