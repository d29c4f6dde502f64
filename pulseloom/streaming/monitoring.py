"""Streaming queries over the platform's own logs and metrics."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.functions.times import MINUTE, bucket_start
from pulseloom.jobs.logs import tail_container_logs, tail_logs
from pulseloom.operators.container_metrics import (
    SLIDING_WINDOW,
    cpu_readings,
    sliding_cpu,
)
from pulseloom.operators.documents import route_documents
from pulseloom.operators.ingest_logs import (
    BATCH_KEY,
    CONFIRMATION_TIMEOUT,
    INPUT,
    OUTPUT,
    batch_entries,
    parse_lines,
    find_unconfirmed_inputs,
)
from pulseloom.operators.log_routing import (
    merge_inputs,
    route_container_events,
    route_ingestion_logs,
)
from pulseloom.operators.series import SLICE, overlapping_slices
from pulseloom.runtime import broadcast_if_small, run_concurrently, materialize
from pulseloom.schemas import LINE_KEY
from pulseloom.sources.inbox_source import stream_inbox
from pulseloom.sources.log_files import stream_shipped_events, stream_shipped_lines
from pulseloom.sources.store import Store
from pulseloom.sources.table import Table
from pulseloom.sources.versions import BatchPosition
from pulseloom.streaming.runner import build_stream_name, start_stream, get_table_lock


def start_log_routing(
    lines: DataFrame, shipped: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Route log lines and shipped events to their daily indexes.

    Log lines are deduplicated across reads. Shipped events have no key, so they are not deduplicated.
    """
    ingest_logs = store.table("ingest_logs")
    container_events = store.table("beat_events")

    def apply_batch(events: DataFrame, position: BatchPosition) -> None:
        logs = materialize(route_ingestion_logs(events))
        routed = {
            ingest_logs: _deduplicate_log_lines(logs, ingest_logs),
            container_events: route_container_events(events),
        }
        with get_table_lock(store, "ingest_logs"):
            run_concurrently(
                store.spark, routed, lambda table: table.append(routed[table], position)
            )

    return start_stream(
        "log_routing", merge_inputs(lines, shipped), store, apply_batch, every
    )


def start_log_following(
    folder: str, store: Store, host: str | None = None, every: timedelta | None = None
) -> StreamingQuery:
    """Run ``tail_logs`` as a stream. Safe alongside ``start_event_loading`` and streams tailing other directories."""

    def apply_batch(listing: DataFrame, _: BatchPosition) -> None:
        with get_table_lock(store, "ingest_logs"):
            tail_logs(folder, store, host, listed=listing)

    return start_stream(
        build_stream_name("logs", folder),
        stream_inbox(store.spark, folder),
        store,
        apply_batch,
        every,
    )


def start_container_log_following(
    folder: str,
    read_containers: Callable[[], DataFrame],
    store: Store,
    host: str | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run ``tail_container_logs`` as a stream. The container list changes over time, so each batch reloads it.

    File offsets are tracked in the store rather than the checkpoint, so the stream and the batch job can alternate.
    """

    def apply_batch(listing: DataFrame, _: BatchPosition) -> None:
        with get_table_lock(store, "container_logs"):
            tail_container_logs(folder, read_containers(), store, host, listed=listing)

    name = build_stream_name("container_logs", folder)
    return start_stream(
        name, stream_inbox(store.spark, folder), store, apply_batch, every
    )


def start_event_loading(
    folder: str, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Ingest the events of each new file in a directory exactly once. The checkpoint tracks processed files."""
    ingest_logs = store.table("ingest_logs")
    container_events = store.table("beat_events")

    def apply_batch(events: DataFrame, position: BatchPosition) -> None:
        logs = route_ingestion_logs(
            events.withColumns(dict.fromkeys(LINE_KEY, F.lit(None)))
        ).drop(*LINE_KEY)
        routed = {ingest_logs: logs, container_events: route_container_events(events)}
        with get_table_lock(store, "ingest_logs"):
            run_concurrently(
                store.spark, routed, lambda table: table.append(routed[table], position)
            )

    name = build_stream_name("events", folder)
    return start_stream(
        name, stream_shipped_events(store.spark, folder), store, apply_batch, every
    )


def start_document_archiving(
    folder: str, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Archive the full JSON documents of each new file in a directory to their daily indexes, exactly once."""
    documents = route_documents(stream_shipped_lines(store.spark, folder))
    archive = store.table("shipped_documents")

    def apply_batch(batch: DataFrame, position: BatchPosition) -> None:
        # Variant shredding would make every read reassemble the documents. This affects only the stream's session.
        batch.sparkSession.conf.set("spark.sql.variant.inferShreddingSchema", "false")
        archive.append(batch, position)

    return start_stream(
        build_stream_name("documents", folder), documents, store, apply_batch, every
    )


def _deduplicate_log_lines(logs: DataFrame, table: Table) -> DataFrame:
    """Deduplicate lines read from files, both within the batch and against the table."""
    from_file = F.col("log_path").isNotNull()
    new_lines = (
        logs.filter(from_file)
        .distinct()
        .join(table.read_matching(logs, LINE_KEY), list(LINE_KEY), "left_anti")
    )
    return new_lines.unionByName(logs.filter(~from_file))


def start_cpu_usage(
    events: DataFrame,
    store: Store,
    every: timedelta | None = None,
    length: timedelta = SLIDING_WINDOW,
) -> StreamingQuery:
    """Maintain sliding-window CPU usage per container. Readings are stored so that duplicates count once."""
    readings = store.table("cpu_readings")
    usage = store.table("cpu_usage")

    def apply_batch(batch: DataFrame, _: BatchPosition) -> None:
        incoming = materialize(batch.distinct())
        readings.insert_new(incoming)
        windows = sliding_cpu(
            _read_stored_near(readings, incoming, ["container_id"], length), length
        )
        usage.upsert(
            windows.join(
                sliding_cpu(incoming, length), list(usage.layout.key), "left_semi"
            )
        )

    return start_stream(
        "cpu_usage",
        cpu_readings(events).select(*readings.layout.key),
        store,
        apply_batch,
        every,
    )


def start_unconfirmed_inputs(
    lines: DataFrame,
    store: Store,
    every: timedelta | None = None,
    within: timedelta = CONFIRMATION_TIMEOUT,
) -> StreamingQuery:
    """Track logged input batches that have no confirming output. An output may arrive before its input."""
    confirmations = store.table("confirmations")
    pending = store.table("unconfirmed_inputs")
    columns = [*LINE_KEY, "ts", "data_type", "n_points"]

    def apply_batch(batch: DataFrame, _: BatchPosition) -> None:
        entries = materialize(batch_entries(parse_lines(batch)))
        inputs, outputs = (
            entries.filter(F.col("direction") == direction)
            for direction in (INPUT, OUTPUT)
        )
        confirmations.insert_new(outputs.select(*confirmations.layout.key).distinct())

        stored_inputs = _read_stored_near(pending, outputs, BATCH_KEY, within)
        candidates = materialize(
            stored_inputs.select(*columns).union(inputs.select(*columns)).distinct()
        )
        unconfirmed = find_unconfirmed_inputs(
            candidates,
            _read_stored_near(confirmations, candidates, BATCH_KEY, within),
            within,
        )
        pending.replace(candidates, LINE_KEY, unconfirmed)

    return start_stream("unconfirmed_inputs", lines, store, apply_batch, every)


def _read_stored_near(
    table: Table, df: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Read stored rows that match an input row on ``keys`` and fall in a minute within ``tolerance`` of its ``ts``."""
    minutes = materialize(
        overlapping_slices(df, tolerance, tolerance, MINUTE)
        .select(*keys, SLICE)
        .distinct()
    )
    stored = table.read_around(minutes.withColumnRenamed(SLICE, "ts")).withColumn(
        SLICE, bucket_start("ts", MINUTE)
    )
    return stored.join(broadcast_if_small(minutes), minutes.columns, "left_semi").drop(
        SLICE
    )
