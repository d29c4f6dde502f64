"""Command-line interface for running queries, batch jobs and streams. A scheduler invokes it once per run."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseloom.functions.times import as_utc
from pulseloom.jobs.catalogue import build_catalogue
from pulseloom.jobs.daily_counts import rebuild_counts
from pulseloom.jobs.energy import rebuild_energy, update_energy
from pulseloom.jobs.ingest import (
    read_completed_runs,
    ingest_folder,
    replay_failed_writes,
)
from pulseloom.jobs.logs import log_status
from pulseloom.jobs.points import (
    apply_writes_and_refresh,
    export_dump,
    import_dump,
    import_points,
)
from pulseloom.jobs.withdrawal import withdraw_users
from pulseloom.operators.chunks import MAX_CHUNK_POINTS
from pulseloom.operators.documents import describe_fields
from pulseloom.operators.energy import FIVE_SECONDS, MAX_SAMPLE_GAP, ONE_MINUTE
from pulseloom.plans.catalog import all_queries
from pulseloom.runtime import get_session
from pulseloom.signals import ACM, RRI, Points
from pulseloom.sources.bucketed import BucketedMinutes
from pulseloom.sources.gates import FrozenPeriodValidator
from pulseloom.sources.inputs import (
    read_points,
    read_table,
    stream_points,
    stream_table,
)
from pulseloom.sources.store import LAYOUTS, Store
from pulseloom.streaming import monitoring, points, uploads
from pulseloom.streaming.runner import await_all

_ALL_SIGNALS = "all signals"

# Maps each stream name to its start function and input tables.
STREAMING_JOBS: dict[str, tuple[Callable[..., StreamingQuery], tuple[str, ...]]] = {
    "ingestion": (uploads.start_ingestion, ("uploads",)),
    "point-writes": (points.start_point_writes, ("acm_writes",)),
    "counted-writes": (points.start_counted_writes, ("acm_writes",)),
    "energy": (points.start_energy, (ACM.table,)),
    "live-energy": (points.start_live_energy, (ACM.table,)),
    "daily-counts": (points.start_daily_counts, (_ALL_SIGNALS,)),
    "outlier-alerts": (points.start_outlier_alerts, (_ALL_SIGNALS,)),
    "beat-sessions": (points.start_beat_sessions, (RRI.table,)),
    "log-routing": (monitoring.start_log_routing, ("ingest_log_lines", "beat_events")),
    "cpu-usage": (monitoring.start_cpu_usage, ("beat_events",)),
    "unconfirmed-inputs": (monitoring.start_unconfirmed_inputs, ("ingest_log_lines",)),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if "store" in arguments:
        frozen_period = arguments.pop("frozen", None)
        validator = FrozenPeriodValidator(*frozen_period) if frozen_period else None
        arguments["store"] = Store(
            _get_or_create_session(),
            arguments["store"],
            arguments.pop("shards"),
            validator,
        )
    command(**arguments)


def list_queries() -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(
    name: str, data: str, out: str | None, options: list[str], order: list[str]
) -> None:
    """Run a named query on a data folder or a store."""
    query = all_queries()[name]
    parameters = _parse_query_options(query, options)
    result = query(_get_or_create_session(), data, **parameters)
    if order:
        sort_columns = [column.removesuffix(":desc") for column in order]
        result = result.orderBy(
            sort_columns, ascending=[not column.endswith(":desc") for column in order]
        )
    _write_or_show(result, out)


def run_import(data: str, store: Store) -> None:
    """Copy existing signal tables into the store."""
    import_points(read_points(store.spark, data), store)


def run_ingest(
    inbox: str, store: Store, success: str | None, failure: str | None
) -> None:
    """Ingest new files from the inbox in a single run."""
    _print_written_counts(ingest_folder(inbox, store, success, failure))


def run_replay(store: Store, success: str | None, failure: str | None) -> None:
    """Replay files that were quarantined after a failed write."""
    _print_written_counts(replay_failed_writes(store, success, failure))


def run_replay_stream(store: Store) -> None:
    """Replay files whose streaming write failed, each under its original arrival hour. Stop the stream first."""
    uploads.replay_by_hour(store)


def show_runs(store: Store, out: str | None) -> None:
    """Show file, sample and point counts for each ingestion run, latest first."""
    _write_or_show(read_completed_runs(store).orderBy("run_no", ascending=False), out)


def run_catalogue(store: Store) -> None:
    """Build the store's series catalogue. Subsequent writes keep it up to date."""
    build_catalogue(store)


def run_export_dump(store: Store, dump: str, max_lines: int) -> None:
    """Export all points and energy as tagged text for the dashboard database, and print the output path."""
    print(export_dump(store, dump, max_lines))


def run_import_dump(dump: str, store: Store) -> None:
    """Upsert points from a tagged-text dump."""
    import_dump(dump, store)


def run_writes(data: str, store: Store) -> None:
    """Merge typed accelerometer writes, then refresh the affected daily counts and energy."""
    apply_writes_and_refresh(read_table(store.spark, data, "acm_writes"), store)


def run_energy(
    store: Store,
    run_time: datetime | None,
    threshold_5s: int,
    threshold_1min: int,
    max_gap: timedelta,
    rebuild: bool,
) -> None:
    """Update the 5-second and 1-minute energy tables."""
    resolutions = [
        replace(FIVE_SECONDS, threshold=threshold_5s),
        replace(ONE_MINUTE, threshold=threshold_1min),
    ]
    acm = store.points(ACM)
    if rebuild:
        rebuild_energy(acm.read(), store, resolutions, max_gap)
    else:
        update_energy(acm, store, run_time or datetime.now(UTC), resolutions, max_gap)


def run_bucket_minutes(store: Store, bucketed: str, max_gap: timedelta) -> None:
    """Write a bucketed copy of the accelerometer points to compute energy without a shuffle, up to the maximum gap."""
    BucketedMinutes.write(store.points(ACM).read(), bucketed, look_back=max_gap)


def run_daily_counts(store: Store, days: list[date] | None) -> None:
    """Rebuild the stored daily counts for the given days, or for all days by default."""
    rebuild_counts(store.read_points(), store, days)


def run_ship_logs(
    logs: str, host: str, data: str, store: Store, every: timedelta | None
) -> None:
    """Tail a host's rotating container logs and store new lines, enriched with container metadata."""
    read_containers = partial(read_table, store.spark, data, "containers")
    monitoring.start_container_log_following(
        logs, read_containers, store, host, every
    ).awaitTermination()


def show_log_status(store: Store, out: str | None) -> None:
    """Show ingestion progress for each tailed log, listing logs that may have lost lines first."""
    _write_or_show(
        log_status(store).orderBy("n_gaps", "n_damaged", "read_at", ascending=False),
        out,
    )


def run_archive_documents(events: str, store: Store) -> None:
    """Archive the full JSON documents from a folder's new files into their daily indexes."""
    monitoring.start_document_archiving(events, store).awaitTermination()


def show_document_fields(store: Store, out: str | None) -> None:
    """List the fields in each index of archived documents."""
    _write_or_show(describe_fields(store.table("shipped_documents").read()), out)


def run_load_events(events: str, store: Store) -> None:
    """Load shipped events from a folder's new files into their daily indexes."""
    monitoring.start_event_loading(events, store).awaitTermination()


def run_compact(table: str, store: Store) -> None:
    """Compact a table's small files and print the superseded folders."""
    store.table(table).compact()
    print(*store.table(table).superseded_folders(), sep="\n")


def run_withdraw(users: list[str], export: str, store: Store) -> None:
    """Move users' rows from the store to an export, and print the old folders that must then be deleted."""
    print(*withdraw_users(store, users, export), sep="\n")


def run_stream(
    name: str,
    data: str,
    store: Store,
    every: timedelta | None,
    files_per_batch: int | None,
) -> None:
    """Run a streaming job on the input tables in a data folder."""
    start_stream, tables = STREAMING_JOBS[name]
    inputs = [
        (
            stream_points(store.spark, data, files_per_batch)
            if table == _ALL_SIGNALS
            else stream_table(store.spark, data, table, files_per_batch)
        )
        for table in tables
    ]
    start_stream(*inputs, store, every).awaitTermination()


def watch_inbox(inbox: str, store: Store, every: timedelta | None) -> None:
    """Ingest files as they arrive in the inbox."""
    uploads.start_inbox_ingestion(inbox, store, every).awaitTermination()


def watch_logs(
    logs: str, host: str, events: str, store: Store, every: timedelta | None
) -> None:
    """Stream new log lines and shipped events into their daily indexes."""
    log_query = monitoring.start_log_following(logs, store, host, every)
    await_all(log_query, monitoring.start_event_loading(events, store, every))


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=False)


def _print_written_counts(points: Points) -> None:
    for signal, written in points.items():
        print(f"{signal.name}: {written.count()} points written")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_query_options(query: Callable, options: list[str]) -> dict[str, object]:
    """Parse NAME=VALUE options using the type hints of the query's optional parameters."""
    parsers = {datetime: _moment, timedelta: _seconds}
    hints = typing.get_type_hints(query)
    allowed = list(inspect.signature(query).parameters)[2:]
    values = {}
    for option in options:
        name, _, text = option.partition("=")
        if name not in allowed:
            raise SystemExit(
                f"{query.__name__} has no option {name!r}; its options are: {', '.join(allowed) or 'none'}"
            )
        option_type = (typing.get_args(hints[name]) or (hints[name],))[0]
        values[name] = parsers.get(option_type, option_type)(text)
    return values


_ARGUMENTS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--store": {"required": True, "help": "root folder of the stored tables"},
    "--shards": {
        "type": int,
        "default": 1,
        "help": "parts per day or month in tables that this run creates",
    },
    "--inbox": {"required": True, "help": "folder of uploaded JSON files"},
    "--success": {"help": "where to archive written files"},
    "--failure": {"help": "where to quarantine failed files (default: in the store)"},
    "--frozen": {
        "nargs": 2,
        "type": _moment,
        "metavar": ("START", "END"),
        "help": "refuse points of this period",
    },
    "--dump": {"required": True, "help": "folder of points as tagged text"},
    "--bucketed": {"required": True, "help": "new folder for the bucketed copy"},
    "--max-lines": {
        "type": int,
        "default": MAX_CHUNK_POINTS,
        "help": "most lines in one file",
    },
    "--logs": {"required": True, "help": "folder of *-json.log files"},
    "--host": {"required": True, "help": "the host that wrote the log files"},
    "--events": {"required": True, "help": "folder of shipped events, as JSON lines"},
    "--export": {
        "required": True,
        "help": "folder that receives the withdrawn users' rows",
    },
    "--out": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
    "--set": {
        "dest": "options",
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a query option",
    },
    "--order-by": {
        "dest": "order",
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN[:desc]",
        "help": "sort the result",
    },
    "--day": {
        "dest": "days",
        "action": "append",
        "type": date.fromisoformat,
        "help": "a day to rebuild",
    },
    "--run-time": {
        "type": _moment,
        "help": "leave out points written at or after this time (default: now)",
    },
    "--threshold-5s": {
        "type": int,
        "default": FIVE_SECONDS.threshold,
        "help": "differences that a bucket must exceed",
    },
    "--threshold-1min": {
        "type": int,
        "default": ONE_MINUTE.threshold,
        "help": "differences that a minute must exceed",
    },
    "--max-gap": {
        "type": _seconds,
        "default": MAX_SAMPLE_GAP,
        "help": "seconds at which samples are too far apart",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "recompute everything, as after changing a threshold",
    },
    "--every": {
        "type": _seconds,
        "help": "seconds between batches (default: catch up, then stop)",
    },
    "--files-per-batch": {"type": int, "help": "most input files in one batch"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulseloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Callable[..., None], *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in (*flags, "--shards") if "--store" in flags else flags:
            subparser.add_argument(flag, **_ARGUMENTS[flag])
        return subparser

    add("list", list_queries)
    query_parser = add("query", run_query, "--data", "--out", "--set", "--order-by")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    add("import", run_import, "--data", "--store")
    add(
        "ingest", run_ingest, "--inbox", "--store", "--success", "--failure", "--frozen"
    )
    add("replay", run_replay, "--store", "--success", "--failure", "--frozen")
    add("replay-stream", run_replay_stream, "--store", "--frozen")
    add("runs", show_runs, "--store", "--out")
    add("catalogue", run_catalogue, "--store")
    add("export-dump", run_export_dump, "--store", "--dump", "--max-lines")
    add("import-dump", run_import_dump, "--dump", "--store")
    add("apply-writes", run_writes, "--data", "--store")
    add(
        "energy",
        run_energy,
        "--store",
        "--run-time",
        "--threshold-5s",
        "--threshold-1min",
        "--max-gap",
        "--rebuild",
    )
    add("bucket-minutes", run_bucket_minutes, "--store", "--bucketed", "--max-gap")
    add("daily-counts", run_daily_counts, "--store", "--day")
    add("ship-logs", run_ship_logs, "--logs", "--host", "--data", "--store", "--every")
    add("log-status", show_log_status, "--store", "--out")
    add("load-events", run_load_events, "--events", "--store")
    add("archive-documents", run_archive_documents, "--events", "--store")
    add("document-fields", show_document_fields, "--store", "--out")
    add("compact", run_compact, "--store").add_argument(
        "table", choices=LAYOUTS, metavar="table"
    )
    add("withdraw", run_withdraw, "--store", "--export").add_argument(
        "users", nargs="+", metavar="user"
    )
    stream_parser = add(
        "stream",
        run_stream,
        "--data",
        "--store",
        "--every",
        "--files-per-batch",
        "--frozen",
    )
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    add("watch-inbox", watch_inbox, "--inbox", "--store", "--every", "--frozen")
    add("watch-logs", watch_logs, "--logs", "--host", "--events", "--store", "--every")
    return parser
